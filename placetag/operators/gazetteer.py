"""Filter, normalise and rank gazetteer dictionaries.

A gazetteer has the columns ``dictionary, ord, name, mapped_data``. ``ord`` is the row's index within its
dictionary and is the only source of ordering, so results do not depend on physical row order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    bitwise_not,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    regexp_replace,
    substring_index,
    when,
)

from placetag.functions.places import comma_suffixes
from placetag.functions.text import NON_WORD, WORD_CHAR, words
from placetag.model import ALIAS_LOOKUPS, KEY_LEVELS
from placetag.operators.lookup import LookupTable

ENTRY_COLUMNS = ("dictionary", "ord", "name", "mapped_data")

# Dictionaries whose name contains this substring are alias tables.
ALIAS_MARKER = "Alias"

# Up to this many terms in total, country lists are matched with one regex per list; above it, with a join.
MAX_PATTERN_TERMS = 500


def project_entries(gazetteer: DataFrame) -> DataFrame:
    """Select the four gazetteer entry columns."""
    return gazetteer.select(*ENTRY_COLUMNS)


def exclude_alias_tables(gazetteer: DataFrame) -> DataFrame:
    """Filter out dictionaries whose name marks them as alias tables."""
    return gazetteer.where(~col("dictionary").contains(ALIAS_MARKER))


def _contains_any_country(line: Column, countries: Sequence[str]) -> Column:
    # Most matching rows end with a listed country, which is much cheaper to check than the regex.
    ends_with_country = substring_index(line, ",", -1).isin(*countries)
    return ends_with_country | line.rlike(
        f"(?:^|{NON_WORD})(?:{'|'.join(map(re.escape, countries))})(?!{WORD_CHAR})"
    )


def _collect_small_lists(
    country_lists: DataFrame, max_terms: int
) -> dict[str, list[str]] | None:
    rows = (
        country_lists.select("list_name", "country")
        .where("country <> ''")
        .take(max_terms + 1)
    )
    if len(rows) > max_terms:
        return None
    countries_by_list: dict[str, list[str]] = {}
    for list_name, country in sorted(set(rows)):
        countries_by_list.setdefault(list_name, []).append(country)
    return countries_by_list


def _filter_by_join(df: DataFrame, line: Column, country_lists: DataFrame) -> DataFrame:
    """Join on each country's first word, which any whole-word match must contain, then verify with a regex."""
    escaped_country = regexp_replace("country", NON_WORD, r"\\$0")
    terms = country_lists.where("country <> ''").select(
        "list_name",
        regexp_extract("country", f"{WORD_CHAR}+", 0).alias("word"),
        concat(
            lit(f"(?:^|{NON_WORD})"), escaped_country, lit(f"(?!{WORD_CHAR})")
        ).alias("pattern"),
    )
    tokens = df.withColumn("word", explode(array_union(words(line), array(lit("")))))
    matches = LookupTable.of(terms.distinct(), "word").join(
        tokens, "inner", where=regexp_like(line, "pattern")
    )
    return matches.select("list_name", *df.columns).distinct()


def filter_lines(
    df: DataFrame,
    line: Column,
    country_lists: DataFrame,
    max_pattern_terms: int = MAX_PATTERN_TERMS,
) -> DataFrame:
    """For each ``list_name``, return the rows whose ``line`` contains one of its countries as a whole word.

    Input rows must be distinct. Matching is literal and case-sensitive: "Guinea" matches "Guinea-Bissau",
    but "India" does not match "Indiana".
    """
    countries_by_list = _collect_small_lists(country_lists, max_pattern_terms)
    if countries_by_list is None:
        return _filter_by_join(df, line, country_lists)
    match_exprs = [
        when(_contains_any_country(col("_line"), countries), list_name)
        for list_name, countries in countries_by_list.items()
    ]
    list_name = explode(array(*match_exprs).cast("array<string>")).alias("list_name")
    return (
        df.withColumn("_line", line)
        .select(list_name, *df.columns)
        .where("list_name IS NOT NULL")
    )


def filter_by_countries(
    gazetteer: DataFrame,
    country_lists: DataFrame,
    max_pattern_terms: int = MAX_PATTERN_TERMS,
) -> DataFrame:
    """Apply `filter_lines` to gazetteer entries, matching on their comma-joined index, key and place."""
    line = expr("concat_ws(',', ord, coalesce(name, ''), coalesce(mapped_data, ''))")
    return filter_lines(
        project_entries(gazetteer), line, country_lists, max_pattern_terms
    )


def filter_by_exact_countries(
    df: DataFrame, country_lists: DataFrame, place_col: Column | str = "mapped_data"
) -> DataFrame:
    """For each ``list_name``, return the distinct rows whose ``place_col`` ends with an exact country match."""
    country_lookup = LookupTable.of(
        country_lists.select("list_name", "country").where("country <> ''").distinct(),
        "country",
    )
    suffixes = df.withColumn("_ending", explode(comma_suffixes(place_col)))
    return (
        country_lookup.join(suffixes, "inner", on=["_ending"])
        .select("list_name", *df.columns)
        .distinct()
    )


def keep_first_per_key(
    gazetteer: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate keys per dictionary and ``group_cols``, keeping the row with the lowest ``ord``."""
    grouped = gazetteer.groupBy("name", "dictionary", *group_cols)
    deduplicated = grouped.agg(
        expr("min(ord) AS ord"), expr("min_by(mapped_data, ord) AS mapped_data")
    )
    return deduplicated.select(*group_cols, *ENTRY_COLUMNS)


def keep_last_per_key(gazetteer: DataFrame) -> DataFrame:
    """Deduplicate keys per dictionary, keeping the row with the highest ``ord`` as resolvers do."""
    grouped = gazetteer.groupBy("name", "dictionary")
    return project_entries(
        grouped.agg(
            expr("max(ord) AS ord"), expr("max_by(mapped_data, ord) AS mapped_data")
        )
    )


def normalize_keys(gazetteer: DataFrame) -> DataFrame:
    """Lower-case the keys and keep the first row per key, excluding alias tables.

    Keys are never trimmed: a single-space key would then match every empty part of a location.
    """
    return keep_first_per_key(
        exclude_alias_tables(gazetteer).withColumn("name", lower("name"))
    )


def normalize_keys_for_resolver(gazetteer: DataFrame) -> DataFrame:
    """Return dictionaries that resolve the same as the output of `normalize_keys`, saving one shuffle.

    Resolvers already keep the last row of a duplicate key, so reversing the order is sufficient.
    """
    return gazetteer.withColumns({"name": lower("name"), "ord": bitwise_not("ord")})


def rank_dictionaries(gazetteer: DataFrame, order: Sequence[str]) -> DataFrame:
    """Filter to the dictionaries in ``order``, adding their position as ``rank`` and their key ``arity``."""
    arities = {
        name: len(levels) for name, levels in KEY_LEVELS.items()
    } | dict.fromkeys(ALIAS_LOOKUPS, 1)
    if not order or len(set(order)) < len(order) or not set(order) <= set(arities):
        raise ValueError(
            f"An order must name known dictionaries once each, got {list(order)}"
        )
    priorities = ", ".join(
        f"'{name}', struct({rank}, {arities[name]})"
        for rank, name in enumerate(order, start=1)
    )
    priority_sql = f"map({priorities})[dictionary]"
    return gazetteer.selectExpr(
        "*", f"{priority_sql}.col1 AS rank", f"{priority_sql}.col2 AS arity"
    ).where("rank > 0")


def select_best_entries(ranked_entries: DataFrame, *keys: Column | str) -> DataFrame:
    """Return one ``hit`` struct per key: the last entry of the highest-priority dictionary."""
    hit_sql = "struct(dictionary, name AS matched_key, mapped_data AS place, rank)"
    return (
        ranked_entries.where("name IS NOT NULL")
        .groupBy(*keys)
        .agg(expr(f"min_by({hit_sql}, struct(rank, ~ord)) AS hit"))
    )


def alias_entries(aliases: DataFrame) -> DataFrame:
    """Unpivot the alias table into two dictionaries, one per key column, that map to unqualified city names."""
    entries = aliases.unpivot(
        ["ord", "city"], list(ALIAS_LOOKUPS), "dictionary", "name"
    )
    return project_entries(entries.withColumnRenamed("city", "mapped_data"))
