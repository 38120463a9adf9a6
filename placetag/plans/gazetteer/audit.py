"""Data quality checks for dictionaries and aliases that do not require message data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_count,
    sort_array,
    when,
)

from placetag.functions.text import is_non_empty, strip, words
from placetag.model import CITY_DICTIONARY, COARSEST_FIRST, DICTIONARIES
from placetag.operators.gazetteer import (
    alias_entries,
    keep_last_per_key,
    rank_dictionaries,
)
from placetag.operators.graph import resolve_chains
from placetag.operators.lookup import LookupTable
from placetag.operators.ranking import top_per_group
from placetag.operators.spans import SpanResolver
from placetag.plans.study import Study
from placetag.sources.tables import read_table


def preview_gazetteer(spark: SparkSession, sf_dir: str, num_rows: int = 4) -> DataFrame:
    """Return the first ``num_rows`` rows and the entry count of each dictionary."""
    gazetteer = read_table(spark, sf_dir, "gazetteer")
    entry_counts = gazetteer.groupBy("dictionary").agg(count("*").alias("entry_count"))
    first_rows = top_per_group(
        gazetteer, ["dictionary"], ["ord"], num_rows, into="row_no"
    )
    return first_rows.join(entry_counts, "dictionary").select(
        "dictionary", "row_no", "ord", "name", "mapped_data", "entry_count"
    )


def find_problems(gazetteer: DataFrame) -> DataFrame:
    """Return one row per entry and ``problem`` that prevents matching or would produce malformed place columns."""
    grouped_by_key = gazetteer.where("name IS NOT NULL").groupBy("dictionary", "name")
    duplicate_keys = (
        grouped_by_key.agg(F.min("ord").alias("first_ord"), count("*").alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    name, place = col("name"), col("mapped_data")
    is_blank = ~is_non_empty(strip(name))
    checks = {
        "unknown_dictionary": ~col("dictionary").isin(*DICTIONARIES),
        "blank_key": is_blank,
        "padded_key": ~is_blank & ((strip(name) != name) | name.contains("  ")),
        "comma_in_key": name.contains(","),
        "punctuation_in_key": name.rlike(r"[^\p{L}\p{N}_ ,]"),
        "repeated_key": col("ord") > col("first_ord"),
        "null_place": place.isNull(),
        "field_count": regexp_count(place, lit(",")) != 3,
    }
    problem_expr = explode(
        array(*(when(condition, problem) for problem, condition in checks.items()))
    )
    with_first_ord = LookupTable.of(duplicate_keys, "dictionary", "name").join(
        gazetteer
    )
    return with_first_ord.select(
        "dictionary", "ord", problem_expr.alias("problem"), name, place
    ).where("problem IS NOT NULL")


def validate_gazetteer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dictionary rows that can never match or would produce malformed place columns."""
    return find_problems(read_table(spark, sf_dir, "gazetteer"))


def rank_raw_entries(gazetteer: DataFrame) -> DataFrame:
    """Drop raw entries with a null key or place, lowercase the keys and rank by comma-based resolver precedence."""
    complete_entries = gazetteer.dropna(subset=["name", "mapped_data"]).withColumn(
        "name", lower("name")
    )
    return rank_dictionaries(complete_entries, COARSEST_FIRST)


def ambiguous_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return names that map to multiple places in dictionaries of the same arity, with the highest-precedence place."""
    grouped_by_key = rank_raw_entries(read_table(spark, sf_dir, "gazetteer")).groupBy(
        "arity", "name"
    )
    return grouped_by_key.agg(
        sort_array(collect_set("mapped_data")).alias("places"),
        expr("bit_count(bit_or(shiftleft(1, rank))) AS dictionary_count"),
        expr("min_by(mapped_data, struct(rank, ord)) AS first_place"),
    ).where("size(places) > 1")


def _get_effective_aliases(aliases: DataFrame) -> DataFrame:
    """Return the last row for each ``city_alias`` as a dictionary entry."""
    return keep_last_per_key(alias_entries(aliases).where("dictionary = 'city_alias'"))


def audit_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each city alias can match as written and maps to a known city, reporting the reason if not."""
    study = Study(spark, sf_dir)
    aliases = study.table("city_aliases")
    effective_aliases = _get_effective_aliases(aliases).select(
        "ord", lit(True).alias("in_force")
    )
    known_cities = study.filtered.where(
        col("dictionary") == CITY_DICTIONARY
    ).selectExpr("name AS city", "true AS known")

    matched = SpanResolver(study.filtered).match(aliases, column="city_alias")
    with_flags = (
        LookupTable.of(known_cities.distinct(), "city")
        .join(matched)
        .join(effective_aliases, "ord", "left")
    )
    alias = col("city_alias")
    status = (
        when(alias.isNull() | col("city").isNull(), "incomplete")
        .when(col("in_force").isNull(), "overridden")
        .when((alias == "") | (array_join(words(alias), " ") != alias), "unreachable")
        .when(col("hit").isNotNull(), "shadowed")
        .when(col("known").isNull(), "unknown_city")
        .otherwise("ok")
    )
    return with_flags.select("ord", "city_alias", "city", status.alias("status"))


def resolve_alias_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each alias chain to its final city and detect cycles."""
    aliases = read_table(spark, sf_dir, "city_aliases").dropna(
        subset=["city_alias", "city"]
    )
    resolved = resolve_chains(
        _get_effective_aliases(aliases).selectExpr(
            "name AS source", "mapped_data AS target"
        )
    )
    return resolved.withColumnsRenamed({"source": "city_alias", "target": "final_city"})
