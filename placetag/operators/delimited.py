"""The comma-based resolver.

"Austin, Texas, USA" is split into parts. Its last three, two and one parts are looked up, in that order,
in the dictionaries whose keys have that many levels. This takes three joins against one broadcast table, so
the messages are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    struct,
    trim,
    try_element_at,
)

from placetag.functions import text
from placetag.model import COARSEST_FIRST, LOCATION, NULL_TEXT, PLACE
from placetag.operators.gazetteer import (
    select_best_entries,
    keep_first_per_key,
    rank_dictionaries,
)
from placetag.operators.lookup import LookupTable
from placetag.operators.resolver import (
    Resolver,
    filter_resolved,
    apply_per_distinct_value,
    split_place,
)
from placetag.session import checkpoint, content_digest

# The numbers of trailing parts to try, in order.
ARITIES = (3, 2, 1)
MAX_PARTS = max(ARITIES)

_KEYS = {arity: f"_key{arity}" for arity in ARITIES}
_HITS = {arity: f"_hit{arity}" for arity in ARITIES}


@dataclass(frozen=True)
class DelimitedRules:
    """Location parsing options and dictionary precedence.

    order: among dictionaries whose keys have the same number of levels, the earlier takes precedence.
    abbreviations: parts that are expanded before the lookup.
    null_text: placeholder looked up for a null location; None leaves it unresolved.
    keep_commas: keep a comma that follows a space or punctuation. By default it is deleted, which merges
        the parts around it.
    fold: ignore accents, punctuation and empty parts in both locations and keys, and use the last three
        parts of a longer location instead of leaving it unresolved.
    """

    order: Sequence[str] = COARSEST_FIRST
    abbreviations: Mapping[str, str] = field(default_factory=text.ABBREVIATIONS.copy)
    null_text: str | None = NULL_TEXT
    keep_commas: bool = False
    fold: bool = False

    def pieces(self) -> Column:
        """Split each row's location into its comma-separated parts."""
        location = text.location_text(col(LOCATION), self.null_text)
        if self.fold:
            return text.split_and_normalize(location)
        return text.split_on_commas(location, self.keep_commas)

    def part_before(self, arity: Column) -> Column:
        """Return the part preceding the last ``arity`` parts, normalized for lookup, or null if there is none."""
        return text.expand_abbreviation(
            trim(try_element_at(self.pieces(), -arity - 1)), self.abbreviations
        )

    def with_keys(self, df: DataFrame, key_cols: Mapping[int, str]) -> DataFrame:
        """Add a lookup key column per arity, named by ``key_cols``; null if the location has no such key."""
        # Each step is a separate projection, so the next can reuse its result without recomputing it.
        # Higher-order array functions would be shorter, but would disable whole-stage codegen for the scan.
        is_usable = "true" if self.fold else f"size(_pieces) <= {MAX_PARTS}"
        part_cols = {arity: f"_part{arity}" for arity in ARITIES}
        trimmed = {
            name: expr(
                f"if({is_usable}, trim(try_element_at(_pieces, -{arity})), NULL)"
            )
            for arity, name in part_cols.items()
        }
        expanded = {
            name: text.expand_abbreviation(col(name), self.abbreviations)
            for name in part_cols.values()
        }
        keys = {
            name: expr(
                " || ' ' || ".join(part_cols[offset] for offset in range(arity, 0, -1))
            )
            for arity, name in key_cols.items()
        }
        keyed = (
            df.withColumn("_pieces", self.pieces())
            .withColumns(trimmed)
            .withColumns(expanded)
            .withColumns(keys)
        )
        return keyed.drop("_pieces", *part_cols.values())

    def entries(self, dictionaries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Return the highest-priority ``hit`` for each ``probe`` join key, per group of the ``within`` columns."""
        if self.fold:
            dictionaries = keep_first_per_key(
                dictionaries.withColumn("name", text.normalize_text("name")), within
            )
        return select_best_entries(
            rank_dictionaries(dictionaries, self.order), *within, entry_join_key()
        )


def entry_join_key() -> Column:
    """A ranked entry's join key. The arity is part of it: "West, Virginia" must not find West Virginia."""
    return expr("concat(arity, name) AS probe")


def join_suffix_matches(
    df: DataFrame,
    entries: LookupTable,
    rules: DelimitedRules,
    as_of_col: str | None = None,
) -> DataFrame:
    """Join ``entries`` once per arity, adding the match columns that `select_longest_match` reads.

    If ``as_of_col`` is given, each entry's hit must include ``valid_from`` and ``valid_to``, and a row only
    matches the version that was active at the timestamp in that column.
    """

    def join_entries(locations: DataFrame) -> DataFrame:
        join_keys = {
            key: expr(f"concat({arity}, {key})") for arity, key in _KEYS.items()
        }
        locations = rules.with_keys(locations, _KEYS).withColumns(join_keys)
        for arity, hit in _HITS.items():
            if not entries.fits:
                locations = checkpoint(locations)
            is_active = (
                expr(
                    f"({as_of_col} < {hit}.valid_from OR {as_of_col} >= {hit}.valid_to) IS NOT TRUE"
                )
                if as_of_col
                else None
            )
            renamed = entries.reshaped(entries.table.withColumnRenamed("hit", hit))
            locations = renamed.join(locations, on=[_KEYS[arity]], where=is_active)
        return locations.drop(*_KEYS.values())

    # Normalization (``fold``) is expensive and blocks predicate pushdown, so it also runs once per distinct location.
    if entries.fits and not rules.fold:
        return join_entries(df)
    return apply_per_distinct_value(
        df, [LOCATION, as_of_col] if as_of_col else [LOCATION], join_entries
    )


def select_longest_match(matches: DataFrame, output_col: str) -> DataFrame:
    """Reduce the output of `join_suffix_matches` to the match with the most parts."""
    return matches.withColumn(output_col, coalesce(*_HITS.values())).drop(
        *_HITS.values()
    )


class DelimitedResolver(Resolver):
    """Resolves locations against dictionaries with lowercase keys."""

    def __init__(self, dictionaries: DataFrame, rules: DelimitedRules | None = None):
        self.rules = rules or DelimitedRules()
        self.entries = LookupTable.of(self.rules.entries(dictionaries), "probe")

    def version(self) -> str:
        return repr((content_digest(self.entries.table), self.rules))

    def _match(self, df: DataFrame, output_col: str) -> DataFrame:
        return select_longest_match(
            join_suffix_matches(df, self.entries, self.rules), output_col
        )


def attach_place_variants(
    df: DataFrame, entries: Mapping[str, DataFrame], rules: DelimitedRules | None = None
) -> DataFrame:
    """Add one place column for each named result of `DelimitedRules.entries`, reading each location only once."""
    variants = [
        table.select("probe", lit(name).alias("rival"), "hit.place")
        for name, table in entries.items()
    ]
    pivot_exprs = ", ".join(
        f"max(if(rival = '{name}', struct(place), NULL)) AS {name}" for name in entries
    )
    pivoted = (
        reduce(DataFrame.union, variants)
        .groupBy("probe")
        .agg(expr(f"struct({pivot_exprs}) AS hit"))
    )
    matches = join_suffix_matches(
        df, LookupTable.of(pivoted, "probe"), rules or DelimitedRules()
    )
    places = {
        name: coalesce(*(f"{hit}.{name}" for hit in _HITS.values()))["place"]
        for name in entries
    }
    return matches.withColumns(places).drop(*_HITS.values())


def tag_in_every_scope(
    df: DataFrame, dictionaries: DataFrame, rules: DelimitedRules | None = None
) -> DataFrame:
    """Tag ``df`` once for each set of dictionaries, in a single pass over the rows.

    ``dictionaries`` must have a non-null string column ``scope`` identifying each set; the output includes it too.
    """
    rules = rules or DelimitedRules()
    scoped_entries = rules.entries(dictionaries, within=["scope"])
    entries = scoped_entries.groupBy("probe").agg(
        collect_list(struct("scope", "hit.place")).alias("hit")
    )
    matches = join_suffix_matches(df, LookupTable.of(entries, "probe"), rules)
    longest_first = matches.withColumn(
        "_hits", concat(*(coalesce(hit, array()) for hit in _HITS.values()))
    )
    best_matches = longest_first.select(
        "*", posexplode("_hits").alias("_position", "_winner")
    ).where("array_position(_hits.scope, _winner.scope) = _position + 1")
    tagged = best_matches.withColumns(
        {"scope": col("_winner.scope"), PLACE: col("_winner.place")}
    )
    return split_place(
        filter_resolved(tagged.drop("_hits", "_position", "_winner", *_HITS.values()))
    )
