"""The word-span resolver, which finds place names at any position in tokenised text.

A *span* is a word n-gram: consecutive words joined by single spaces. A *hit* is an exact match between a
span and a dictionary key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, posexplode_outer, sha2, unhex, when

from placetag.functions.text import (
    CAPITALISED_NAMES,
    normalize_case,
    location_text,
    words,
)
from placetag.model import (
    ALIAS_LOOKUPS,
    CITY_DICTIONARY,
    FINEST_FIRST,
    LOCATION,
    NULL_TEXT,
)
from placetag.operators.gazetteer import (
    alias_entries,
    select_best_entries,
    project_entries,
    rank_dictionaries,
)
from placetag.operators.lookup import LookupTable
from placetag.operators.resolver import Resolver, apply_per_distinct_value
from placetag.session import content_digest, checkpoint_to_parquet

# Tie-breaking sort keys; the preferred span sorts first.
_RIGHTMOST_LONGEST = "array(-last_word, first_word)"
_LEFTMOST_SHORTEST = "array(last_word, -first_word)"


class SpanIndex:
    """Finds every span that exactly matches a key, in texts of any length.

    A text of n words has n(n+1)/2 spans. To avoid generating them all, each word is first joined to the
    lengths of the keys that start with it, which keeps the cost linear in the length of the text.
    """

    def __init__(
        self, dictionaries: DataFrame, order: Sequence[str], apart: Sequence[str] = ()
    ):
        """Deduplicate keys by dictionary priority in ``order``; dictionaries in ``apart`` keep their own entries."""
        dedup_group = when(col("dictionary").isin(*apart), col("dictionary")).alias(
            "contest"
        )
        entries = select_best_entries(
            rank_dictionaries(dictionaries, order), "name", dedup_group
        ).select("name", "hit")
        self.entries = LookupTable.of(
            entries, "name", longest=expr("max(size(split(name, ' ')))")
        )
        key_prefixes = self.entries.table.selectExpr(
            "substring_index(name, ' ', 1) AS _word",
            "size(split(name, ' ')) AS _length",
        )
        self._openings = self.entries.reshaped(key_prefixes.distinct(), "_word")

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return each candidate ``span`` in the ``words`` array column, with its ``first_word`` and ``last_word``."""
        passthrough_cols = [name for name in df.columns if name != "words"]
        max_key_words = self.entries.measures["longest"] or 1
        span_starts = df.select(
            "*", posexplode_outer("words").alias("_offset", "_word")
        ).selectExpr(
            *passthrough_cols,
            "_offset",
            "_word",
            f"slice(words, _offset + 1, {max_key_words}) AS _ahead",
        )
        return self._openings.join(
            span_starts, "inner", where=expr("_length <= size(_ahead)")
        ).selectExpr(
            *passthrough_cols,
            "_offset + 1 AS first_word",
            "_offset + _length AS last_word",
            "array_join(slice(_ahead, 1, _length), ' ') AS span",
        )

    def find(self, df: DataFrame) -> DataFrame:
        """Return one row per ``hit`` in the ``words`` array column, with 1-based ``first_word`` and ``last_word``."""
        return self.entries.join(self.candidates(df), "inner", on=["span"]).drop("span")

    def mentions(self, df: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
        """Return the case-sensitive hits in ``text_col`` not nested in a longer hit, with the ``keep`` columns.

        Only hits are shuffled, not texts. Rows need no unique ID: identical texts have identical mentions, so
        nested hits are computed once per text hash, and heavily duplicated texts do not cause skew.
        """
        text_hash = unhex(sha2(text_col, 256)).alias("_text")
        span_key_cols = ("_text", "first_word", "last_word")
        hits = checkpoint_to_parquet(
            self.find(df.select(*keep, text_hash, words(text_col).alias("words")))
        )
        leftmost_then_longest = Window.partitionBy("_text").orderBy(
            "first_word", desc("last_word")
        )
        max_prev_end = F.max("last_word").over(
            leftmost_then_longest.rowsBetween(Window.unboundedPreceding, -1)
        )
        nested_spans = (
            hits.select(*span_key_cols)
            .distinct()
            .withColumn("_reach", max_prev_end)
            .where("last_word <= _reach")
        )
        maximal_hits = LookupTable.of(nested_spans.drop("_reach"), *span_key_cols).join(
            hits, "anti"
        )
        return maximal_hits.select(
            *keep,
            "first_word",
            "last_word",
            "hit.matched_key",
            "hit.dictionary",
            "hit.place",
        )


class SpanResolver(Resolver):
    """Resolves locations against case-sensitive dictionaries, falling back to city aliases.

    Hits are ranked by dictionary order, then original case before case-folded, then rightmost end position,
    then longest span. The result struct also includes ``folded``, ``first_word`` and ``last_word``. Each
    distinct location is resolved only once.
    """

    def __init__(
        self,
        dictionaries: DataFrame,
        aliases: DataFrame | None = None,
        *,
        order: Sequence[str] = FINEST_FIRST,
        alias_cities: bool = False,
        capitalised: Sequence[str] = CAPITALISED_NAMES,
        null_text: str | None = NULL_TEXT,
    ):
        """Aliases resolve to an unqualified city name or, with ``alias_cities``, to its place in the city dictionary."""
        self.capitalised = capitalised
        self.null_text = null_text
        entries = project_entries(dictionaries).where(col("dictionary").isin(*order))
        if aliases is not None:
            entries = entries.unionByName(alias_entries(aliases))
        self.index = SpanIndex(
            entries,
            (*order, *ALIAS_LOOKUPS),
            apart=ALIAS_LOOKUPS if alias_cities else (),
        )
        self._alias_places = (
            self._places_of_alias_cities(dictionaries) if alias_cities else None
        )

    def version(self) -> str:
        digests = [
            content_digest(lookup.table)
            for lookup in (self.index.entries, self._alias_places)
            if lookup
        ]
        return repr((digests, self.capitalised, self.null_text))

    def _match(self, df: DataFrame, into: str) -> DataFrame:
        return apply_per_distinct_value(
            df, [LOCATION], lambda locations: self.best_hits(locations, into)
        )

    def match_distinct(self, locations: DataFrame, into: str = "hit") -> DataFrame:
        """Like `match`, for input that is already deduplicated by location."""
        hits = self.best_hits(locations, into).withColumnRenamed(LOCATION, "_location")
        return locations.join(hits, expr(f"{LOCATION} <=> _location"), "left").drop(
            "_location"
        )

    def readings(self, locations: DataFrame) -> DataFrame:
        """Return two rows of ``words`` per location: original case and case-folded, flagged by ``folded``."""
        tokenized = locations.select(
            LOCATION, words(location_text(col(LOCATION), self.null_text)).alias("typed")
        )
        variant_words = when(
            col("folded"), normalize_case("typed", self.capitalised)
        ).otherwise(col("typed"))
        case_variants = tokenized.withColumn(
            "folded", expr("explode(array(false, true))")
        )
        return case_variants.select(LOCATION, "folded", variant_words.alias("words"))

    def best_hits(self, locations: DataFrame, into: str = "hit") -> DataFrame:
        """Return the top-ranked hit for each of the distinct ``locations``, omitting unmatched ones."""
        hits = self.index.find(self.readings(locations)).withColumn(
            "position", expr(_RIGHTMOST_LONGEST)
        )
        if self._alias_places is not None:
            hits = self._follow_aliases(hits)
        hit_sql = "struct(hit.dictionary, hit.matched_key, hit.place, folded, first_word, last_word)"
        return hits.groupBy(LOCATION).agg(
            expr(f"min_by({hit_sql}, struct(hit.rank, folded, position))").alias(into)
        )

    def _places_of_alias_cities(self, dictionaries: DataFrame) -> LookupTable:
        """Map each alias's target city to its city dictionary ``entry`` by case-sensitive span matching."""
        aliases = self.index.entries.table.where(
            col("hit.dictionary").isin(*ALIAS_LOOKUPS)
        )
        cities = aliases.select(
            col("hit.place").alias("city"), words("hit.place").alias("words")
        )
        hits = SpanIndex(dictionaries, [CITY_DICTIONARY]).find(cities)
        return LookupTable.of(
            hits.groupBy("city").agg(
                expr(f"min_by(hit, {_RIGHTMOST_LONGEST}) AS entry")
            ),
            "city",
        )

    def _follow_aliases(self, hits: DataFrame) -> DataFrame:
        """Resolve each alias lookup's leftmost, shortest original-case hit to a place, dropping unknown cities."""
        is_alias = col("hit.dictionary").isin(*ALIAS_LOOKUPS)
        sort_key = when(is_alias, expr(_LEFTMOST_SHORTEST)).otherwise(col("position"))
        candidates = hits.where(~(is_alias & col("folded"))).withColumn(
            "position", sort_key
        )
        best_hit = expr(
            "min_by(struct(hit, folded, first_word, last_word, position), struct(folded, position))"
        )
        best_per_lookup = (
            candidates.groupBy(LOCATION, "hit.rank")
            .agg(best_hit.alias("best"))
            .select(LOCATION, "best.*")
        )
        joined = self._alias_places.join(
            best_per_lookup.withColumn("city", when(is_alias, col("hit.place")))
        )
        place = when(is_alias, col("entry.place")).otherwise(col("hit.place"))
        valid_hits = joined.where(~is_alias | col("entry").isNotNull())
        return valid_hits.withColumn("hit", col("hit").withField("place", place))
