"""The resolver base class and shared helpers for tagging rows from dictionary hits."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from placetag.functions.places import place_field
from placetag.functions.text import normalize_term
from placetag.model import LOCATION, PLACE, PLACE_FIELDS
from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint


class Resolver(ABC):
    """Resolves a free-text column to a place. All other columns pass through unchanged."""

    @abstractmethod
    def version(self) -> str:
        """Return a fingerprint that two resolvers share only if they produce the same results."""

    @abstractmethod
    def _match(self, df: DataFrame, into: str) -> DataFrame:
        """Implement `match` for the ``user_location`` column."""

    def match(
        self, df: DataFrame, into: str = "hit", column: str = LOCATION
    ) -> DataFrame:
        """Add the best match as a struct of ``dictionary``, ``matched_key`` and ``place``, or null if unmatched.

        An entry with a null place can still be the best match, leaving its rows unresolved. Returns exactly
        one row per input row.
        """
        if column not in df.columns:
            raise ValueError(f"The input has no {column} column, only {df.columns}")
        if column == LOCATION:
            return self._match(df, into)
        matched = self._match(
            df.withColumnsRenamed({LOCATION: "_set_aside", column: LOCATION}), into
        )
        return matched.withColumnsRenamed({LOCATION: column, "_set_aside": LOCATION})

    def attach_place(
        self, df: DataFrame, into: str = PLACE, column: str = LOCATION
    ) -> DataFrame:
        """Add each row's resolved place, or null if unresolved."""
        return (
            self.match(df, "_winner", column)
            .withColumn(into, col("_winner.place"))
            .drop("_winner")
        )

    def tag(self, df: DataFrame, column: str = LOCATION) -> DataFrame:
        """Filter to the rows that resolve and add the five place columns."""
        return split_place(filter_resolved(self.attach_place(df, column=column)))

    def unresolved(self, df: DataFrame) -> DataFrame:
        """Return the unresolved rows, which `tag` drops."""
        return self.attach_place(df, "_place").where("_place IS NULL").drop("_place")

    def unresolved_terms(self, df: DataFrame) -> DataFrame:
        """Return the unresolved rows with their normalised location as ``term``, excluding empty terms."""
        return (
            self.unresolved(df)
            .withColumn("term", normalize_term(LOCATION))
            .where("term <> ''")
        )


def filter_resolved(df: DataFrame) -> DataFrame:
    """Drop rows with a null place."""
    return df.where(f"{PLACE} IS NOT NULL")


def split_place(df: DataFrame) -> DataFrame:
    """Split each row's place into city, district, state and country columns."""
    return df.withColumns({name: place_field(PLACE, name) for name in PLACE_FIELDS})


def count_locations(messages: DataFrame) -> DataFrame:
    """Return each distinct location with its ``row_count``, so reports need not resolve every message."""
    return messages.groupBy(LOCATION).agg(count("*").alias("row_count"))


def apply_per_distinct_value(
    df: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the distinct values of ``columns`` and join the results back to ``df``."""
    key_counts = checkpoint(df.groupBy(*columns).count())
    return LookupTable.of(transform(key_counts.drop("count")), *columns).join(
        df, usage=key_counts
    )
