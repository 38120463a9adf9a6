"""A persistent cache that maps every processed location string to its resolved place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from placetag.model import LOCATION
from placetag.operators.lookup import LookupTable
from placetag.operators.resolver import Resolver
from placetag.plans.maintenance.batches import HISTORY_BATCHES, get_pending_batches
from placetag.plans.study import Study
from placetag.session import new_work_folder
from placetag.sources.stored_tables import KeyedTable


class LocationCache:
    """Resolved places and usage counts keyed by location. Unresolved locations are cached too."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, [LOCATION])

    def read(self) -> DataFrame:
        return self.table.read()

    def refresh(
        self, messages: DataFrame, resolver: Resolver, batch_count: int | None = None
    ) -> None:
        """Load each unprocessed month of ``messages`` in full, resolving only uncached locations.

        If the dictionaries or rules have changed since the last refresh, all cached locations are re-resolved first.
        """
        version = resolver.version()
        if self.table.exists and self.table.basis != version:
            recomputed = resolver.attach_place(
                self.read().withColumnRenamed("place", "old_place"), "place"
            )
            changed = recomputed.where("place IS DISTINCT FROM old_place").select(
                *self.table.schema.names
            )
            self.table.upsert(changed, basis=version)
        for periods in get_pending_batches(messages, self.table.finished, batch_count):
            self._add(
                messages.where(col("period").isin(*periods)), resolver, periods, version
            )
        if not self.table.exists:
            self._add(messages, resolver, (), version)

    def _add(
        self, batch: DataFrame, resolver: Resolver, periods: Sequence[str], version: str
    ) -> None:
        usage = (
            batch.dropna(subset=[LOCATION])
            .groupBy(LOCATION)
            .agg(
                F.min("period").alias("first_period"),
                F.max("period").alias("last_period"),
                count_distinct("period").alias("period_count"),
                count("*").alias("row_count"),
            )
        )
        if self.table.exists:
            incoming = LookupTable.of(usage, LOCATION)
            cached = self.table.rows_for(incoming).select(
                LOCATION, struct("*").alias("cached")
            )
            updates = incoming.table.join(cached, LOCATION).selectExpr(
                LOCATION,
                "cached.place",
                "least(first_period, cached.first_period) AS first_period",
                "greatest(last_period, cached.last_period) AS last_period",
                "period_count + cached.period_count AS period_count",
                "row_count + cached.row_count AS row_count",
            )
            upserts = updates.unionByName(
                resolver.attach_place(
                    incoming.table.join(cached, LOCATION, "anti"), "place"
                )
            )
        else:
            upserts = resolver.attach_place(usage, "place")
        self.table.upsert(
            upserts.select(LOCATION, "place", *usage.columns[1:]),
            periods,
            basis=version,
        )


def refresh_location_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a cache of resolved locations from the study's months, in batches."""
    study = Study(spark, sf_dir)
    cache = LocationCache(spark, new_work_folder(spark, "location-cache"))
    cache.refresh(study.messages, study.delimited, HISTORY_BATCHES)
    return cache.read()
