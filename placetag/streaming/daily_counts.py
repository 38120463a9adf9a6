"""Streaming daily message counts per country.

A watermark would silently drop late rows, and a single bad timestamp could advance it past all other rows. Instead,
this job stores the IDs it has counted and deduplicates each batch against only the batches with overlapping dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from placetag.model import LOCATION
from placetag.operators.resolver import Resolver
from placetag.plans.study import Study
from placetag.sources.stored_tables import BatchFolder, KeyedTable
from placetag.streaming.stream import MessageStream, replay

_DAY_KEY = ("user_country", "created_day")
_DAY_KEY_SCHEMA = "user_country string, created_day date"
_IDS_SCHEMA = f"{_DAY_KEY_SCHEMA}, message_id bigint"
_COUNTS_SCHEMA = (
    f"{_DAY_KEY_SCHEMA}, message_count bigint, late_rows bigint, first_batch bigint"
)


class DailyCounts:
    """Manages the job's outputs: the ``counts`` table, the ``late`` rows and the ``counted_ids``."""

    def __init__(self, stream: MessageStream):
        self.table = KeyedTable(
            stream.spark, stream.output("counts"), _DAY_KEY, _COUNTS_SCHEMA
        )
        self.late = BatchFolder(stream.spark, stream.output("late"))
        self._counted = BatchFolder(stream.spark, stream.output("counted_ids"))

    def read(self) -> DataFrame:
        """Return the counts of distinct on-time messages and of late rows per country and day."""
        return self.table.read().drop("first_batch")

    def add(
        self,
        batch_df: DataFrame,
        batch_id: int,
        resolver: Resolver,
        max_delay_days: int,
    ) -> None:
        """Add a batch to the counts. The counts table is written last, and a retry skips completed writes."""
        if self.table.last_batch >= batch_id:
            return
        dated_df = batch_df.withColumn("created_day", col("created_at").cast("date"))
        is_late = expr(f"collected_at > created_at + INTERVAL {max_delay_days:d} DAYS")
        tagged_df = resolver.tag(dated_df).where("user_country <> ''")
        self.late.append(tagged_df.where(is_late), batch_id)

        counted_df = self._counted.read(
            _IDS_SCHEMA, self._batches_sharing_days(dated_df.where(~is_late), batch_id)
        )
        incoming_df = tagged_df.where(~is_late).select(
            *_DAY_KEY, "message_id", lit(batch_id).alias("batch_id")
        )
        deduped_df = (
            counted_df.union(incoming_df)
            .groupBy(*_DAY_KEY, "message_id")
            .agg(F.min("batch_id").alias("batch_id"))
        )
        self._counted.append(
            deduped_df.where(col("batch_id") == batch_id).drop("batch_id"), batch_id
        )

        self.table.upsert(self._changed_counts(batch_id), batch_id=batch_id)

    def _batches_sharing_days(self, on_time_df: DataFrame, batch_id: int) -> range:
        if not self.table.exists:
            return range(0)
        overlap_df = self.table.read().join(
            on_time_df.select("created_day").distinct(), "created_day"
        )
        return range(
            overlap_df.agg(coalesce(F.min("first_batch"), lit(batch_id))).first()[0],
            batch_id,
        )

    def _changed_counts(self, batch_id: int) -> DataFrame:
        new_ids_df = self._counted.read(_DAY_KEY_SCHEMA, [batch_id]).selectExpr(
            "*", "1L AS message_count", "batch_id AS first_batch"
        )
        new_late_df = self.late.read(_DAY_KEY_SCHEMA, [batch_id]).selectExpr(
            "*", "1L AS late_rows"
        )
        increments_df = new_ids_df.unionByName(new_late_df, allowMissingColumns=True)
        grouped = (
            self.table.read()
            .unionByName(increments_df, allowMissingColumns=True)
            .groupBy(*_DAY_KEY)
        )
        totals_df = grouped.agg(
            zeroifnull(F.sum("message_count")).alias("message_count"),
            zeroifnull(F.sum("late_rows")).alias("late_rows"),
            F.min("first_batch").alias("first_batch"),
            count("batch_id").alias("additions"),
        )
        return totals_df.where("additions > 0").drop("additions")


def start_daily_counts(
    stream: MessageStream, resolver: Resolver, max_delay_days: int = 7
) -> StreamingQuery:
    """Keep `DailyCounts` up to date. A row is late if collected more than ``max_delay_days`` days after creation."""
    counts = DailyCounts(stream)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.add(batch_df, batch_id, resolver, max_delay_days)

    return stream.start(process_batch)


def stream_daily_country_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the messages and return deduplicated daily counts per country, with late rows counted separately."""
    study = Study(spark, sf_dir)
    messages_df = study.messages.select(
        "message_id", "created_at", "collected_at", LOCATION
    )
    return DailyCounts(
        replay(messages_df, lambda stream: start_daily_counts(stream, study.delimited))
    ).read()
