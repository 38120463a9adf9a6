"""Streaming alerts that notify dictionary editors of unresolved locations shared by multiple users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from placetag.model import LOCATION
from placetag.operators.lookup import LookupTable
from placetag.operators.ranking import top_per_group
from placetag.operators.resolver import Resolver
from placetag.plans.study import Study
from placetag.sources.stored_tables import BatchFolder, KeyedTable
from placetag.streaming.stream import MessageStream, replay

_TERMS_SCHEMA = (
    "term string, arrivals array<struct<arrived_at: timestamp_ntz, user_id: bigint>>"
)
_ALERTS_SCHEMA = "term string, first_seen timestamp_ntz, alerted_at timestamp_ntz"


def read_alerts(stream: MessageStream) -> DataFrame:
    """Read all alerts, each with the ``batch_id`` that raised it."""
    return BatchFolder(stream.spark, stream.output("alerts")).read(_ALERTS_SCHEMA)


def _changed_terms(
    unresolved_df: DataFrame, terms_table: KeyedTable, users: int
) -> DataFrame:
    """Return the earliest ``arrivals`` for each term in the batch that was still below the ``users`` threshold."""
    first_seen = F.min("arrived_at").alias("arrived_at")
    arrivals_df = (
        unresolved_df.withColumnRenamed("collected_at", "arrived_at")
        .groupBy("term", "user_id")
        .agg(first_seen)
    )
    earliest = LookupTable.of(
        top_per_group(arrivals_df, ["term"], ["arrived_at", "user_id"], users).drop(
            "rank_no"
        ),
        "term",
    )

    existing_df = terms_table.rows_for(earliest).select(
        "term", size("arrivals").alias("known"), inline("arrivals")
    )
    combined_df = existing_df.unionByName(
        earliest.table.withColumn("known", lit(0))
    ).repartition("term")
    per_user_df = combined_df.groupBy("term", "user_id").agg(
        first_seen, F.max("known").alias("known")
    )
    merged_df = per_user_df.groupBy("term").agg(
        F.slice(
            sort_array(collect_list(struct("arrived_at", "user_id"))), 1, users
        ).alias("arrivals"),
        F.max("known").alias("known"),
    )
    return merged_df.where(col("known") < users).drop("known")


def start_watchlist(
    stream: MessageStream, resolver: Resolver, users: int = 3
) -> StreamingQuery:
    """Raise one alert per unresolved term, in the batch where its distinct user count reaches ``users``.

    At most that many users are stored per term, and they are selected before the shuffle, so a term with
    millions of users costs no more than any other. State never expires.
    """
    alerts_sink = BatchFolder(stream.spark, stream.output("alerts"))
    terms_table = KeyedTable(
        stream.spark, stream.output("terms"), ["term"], _TERMS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if terms_table.last_batch < batch_id:
            unresolved_df = resolver.unresolved_terms(
                batch_df.where("user_id IS NOT NULL")
            )
            terms_table.upsert(
                _changed_terms(unresolved_df, terms_table, users), batch_id=batch_id
            )
        times = col("arrivals.arrived_at")
        triggered_df = terms_table.last_change().where(size("arrivals") == users)
        alerts_df = triggered_df.select(
            "term", times[0].alias("first_seen"), times[users - 1].alias("alerted_at")
        )
        alerts_sink.append(alerts_df, batch_id)

    return stream.start(process_batch)


def stream_unresolved_watchlist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the messages and return one alert per unresolved location with at least three distinct users."""
    study = Study(spark, sf_dir)
    messages_df = study.messages.select("user_id", "collected_at", LOCATION)
    return read_alerts(
        replay(messages_df, lambda stream: start_watchlist(stream, study.delimited))
    ).drop("batch_id")
