"""Streaming job that maintains a table of each user's latest known place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct
from pyspark.sql.streaming import StreamingQuery

from placetag.functions.times import descending_time_key
from placetag.model import LOCATION, PLACE
from placetag.operators.lookup import LookupTable
from placetag.operators.resolver import Resolver
from placetag.plans.study import Study
from placetag.sources.stored_tables import KeyedTable
from placetag.streaming.stream import MessageStream, replay

_SCHEMA = "user_id bigint, place string, first_seen timestamp_ntz, last_seen timestamp_ntz, tagged_rows bigint"


def users_table(stream: MessageStream) -> KeyedTable:
    """Return the table maintained by `start_latest_places`."""
    return KeyedTable(stream.spark, stream.output_folder, ["user_id"], _SCHEMA)


def _aggregate_by_user(df: DataFrame) -> DataFrame:
    """Aggregate to one row per user. Input rows use the table schema and may be messages or partial aggregates."""
    return df.groupBy("user_id").agg(
        min_by("place", struct(descending_time_key("last_seen"), "place")).alias(
            "place"
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("tagged_rows").alias("tagged_rows"),
    )


def start_latest_places(stream: MessageStream, resolver: Resolver) -> StreamingQuery:
    """Maintain one row per user with their latest place, even if messages arrive out of order.

    The table is the only state: each batch is aggregated by user and merged with only those users' existing rows.
    """
    table = users_table(stream)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch < batch_id:
            tagged_df = resolver.tag(batch_df.where("user_id IS NOT NULL")).selectExpr(
                "user_id",
                f"{PLACE} AS place",
                "collected_at AS first_seen",
                "collected_at AS last_seen",
                "1L AS tagged_rows",
            )
            updates = LookupTable.of(_aggregate_by_user(tagged_df), "user_id")
            table.upsert(
                _aggregate_by_user(updates.table.unionByName(table.rows_for(updates))),
                batch_id=batch_id,
            )

    return stream.start(upsert_batch)


def stream_user_latest_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the messages and return each user's latest known place."""
    study = Study(spark, sf_dir)
    messages_df = study.messages.select("user_id", "collected_at", LOCATION)
    return users_table(
        replay(messages_df, lambda stream: start_latest_places(stream, study.delimited))
    ).read()
