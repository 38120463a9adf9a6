"""Streaming jobs that tag incoming messages. They are stateless, so late data needs no special handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from placetag.model import LOCATION, PLACE, PLACE_COLUMNS, PLACE_SCHEMA
from placetag.operators.edits import VersionedResolver
from placetag.operators.resolver import Resolver, filter_resolved, split_place
from placetag.plans.study import Study
from placetag.sources.stored_tables import BatchFolder
from placetag.streaming.stream import MessageStream, replay


def start_tagging(stream: MessageStream, resolver: Resolver) -> StreamingQuery:
    """Tag incoming messages and append the resolved ones to a `BatchFolder` partitioned by month."""
    sink = BatchFolder(stream.spark, stream.output_folder)
    return stream.start(
        lambda df, batch_id: sink.append(
            resolver.tag(df), batch_id, partition_by=["period"]
        )
    )


def start_routing(stream: MessageStream, resolver: Resolver) -> StreamingQuery:
    """Route each message to the ``destination=tagged`` or ``destination=unresolved`` partition of a `BatchFolder`.

    Both partitions are committed in one atomic step.
    """
    sink = BatchFolder(stream.spark, stream.output_folder)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        destination = when(col(PLACE).isNull(), "unresolved").otherwise("tagged")
        routed_df = split_place(resolver.attach_place(batch_df)).withColumn(
            "destination", destination
        )
        sink.append(routed_df, batch_id, partition_by=["destination"])

    return stream.start(route_batch)


def start_versioned_tagging(
    stream: MessageStream, resolver: VersionedResolver
) -> StreamingQuery:
    """Append messages that resolve as of their collection time, with the ``edit_id`` that determined their place."""
    sink = BatchFolder(stream.spark, stream.output_folder)

    def tag_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched_df = resolver.match(batch_df).withColumns(
            {PLACE: col("hit.place"), "edit_id": col("hit.edit_id")}
        )
        sink.append(filter_resolved(matched_df.drop("hit")), batch_id)

    return stream.start(tag_batch)


def stream_tag_delimited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the messages through the comma-delimited resolver and return the tagged rows."""
    study = Study(spark, sf_dir)
    messages_df = study.messages.select(
        "message_id", "user_id", "period", "collected_at", LOCATION
    )
    replayed = replay(
        messages_df, lambda stream: start_tagging(stream, study.delimited)
    )
    tagged_df = BatchFolder(spark, replayed.output_folder).read(
        f"{replayed.schema}, {PLACE_SCHEMA}"
    )
    return tagged_df.select(*messages_df.columns, *PLACE_COLUMNS)


def stream_tag_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the messages through the word-span resolver and return both tagged and unresolved rows."""
    study = Study(spark, sf_dir)
    messages_df = study.messages.select(
        "message_id", "period", "collected_at", LOCATION
    )
    replayed = replay(messages_df, lambda stream: start_routing(stream, study.spans))
    routed_df = BatchFolder(spark, replayed.output_folder).read(
        f"{replayed.schema}, {PLACE_SCHEMA}, destination string"
    )
    return routed_df.select(
        "message_id", "period", LOCATION, "destination", *PLACE_COLUMNS
    )


def stream_tag_with_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the messages and return the rows tagged using the dictionaries as of each message's collection time."""
    study = Study(spark, sf_dir)
    resolver = VersionedResolver(study.prepared, study.table("gazetteer_edits"))
    messages_df = study.messages.select("message_id", "collected_at", LOCATION)
    replayed = replay(
        messages_df, lambda stream: start_versioned_tagging(stream, resolver)
    )
    return (
        BatchFolder(spark, replayed.output_folder)
        .read(f"{replayed.schema}, {PLACE} string, edit_id long")
        .drop("batch_id")
    )
