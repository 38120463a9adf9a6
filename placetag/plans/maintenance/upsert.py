"""Upsert the latest version of each message into a tagged table, for sources that deliver messages more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from placetag.model import LOCATION
from placetag.operators.lookup import LookupTable
from placetag.operators.resolver import Resolver, filter_resolved, split_place
from placetag.plans.maintenance.batches import HISTORY_BATCHES, get_pending_batches
from placetag.plans.study import Study
from placetag.session import new_work_folder
from placetag.sources.stored_tables import KeyedTable

KEY = "message_id"

# The latest version of a message is the maximum by these columns, with the remaining columns as tie-breakers.
VERSION_ORDER = ("collected_at", "period", LOCATION)


class CurrentMessages:
    """A stored table of the latest version of each message. Merges are idempotent and order-independent.

    A message whose latest version does not resolve is soft-deleted by storing that version without a place.
    This tombstone prevents a late-arriving older version from restoring the message.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, [KEY])

    def read(self) -> DataFrame:
        """Return the latest version of each message with its place columns, excluding tombstones."""
        return split_place(filter_resolved(self.table.read()))

    def merge(
        self, batch: DataFrame, resolver: Resolver, periods: Sequence[str] = ()
    ) -> None:
        """Apply a batch of messages as inserts, updates and deletes, and record its ``periods`` as merged."""
        version_columns = [
            *VERSION_ORDER,
            *(name for name in batch.columns if name not in (KEY, *VERSION_ORDER)),
        ]
        version = struct(*version_columns)
        latest = batch.groupBy(KEY).agg(F.max(version).alias("version"))
        if self.table.exists:
            incoming = LookupTable.of(latest, KEY)
            stored = self.table.rows_for(incoming).select(
                col(KEY).alias("stored_id"), version.alias("stored")
            )
            latest = incoming.table.join(
                stored, expr(f"{KEY} = stored_id AND stored >= version"), "anti"
            )
        self.table.upsert(
            resolver.attach_place(
                latest.select(KEY, "version.*").select(*batch.columns)
            ),
            periods,
        )

    def catch_up(
        self, messages: DataFrame, resolver: Resolver, batch_count: int | None = None
    ) -> None:
        """Merge the months that have not been merged yet."""
        for periods in get_pending_batches(messages, self.table.finished, batch_count):
            self.merge(messages.where(col("period").isin(*periods)), resolver, periods)
        if not self.table.exists:
            self.merge(messages, resolver)


def upsert_tagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the study's months in batches into a table holding the latest tagged row per message."""
    study = Study(spark, sf_dir)
    current = CurrentMessages(spark, new_work_folder(spark, "current"))
    current.catch_up(
        study.messages.select(KEY, "period", "collected_at", LOCATION),
        study.delimited,
        HISTORY_BATCHES,
    )
    return current.read()
