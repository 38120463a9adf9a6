"""Forward-fill places for unresolved messages from each user's profile history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from placetag.operators.lookup import LookupTable
from placetag.operators.resolver import Resolver
from placetag.operators.timeline import with_previous_value
from placetag.plans.study import Study
from placetag.session import checkpoint_to_parquet

_AS_OF_COLUMNS = ("user_id", "collected_at")


def forward_fill_places(messages: DataFrame, resolver: Resolver) -> DataFrame:
    """Return unresolved messages with the user's latest ``place`` as of collection time, and its ``seen_at``.

    Messages whose user had no known place by that time are dropped.
    """
    with_user = messages.where("user_id IS NOT NULL")
    resolved = checkpoint_to_parquet(
        resolver.attach_place(with_user, "place").select(
            "message_id", *_AS_OF_COLUMNS, "place"
        )
    )
    snapshots = resolved.groupBy(*_AS_OF_COLUMNS).agg(
        F.min("place").alias("place"), expr("bool_or(place IS NULL) AS wanted")
    )
    snapshots_to_fill = with_previous_value(snapshots, *_AS_OF_COLUMNS, "place").where(
        "wanted"
    )
    fill_values = snapshots_to_fill.selectExpr(
        *_AS_OF_COLUMNS,
        "coalesce(place, previous.place) AS place",
        "if(place IS NULL, previous.collected_at, collected_at) AS seen_at",
    )
    return LookupTable.of(fill_values.dropna(), *_AS_OF_COLUMNS).join(
        resolved.where("place IS NULL").drop("place"), "inner"
    )


def fill_from_user_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return unresolved messages filled with the last known place from the user's profile."""
    study = Study(spark, sf_dir)
    return forward_fill_places(study.messages, study.delimited)
