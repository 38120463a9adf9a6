"""Analysis of user home locations, relocations and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    lit,
    min_by,
    percentile_approx,
    struct,
    to_date,
)

from placetag.functions.periods import PERIOD_FORMAT
from placetag.functions.places import place_field
from placetag.functions.times import descending_time_key
from placetag.model import PLACE
from placetag.operators.graph import propagate_labels
from placetag.operators.lookup import LookupTable
from placetag.operators.timeline import merge_into_intervals, with_previous_value
from placetag.plans.study import Study


def infer_home_places(tagged: DataFrame) -> DataFrame:
    """Return one row per user with their most frequent place by message count, breaking ties by most recently seen."""
    user_place_stats = (
        tagged.where("user_id IS NOT NULL")
        .groupBy("user_id", PLACE)
        .agg(
            count_distinct("message_id").alias("messages"),
            F.max("collected_at").alias("last_seen"),
        )
    )
    home_places = user_place_stats.groupBy("user_id").agg(
        min_by(
            PLACE, struct(-col("messages"), descending_time_key("last_seen"), PLACE)
        ).alias("home_place"),
        F.max("messages").alias("home_messages"),
        count("*").alias("place_count"),
        (F.max("messages") / F.sum("messages")).alias("home_share"),
    )
    level_cols = [
        place_field("home_place", name).alias(name)
        for name in ("user_admin1", "user_country")
    ]
    return home_places.select(
        "user_id",
        "home_place",
        *level_cols,
        "home_messages",
        "place_count",
        "home_share",
    )


def infer_home_countries(tagged: DataFrame) -> DataFrame:
    """Return ``user_id, country`` for users whose home place has a country."""
    return (
        infer_home_places(tagged)
        .where("user_country <> ''")
        .selectExpr("user_id", "user_country AS country")
    )


def build_reply_edges(messages: DataFrame) -> DataFrame:
    """Return a ``node, neighbour`` edge for each reply from one user to another."""
    return messages.where("user_id <> reply_to_user_id").selectExpr(
        "user_id AS node", "reply_to_user_id AS neighbour"
    )


def _get_place_observations(tagged: DataFrame) -> DataFrame:
    """Deduplicate to one ``place`` per user and collection timestamp."""
    return (
        tagged.where("user_id IS NOT NULL")
        .groupBy("user_id", "collected_at")
        .agg(F.min(PLACE).alias("place"))
    )


def user_home_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's home place, the most frequent place among their tagged messages."""
    return infer_home_places(Study(spark, sf_dir).tagged)


def user_place_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's profile place history as chronologically numbered validity intervals."""
    history = merge_into_intervals(
        _get_place_observations(Study(spark, sf_dir).tagged),
        "user_id",
        "collected_at",
        "place",
    )
    country = place_field("place", "user_country").alias("user_country")
    return history.select(
        "user_id",
        "spell_no",
        "place",
        country,
        "valid_from",
        "valid_to",
        "observations",
    )


def relocation_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count profile country changes by month, origin and destination."""
    observations = _get_place_observations(Study(spark, sf_dir).tagged)
    country = coalesce(place_field("place", "user_country"), lit("")).alias(
        "to_country"
    )
    transitions = with_previous_value(
        observations.select("user_id", "collected_at", country),
        "user_id",
        "collected_at",
        "to_country",
    )
    relocations = transitions.withColumn(
        "from_country", col("previous.to_country")
    ).where("from_country <> to_country AND from_country <> '' AND to_country <> ''")
    month = date_format(to_date("collected_at"), PERIOD_FORMAT).alias("move_period")
    return relocations.groupBy(month, "from_country", "to_country").agg(
        count("*").alias("move_count"), count_distinct("user_id").alias("user_count")
    )


def reply_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count replies by the sender's country and the recipient's home country (null if unknown)."""
    tagged = Study(spark, sf_dir).tagged
    replies = tagged.where(
        "user_country <> '' AND user_id <> reply_to_user_id"
    ).selectExpr(
        "user_country AS from_country", "message_id", "user_id", "reply_to_user_id"
    )
    home_country_lookup = LookupTable.of(
        infer_home_countries(tagged).toDF("reply_to_user_id", "to_country"),
        "reply_to_user_id",
    )
    flows = (
        home_country_lookup.join(replies)
        .groupBy("from_country", "to_country")
        .agg(
            count_distinct("message_id").alias("reply_count"),
            count_distinct("user_id").alias("sender_count"),
        )
    )
    total_replies = F.sum("reply_count").over(Window.partitionBy("from_country"))
    return flows.withColumn("share", col("reply_count") / total_replies)


def propagate_home_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer a country for users without a usable location by label propagation over the reply graph."""
    study = Study(spark, sf_dir)
    labelled = propagate_labels(
        build_reply_edges(study.messages),
        infer_home_countries(study.tagged).toDF("node", "label"),
    )
    return labelled.toDF("user_id", "country", "round_no", "votes")


def approx_user_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of messages per user by country, to show whether a few accounts dominate."""
    tagged = Study(spark, sf_dir).tagged.where(
        "user_id IS NOT NULL AND user_country <> ''"
    )
    user_activity = tagged.groupBy("user_country", "user_id").agg(
        count_distinct("message_id").alias("activity")
    )
    country_stats = user_activity.groupBy("user_country").agg(
        count("*").alias("user_count"),
        percentile_approx("activity", [0.5, 0.9, 0.99], accuracy=10_000).alias(
            "quantiles"
        ),
        F.max("activity").alias("max_activity"),
    )
    quantile_cols = [
        col("quantiles")[index].alias(name)
        for index, name in enumerate(("p50", "p90", "p99"))
    ]
    return country_stats.select(
        "user_country", "user_count", *quantile_cols, "max_activity"
    )
