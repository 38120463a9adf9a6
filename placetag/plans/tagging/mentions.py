"""Extract all place mentions from text, rather than only the best match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    lit,
    nullif,
    sort_array,
)

from placetag.functions.places import place_field
from placetag.model import FINEST_FIRST, LOCATION
from placetag.operators.spans import SpanIndex
from placetag.plans.study import Study


def find_place_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every place mentioned in each message's text, with its word positions."""
    study = Study(spark, sf_dir)
    return SpanIndex(study.filtered, FINEST_FIRST).mentions(
        study.messages, "message", keep=["message_id"]
    )


def multi_country_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return profile locations that mention places in multiple countries, where a single tag would be misleading."""
    study = Study(spark, sf_dir)
    mentions = SpanIndex(study.filtered, FINEST_FIRST).mentions(
        study.locations, LOCATION, keep=[LOCATION, "row_count"]
    )
    country = nullif(place_field("place", "user_country"), lit(""))
    summary = mentions.groupBy(LOCATION, "row_count").agg(
        sort_array(collect_set(country)).alias("countries"),
        count("*").cast("int").alias("mention_count"),
    )
    return summary.where("size(countries) > 1").select(
        LOCATION, "countries", "mention_count", "row_count"
    )


def mention_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct messages and users for each pair of author country and mentioned country."""
    study = Study(spark, sf_dir)
    with_country = study.tagged.where("user_country <> ''").withColumnRenamed(
        "user_country", "from_country"
    )
    index = SpanIndex(study.filtered, FINEST_FIRST)
    mentions = index.mentions(
        with_country, "message", keep=["from_country", "message_id", "user_id"]
    )
    country_pairs = mentions.withColumn(
        "to_country", place_field("place", "user_country")
    ).where("to_country <> ''")
    return country_pairs.groupBy("from_country", "to_country").agg(
        count_distinct("message_id").alias("message_count"),
        count_distinct("user_id").alias("user_count"),
    )
