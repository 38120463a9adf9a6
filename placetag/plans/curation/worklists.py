"""Reports that prioritize locations for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, explode, expr

from placetag.functions.geo import NEAR_KM, has_valid_point
from placetag.model import LOCATION
from placetag.operators.lookup import LookupTable
from placetag.operators.nearest import NearestCityIndex
from placetag.operators.ranking import top_per_group
from placetag.plans.study import Study
from placetag.session import checkpoint, checkpoint_and_measure


def top_unresolved_locations(
    spark: SparkSession, sf_dir: str, per_month: int = 20
) -> DataFrame:
    """Return each month's top unresolved locations by user count."""
    study = Study(spark, sf_dir)
    usage = (
        study.delimited.unresolved_terms(study.messages)
        .groupBy("period", "term")
        .agg(
            count_distinct("user_id").alias("user_count"), count("*").alias("row_count")
        )
    )
    top = top_per_group(
        usage, ["period"], [desc("user_count"), desc("row_count"), "term"], per_month
    )
    return top.select("period", "rank_no", "term", "user_count", "row_count")


def find_frequent_locations(messages: DataFrame, min_share: float) -> DataFrame:
    """Return locations that account for at least ``min_share`` of non-null location rows, with their ``row_count``.

    The first pass builds a fixed-size frequent-items summary with no false negatives, and the second counts
    only its candidates. The long tail of rare strings is never shuffled.
    """
    locations = messages.select(LOCATION).dropna()
    summary = locations.freqItems([LOCATION], support=min_share / 2)
    candidates = summary.select(explode(summary.columns[0]).alias(LOCATION)).withColumn(
        "candidate", col(LOCATION)
    )
    counts, metrics = checkpoint_and_measure(
        LookupTable.of(candidates, LOCATION)
        .join(locations)
        .groupBy("candidate")
        .count(),
        rows=F.sum("count"),
    )
    frequent = counts.dropna().where(col("count") >= min_share * (metrics["rows"] or 0))
    return frequent.toDF(LOCATION, "row_count")


def approx_frequent_locations(
    spark: SparkSession, sf_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Return the most frequent locations and their resolved places, since mistagging one skews every count."""
    study = Study(spark, sf_dir)
    frequent = find_frequent_locations(study.messages, min_share).withColumnRenamed(
        "row_count", "row_estimate"
    )
    return study.delimited.attach_place(frequent, "place")


def mine_aliases(spark: SparkSession, sf_dir: str, min_support: int = 2) -> DataFrame:
    """Find alias candidates: unresolved locations where a majority of geotagging users are in the same city."""
    study = Study(spark, sf_dir)
    geotagged = study.messages.where("user_id IS NOT NULL").where(has_valid_point())
    geocoded = NearestCityIndex(study.table("city_register")).attach(
        study.delimited.unresolved_terms(geotagged)
    )
    within_radius = geocoded.where(col("nearest.distance_km") <= NEAR_KM)
    user_cities = checkpoint(
        within_radius.select(
            "term", "user_id", "nearest.city_id", "nearest.city", "nearest.country"
        ).distinct()
    )

    user_counts = user_cities.groupBy("term").agg(
        count_distinct("user_id").alias("user_count")
    )
    city_support = user_cities.groupBy("term", "city_id", "city", "country").agg(
        count("*").alias("support")
    )
    best_matches = city_support.groupBy("term").agg(
        expr(
            "min_by(struct(city_id, city, country, support), struct(-support, city_id)) AS best"
        )
    )
    candidates = best_matches.join(user_counts, "term").select(
        "term", "best.*", "user_count"
    )
    return candidates.where(
        (col("support") >= min_support) & (2 * col("support") > col("user_count"))
    )
