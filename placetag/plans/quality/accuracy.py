"""Evaluate the accuracy of resolved places against manual labels and geotags."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from placetag.functions.geo import NEAR_KM, distance_km, has_valid_point
from placetag.functions.places import place_of_levels
from placetag.model import PLACE
from placetag.operators.lookup import LookupTable
from placetag.operators.ranking import exact_quantiles
from placetag.operators.resolver import Resolver
from placetag.plans.study import Study


def score_resolvers(labels: DataFrame, resolvers: Mapping[str, Resolver]) -> DataFrame:
    """Compute country-level precision and recall per resolver. Each label counts once, even if annotators disagree."""
    valid_labels = labels.where("NOT is_place OR (is_place AND country IS NOT NULL)")
    resolver_counts = [
        resolver.attach_place(valid_labels, "place").agg(
            lit(name).alias("resolver"),
            count("*").alias("label_count"),
            count_if("is_place").alias("place_count"),
            count("place").alias("answered"),
            expr("count_if(is_place AND endswith(place, ',' || country)) AS correct"),
        )
        for name, resolver in resolvers.items()
    ]
    return reduce(DataFrame.union, resolver_counts).selectExpr(
        "*",
        "try_divide(correct, answered) AS precision_score",
        "try_divide(correct, place_count) AS recall_score",
    )


def score_against_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute both resolvers' precision and recall on the manually labelled locations."""
    study = Study(spark, sf_dir)
    return score_resolvers(
        study.table("location_labels"),
        {"delimited": study.delimited, "spans": study.spans},
    )


def geotag_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise, per country, the distance between each message's geotag and its resolved profile city."""
    study = Study(spark, sf_dir)
    register = study.table("city_register").where(has_valid_point())
    cities = register.groupBy(place_of_levels().alias(PLACE)).agg(
        expr("min_by(struct(country, latitude, longitude), city_id) AS city")
    )
    geotagged = study.delimited.attach_place(study.messages.where(has_valid_point()))
    distance = distance_km("latitude", "longitude", "city.latitude", "city.longitude")
    summary = exact_quantiles(
        LookupTable.of(cities, PLACE)
        .join(geotagged, "inner")
        .select("city.country", distance.alias("km")),
        group="country",
        value="km",
        quantiles={"median_km": 0.5, "p90_km": 0.9},
        totals={"row_count": count("*"), "near": count_if(col("km") <= NEAR_KM)},
    )
    return summary.selectExpr(
        "country", "row_count", "median_km", "p90_km", "near / row_count AS near_share"
    )
