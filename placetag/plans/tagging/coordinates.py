"""Tag messages by reverse geocoding their coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from placetag.functions.geo import NEAR_KM, has_valid_point
from placetag.functions.places import place_field
from placetag.model import LEVELS, MESSAGE_KEY_COLUMNS, PLACE_FIELDS
from placetag.operators.nearest import NearestCityIndex
from placetag.operators.resolver import Resolver
from placetag.plans.study import Study
from placetag.session import new_work_folder


def _city_fields(city_col: str) -> list[Column]:
    return [
        coalesce(f"{city_col}.{level}", lit("")).alias(name)
        for level, name in zip(LEVELS, PLACE_FIELDS)
    ]


def tag_by_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nearest known city for each geotagged message, with no distance limit."""
    study = Study(spark, sf_dir)
    geocoded = NearestCityIndex(study.table("city_register")).attach(
        study.messages.where(has_valid_point())
    )
    return geocoded.where("nearest.city_id IS NOT NULL").select(
        "message_id",
        "period",
        "nearest.city_id",
        *_city_fields("nearest"),
        "nearest.distance_km",
    )


def run_coordinates_job(
    messages: DataFrame,
    output_folder: str,
    cities: NearestCityIndex | None,
    resolver: Resolver | None,
    max_km: float = NEAR_KM,
) -> DataFrame:
    """Tag by the nearest city within ``max_km``, falling back to the profile location, and write to a new folder.

    Pass ``resolver=None`` to use coordinates only, or ``cities=None`` to use the profile location only.
    """
    if cities is None and resolver is None:
        raise ValueError("Tagging needs cities, a resolver or both")
    enriched, candidates = messages, []
    if cities is not None:
        enriched = cities.attach(enriched, "_nearest")
        geocoded_place = struct(
            lit("coordinates").alias("method"), *_city_fields("_nearest")
        )
        candidates.append(when(col("_nearest.distance_km") <= max_km, geocoded_place))
    if resolver is not None:
        enriched = resolver.attach_place(enriched, "_place")
        fields = [place_field("_place", name).alias(name) for name in PLACE_FIELDS]
        candidates.append(
            when(
                col("_place").isNotNull(),
                struct(lit("profile").alias("method"), *fields),
            )
        )
    resolved = enriched.withColumn("_answer", coalesce(*candidates)).where(
        "_answer IS NOT NULL"
    )
    tagged = resolved.select("*", "_answer.*").drop("_answer", "_nearest", "_place")
    tagged.write.parquet(output_folder)
    return messages.sparkSession.read.schema(tagged.schema).parquet(output_folder)


def tag_coordinates_first(
    spark: SparkSession,
    sf_dir: str,
    coordinates_only: bool = False,
    profile_only: bool = False,
) -> DataFrame:
    """Tag messages by their coordinates where usable, falling back to the profile location."""
    study = Study(spark, sf_dir)
    return run_coordinates_job(
        study.messages.select(*MESSAGE_KEY_COLUMNS, "latitude", "longitude"),
        new_work_folder(spark, "coordinates-first"),
        cities=None if profile_only else NearestCityIndex(study.table("city_register")),
        resolver=None if coordinates_only else study.delimited,
    ).drop("latitude", "longitude")
