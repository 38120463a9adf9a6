"""Reports on unused, overused, missing or incorrect dictionary entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    ltrim,
    when,
    zeroifnull,
)

from placetag.functions.geo import NEAR_KM, has_valid_point
from placetag.functions.places import comma_suffixes, place_field, place_of_levels
from placetag.model import COARSEST_FIRST, KEY_LEVELS, LOCATION
from placetag.operators.delimited import DelimitedResolver
from placetag.operators.gazetteer import rank_dictionaries
from placetag.operators.lookup import LookupTable
from placetag.operators.nearest import NearestCityIndex
from placetag.plans.study import Study
from placetag.session import checkpoint


def dictionary_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows, users and spellings resolved by each entry, with zeros for unused entries."""
    study = Study(spark, sf_dir)
    dictionaries = checkpoint(study.prepared)
    profiles = study.messages.groupBy(LOCATION, "user_id").count()
    matched = DelimitedResolver(dictionaries).match(profiles).where("hit IS NOT NULL")
    usage = matched.groupBy("hit.dictionary", col("hit.matched_key").alias("name")).agg(
        F.sum("count").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
        count_distinct(LOCATION).alias("spelling_count"),
    )
    entries = rank_dictionaries(dictionaries, COARSEST_FIRST).where("name IS NOT NULL")
    return (
        entries.select("dictionary", "name", "mapped_data")
        .join(usage, ["dictionary", "name"], "left")
        .fillna(0)
    )


def find_places_without_bare_name(dictionaries: DataFrame) -> DataFrame:
    """Return ``place_level, place, bare_name`` for states and cities that have only multi-part keys."""

    def get_dictionaries_for_level(level: str) -> list[str]:
        return [name for name, levels in KEY_LEVELS.items() if levels[0] == level]

    dictionary = col("dictionary")
    level = when(dictionary.isin(get_dictionaries_for_level("admin1")), "state").when(
        dictionary.isin(get_dictionaries_for_level("city")), "city"
    )
    entries = rank_dictionaries(dictionaries, COARSEST_FIRST).select(
        level.alias("place_level"), col("mapped_data").alias("place"), "arity"
    )
    gaps = (
        entries.dropna()
        .groupBy("place_level", "place")
        .agg(F.min("arity").alias("shortest"))
        .where("shortest > 1")
    )
    state = place_field("place", "user_admin1")
    city = place_field("place", "user_city")
    bare_name = lower(when(col("place_level") == "state", state).otherwise(city))
    return gaps.select("place_level", "place", bare_name.alias("bare_name"))


def gazetteer_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return states and cities that resolve only with a qualifier, with unresolved row counts for their bare names."""
    study = Study(spark, sf_dir)
    dictionaries = checkpoint(study.prepared)
    resolver = DelimitedResolver(dictionaries)
    unresolved = resolver.rules.with_keys(
        resolver.unresolved(study.locations.dropna()), {1: "bare_name", 2: "two_parts"}
    )
    single_part_locations = checkpoint(unresolved).where("two_parts IS NULL")
    unresolved_counts = single_part_locations.groupBy("bare_name").agg(
        F.sum("row_count").alias("lost_rows")
    )
    gaps = find_places_without_bare_name(dictionaries)
    return (
        gaps.join(unresolved_counts, "bare_name", "left")
        .select(*gaps.columns, "lost_rows")
        .fillna(0)
    )


def mine_missing_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest cities for location parts that the comma-based resolver skipped when falling back to a coarser place.

    "Nashik, India" resolves to India if no dictionary has Nashik. The candidates for such a ``term`` are the
    register's cities of that name within the ``parent_place``, and the most populous is suggested.
    """
    study = Study(spark, sf_dir)
    group_cols = ("term", "parent_place")
    matched = study.delimited.match(study.messages).select(
        LOCATION, "user_id", "hit.dictionary", "hit.place"
    )
    term = study.delimited.rules.part_before(col("arity")).alias("term")
    skipped_terms = rank_dictionaries(matched, COARSEST_FIRST).select(
        term, col("place").alias("parent_place"), "user_id"
    )
    usage = skipped_terms.where("term <> '' AND parent_place IS NOT NULL").groupBy(
        *group_cols
    )
    usage = usage.agg(
        count("*").alias("row_count"), count_distinct("user_id").alias("user_count")
    )

    cities = study.table("city_register").withColumn(
        "suggested_place", place_of_levels()
    )
    cities_by_parent = cities.withColumn(
        "parent", explode(comma_suffixes("suggested_place"))
    )
    candidates = cities_by_parent.groupBy(lower("city").alias("term"), "parent").agg(
        count("*").alias("candidates"),
        expr(
            "max_by(struct(city_id, suggested_place), struct(population, ~city_id)) AS best"
        ),
    )
    with_join_key = usage.withColumn("parent", ltrim("parent_place", lit(",")))
    with_candidates = LookupTable.of(candidates, "term", "parent").join(
        with_join_key, hot_keys=False
    )
    return with_candidates.select(
        *usage.columns, zeroifnull("candidates").alias("candidate_count"), "best.*"
    )


def misleading_entries(
    spark: SparkSession, sf_dir: str, min_users: int = 2
) -> DataFrame:
    """Find entries where most geotagging users have no geotag in the mapped country, suggesting a name collision.

    ``suggested_country`` is the other country with the most geotagging users.
    """
    study = Study(spark, sf_dir)
    geotagged = study.delimited.match(
        study.messages.where("user_id IS NOT NULL").where(has_valid_point())
    )
    geocoded = NearestCityIndex(study.table("city_register")).attach(
        geotagged.where("hit.place IS NOT NULL")
    )
    user_countries = geocoded.where(col("nearest.distance_km") <= NEAR_KM).selectExpr(
        "hit.dictionary",
        "hit.matched_key AS name",
        "hit.place",
        "user_id",
        "nearest.country",
    )
    user_countries = checkpoint(
        user_countries.distinct().withColumn(
            "agrees", expr("endswith(place, ',' || country)")
        )
    )

    entry_cols = ["dictionary", "name", "place"]
    user_agreement = user_countries.groupBy(*entry_cols, "user_id").agg(
        bool_or("agrees").alias("agrees")
    )
    agreement_counts = user_agreement.groupBy(*entry_cols).agg(
        count("*").alias("user_count"), count_if("agrees").alias("agreeing_users")
    )
    flagged_entries = agreement_counts.where(
        (col("user_count") >= min_users)
        & (2 * col("agreeing_users") < col("user_count"))
    )
    mismatch_counts = (
        user_countries.where("NOT agrees").groupBy(*entry_cols, "country").count()
    )
    suggestions = mismatch_counts.groupBy(*entry_cols).agg(
        expr("min_by(country, struct(-count, country)) AS suggested_country")
    )
    return flagged_entries.join(suggestions, entry_cols)
