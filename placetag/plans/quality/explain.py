"""Diagnostics showing how each resolver handles each distinct location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, sha2, size, when

from placetag.functions.places import place_field
from placetag.functions.text import is_non_empty, location_text, words
from placetag.model import LOCATION
from placetag.operators.delimited import (
    MAX_PARTS,
    DelimitedResolver,
    DelimitedRules,
    attach_place_variants,
)
from placetag.operators.gazetteer import normalize_keys_for_resolver
from placetag.operators.ranking import top_per_group
from placetag.plans.study import Study
from placetag.session import checkpoint


def explain_delimited(locations: DataFrame, resolver: DelimitedResolver) -> DataFrame:
    """Add ``part_count``, ``outcome`` and the best match's ``dictionary``, ``matched_key`` and ``place``."""
    matched = resolver.match(locations).withColumn(
        "part_count", size(resolver.rules.pieces())
    )
    outcome = (
        when(col("hit.place").isNotNull(), "resolved")
        .when(col("hit").isNotNull(), "null_place")
        .when(col("part_count") > MAX_PARTS, "too_many_parts")
        .otherwise("no_match")
    )
    return matched.select(
        "*", outcome.alias("outcome"), "hit.dictionary", "hit.matched_key", "hit.place"
    ).drop("hit")


def resolve_delimited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the delimited resolver's best match for each distinct location, or the reason there is none."""
    study = Study(spark, sf_dir)
    return explain_delimited(study.locations, study.delimited)


def resolve_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the span resolver's best match and its word positions for each distinct location."""
    study = Study(spark, sf_dir)
    word_count = size(words(location_text(col(LOCATION)))).alias("word_count")
    hit_cols = [
        f"hit.{name}"
        for name in (
            "dictionary",
            "matched_key",
            "folded",
            "first_word",
            "last_word",
            "place",
        )
    ]
    return study.spans.match_distinct(checkpoint(study.locations)).select(
        LOCATION, "row_count", word_count, *hit_cols
    )


def compare_resolvers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both resolvers' places for each distinct location and classify their agreement."""
    study = Study(spark, sf_dir)
    resolved = study.delimited.attach_place(
        study.spans.match_distinct(checkpoint(study.locations)), "delimited_place"
    )
    delimited_place = col("delimited_place")
    span_place = col("hit.place")
    country = place_field(delimited_place, "user_country")
    verdict = (
        when(delimited_place.isNull() & span_place.isNull(), "neither")
        .when(span_place.isNull(), "delimited_only")
        .when(delimited_place.isNull(), "spans_only")
        .when(delimited_place == span_place, "same")
        .when(
            is_non_empty(country)
            & (country == place_field(span_place, "user_country")),
            "same_country",
        )
        .otherwise("conflict")
    )
    return resolved.select(
        LOCATION,
        delimited_place,
        span_place.alias("span_place"),
        verdict.alias("verdict"),
        "row_count",
    )


def filter_side_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return locations whose place changes under the country filter, e.g. foreign ones matching a same-named place."""
    study = Study(spark, sf_dir)
    dictionaries = {"study_place": study.filtered, "world_place": study.gazetteer}
    entries = {
        name: DelimitedRules().entries(normalize_keys_for_resolver(raw))
        for name, raw in dictionaries.items()
    }
    resolved = attach_place_variants(study.locations, entries)
    effect = "CASE WHEN study_place IS NULL THEN 'dropped' WHEN world_place IS NULL THEN 'gained' ELSE 'moved' END"
    changed = resolved.where("study_place IS DISTINCT FROM world_place")
    return changed.selectExpr(
        LOCATION, *dictionaries, f"{effect} AS effect", "row_count"
    )


def review_sample(spark: SparkSession, sf_dir: str, per_stratum: int = 25) -> DataFrame:
    """Return a deterministic, weighted sample of locations for manual review, stratified by matched dictionary."""
    explained = resolve_delimited(spark, sf_dir).dropna(subset=[LOCATION])
    strata = checkpoint(
        explained.selectExpr(
            LOCATION, "coalesce(dictionary, 'no_hit') AS stratum", "place", "row_count"
        )
    )
    stratum_size = count("*")
    weights = strata.groupBy("stratum").agg(
        (stratum_size / least(stratum_size, lit(per_stratum))).alias("weight")
    )
    sampled = top_per_group(strata, ["stratum"], [sha2(LOCATION, 256)], per_stratum)
    return sampled.join(weights, "stratum").select(*strata.columns, "weight")
