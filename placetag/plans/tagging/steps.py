"""Intermediate output of each resolver step, for debugging why a study location did or did not resolve.

Unless noted otherwise, each query returns one row per distinct location, with its ``row_count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, transform, trim

from placetag.functions import text
from placetag.model import ALIAS_LOOKUPS, LOCATION
from placetag.operators import resolver
from placetag.operators.delimited import ARITIES, DelimitedRules
from placetag.operators.spans import SpanResolver
from placetag.plans.study import Study
from placetag.session import new_work_folder
from placetag.sources.csv_files import append_csv, read_lossless


def _text() -> Column:
    return text.location_text(col(LOCATION))


def _trimmed_parts() -> Column:
    return transform(DelimitedRules().pieces(), lambda part: trim(part))


def location_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the input text used by both resolvers."""
    return Study(spark, sf_dir).locations.withColumn("text", _text())


def clean_delimiters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove commas that follow a space or punctuation from the location text."""
    return Study(spark, sf_dir).locations.withColumn(
        "text", text.clean_delimiters(_text())
    )


def split_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each location on commas into lowercased, trimmed parts."""
    return Study(spark, sf_dir).locations.withColumn("parts", _trimmed_parts())


def expand_abbreviations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand abbreviations in each location's parts."""
    expanded_parts = transform(
        _trimmed_parts(), lambda part: text.expand_abbreviation(part)
    )
    return Study(spark, sf_dir).locations.withColumn("parts", expanded_parts)


def suffix_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the three-, two- and one-part lookup keys used by the delimited resolver."""
    return DelimitedRules().with_keys(
        Study(spark, sf_dir).locations, {arity: f"key{arity}" for arity in ARITIES}
    )


def _match_parts(study: Study, part_count: int) -> DataFrame:
    locations_df = study.locations.where(
        size(study.delimited.rules.pieces()) == part_count
    )
    return study.delimited.attach_place(locations_df, "place")


def match_one_part(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one-part locations with their resolved place."""
    return _match_parts(Study(spark, sf_dir), 1)


def match_two_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return two-part locations with their resolved place."""
    return _match_parts(Study(spark, sf_dir), 2)


def match_three_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return three-part locations with their resolved place."""
    return _match_parts(Study(spark, sf_dir), 3)


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each location into words, preserving case."""
    return Study(spark, sf_dir).locations.withColumn("words", text.words(_text()))


def fold_case(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each location into words and normalize their case."""
    return Study(spark, sf_dir).locations.withColumn(
        "words", text.normalize_case(text.words(_text()))
    )


def token_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per location and candidate span. Candidates share a prefix with a key of the same length."""
    study = Study(spark, sf_dir)
    return study.spans.index.candidates(study.spans.readings(study.locations))


def _get_best_span_matches(study: Study, span_resolver: SpanResolver) -> DataFrame:
    return span_resolver.best_hits(study.locations).select(
        LOCATION, "hit.dictionary", "hit.matched_key", "hit.place"
    )


def match_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return locations where a span matches a dictionary, with the best-matching entry."""
    study = Study(spark, sf_dir)
    return _get_best_span_matches(study, SpanResolver(study.filtered))


def match_alias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return locations matched only by a city alias, with the unqualified city name it maps to."""
    study = Study(spark, sf_dir)
    return _get_best_span_matches(study, study.spans).where(
        col("dictionary").isin(*ALIAS_LOOKUPS)
    )


def match_alias_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return locations matched only by a city alias that resolves to a city dictionary entry."""
    study = Study(spark, sf_dir)
    span_resolver = SpanResolver(
        study.filtered, study.table("city_aliases"), alias_cities=True
    )
    return _get_best_span_matches(study, span_resolver).where(
        col("dictionary").isin(*ALIAS_LOOKUPS)
    )


def attach_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all messages with their place, or null if unresolved."""
    study = Study(spark, sf_dir)
    return study.delimited.attach_place(study.messages)


def keep_resolved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return only messages with a resolved place."""
    return resolver.filter_resolved(attach_place(spark, sf_dir))


def split_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return resolved messages with their four place levels: the main job's output, without writing any files."""
    return resolver.split_place(keep_resolved(spark, sf_dir))


def write_tagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the tagged messages to a folder as headerless CSV and read the folder back."""
    tagged_df = Study(spark, sf_dir).tagged
    folder = new_work_folder(spark, "tagged")
    append_csv(tagged_df, folder, lossless=True)
    return read_lossless(spark, [folder], tagged_df.schema, header=False)
