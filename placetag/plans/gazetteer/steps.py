"""Individual dictionary preparation and loading steps, for tracing an entry through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetag.model import COARSEST_FIRST, DICTIONARIES
from placetag.operators import gazetteer
from placetag.plans.study import Study
from placetag.session import new_work_folder
from placetag.sources import dictionary_files


def project_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all entries available to a resolver, from both the dictionaries and the city aliases."""
    study = Study(spark, sf_dir)
    return gazetteer.project_entries(study.gazetteer).unionByName(
        gazetteer.alias_entries(study.table("city_aliases"))
    )


def skip_alias_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exclude alias tables, leaving the rows that go through key normalisation."""
    return gazetteer.exclude_alias_tables(Study(spark, sf_dir).gazetteer)


def filter_by_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows that match the study's country list."""
    return Study(spark, sf_dir).filtered


def dedupe_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by key, keeping the first row, as dictionary preparation does."""
    return gazetteer.keep_first_per_key(Study(spark, sf_dir).gazetteer)


def dedupe_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by key, keeping the last row, as a resolver does with unprepared dictionaries."""
    return gazetteer.keep_last_per_key(Study(spark, sf_dir).gazetteer)


def rank_dictionaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows of the eleven dictionaries with their rank and arity in the comma-based resolver."""
    return gazetteer.rank_dictionaries(Study(spark, sf_dir).gazetteer, COARSEST_FIRST)


def best_entry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the study's highest-priority entry for each arity and key."""
    ranked = gazetteer.rank_dictionaries(Study(spark, sf_dir).prepared, COARSEST_FIRST)
    return gazetteer.select_best_entries(ranked, "arity", "name").select(
        "arity", "name", "hit.dictionary", "hit.place"
    )


def write_gazetteer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the eleven raw dictionaries to files and read them back."""
    folder = new_work_folder(spark, "dictionaries")
    dictionary_files.write_gazetteer(
        Study(spark, sf_dir).gazetteer, folder, DICTIONARIES
    )
    return dictionary_files.scan_gazetteer(spark, folder, DICTIONARIES)
