"""Prepare a study's dictionaries from the raw worldwide ones: filter by country, then normalise the keys."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from placetag.operators.gazetteer import (
    ALIAS_MARKER,
    filter_by_countries,
    filter_by_exact_countries,
    normalize_keys,
)
from placetag.plans.study import Study
from placetag.session import checkpoint, new_work_folder
from placetag.sources.dictionary_files import scan_gazetteer, write_gazetteer


def _file_names(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct values of a column of file names."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def publish_normalized(
    gazetteer: DataFrame, dictionaries: Sequence[str], folder: str
) -> DataFrame:
    """Normalise the keys, overwrite the files for ``dictionaries`` (excluding alias tables), and read them back."""
    output_names = [name for name in dictionaries if ALIAS_MARKER not in name]
    write_gazetteer(normalize_keys(gazetteer), folder, output_names)
    return scan_gazetteer(gazetteer.sparkSession, folder, output_names)


def publish_per_country_list(
    gazetteer: DataFrame, country_lists: DataFrame, folder: str
) -> DataFrame:
    """Filter by all country lists in one pass, and write each list's dictionaries to ``<folder>/list_<name>``."""
    filtered = checkpoint(filter_by_countries(gazetteer, country_lists))
    subfolders = {
        name: f"list_{quote(name, safe='')}"
        for name in _file_names(country_lists, "list_name")
    }
    if subfolders:
        subfolder = create_map(
            *(lit(text) for pair in subfolders.items() for text in pair)
        )[col("list_name")]
        write_gazetteer(
            filtered,
            folder,
            _file_names(gazetteer, "dictionary"),
            list(subfolders.values()),
            subfolder,
        )
    return filtered


def filter_gazetteer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each country list, publish the dictionary rows that contain one of its countries as a whole word."""
    study = Study(spark, sf_dir)
    return publish_per_country_list(
        study.gazetteer,
        study.table("country_lists"),
        new_work_folder(spark, "filtered"),
    )


def filter_gazetteer_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each country list, return the dictionary rows whose country exactly matches a listed one."""
    study = Study(spark, sf_dir)
    return filter_by_exact_countries(study.gazetteer, study.table("country_lists"))


def normalize_gazetteer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the worldwide dictionaries with unique lower-case keys."""
    gazetteer = Study(spark, sf_dir).gazetteer
    return publish_normalized(
        gazetteer,
        _file_names(gazetteer, "dictionary"),
        new_work_folder(spark, "normalized"),
    )


def prepare_gazetteer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the dictionaries filtered to the study's countries, with unique lower-case keys."""
    study = Study(spark, sf_dir)
    dictionary_names = _file_names(study.gazetteer, "dictionary")
    return publish_normalized(
        study.filtered, dictionary_names, new_work_folder(spark, "prepared")
    )
