"""Dry-run and publish edits to the dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
)

from placetag.model import DICTIONARIES
from placetag.operators.delimited import DelimitedResolver
from placetag.operators.edits import apply_edits, get_latest_changes, is_valid_edit
from placetag.plans.study import Study
from placetag.session import checkpoint, checkpoint_and_measure, new_work_folder
from placetag.sources.dictionary_files import write_gazetteer
from placetag.sources.named_files import write_single_file

QUARANTINE_FILE = "quarantine/invalid_edits.csv"


def run_edit_job(
    dictionaries: DataFrame, edits: DataFrame, target_folder: str
) -> DataFrame:
    """Merge an edit log into prepared dictionaries and write the result, quarantining invalid edits."""
    write_single_file(
        edits.where(~is_valid_edit()), f"{target_folder}/{QUARANTINE_FILE}"
    )
    merged, metrics = checkpoint_and_measure(
        apply_edits(dictionaries, edits).withColumn(
            "ord", monotonically_increasing_id()
        ),
        names=collect_set("dictionary"),
    )
    write_gazetteer(merged, target_folder, sorted({*DICTIONARIES, *metrics["names"]}))
    return merged.drop("ord")


def apply_gazetteer_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the study's dictionaries with the edit log applied."""
    study = Study(spark, sf_dir)
    return run_edit_job(
        study.prepared, study.table("gazetteer_edits"), new_work_folder(spark, "edited")
    )


def measure_edit_impact(
    location_counts: DataFrame, dictionaries: DataFrame, edits: DataFrame
) -> DataFrame:
    """Count the rows that gain, lose or change their place for each effective edit, using ``location_counts``.

    A change is attributed to the delete of the previously matched entry, or else to the upsert of the new match.
    """
    dictionaries = checkpoint(dictionaries)
    changes = checkpoint(get_latest_changes(dictionaries, edits))
    edited_dictionaries = changes.where("edit_kind = 'put'").withColumn("ord", lit(0))
    comparison = DelimitedResolver(edited_dictionaries).match(
        DelimitedResolver(dictionaries).match(location_counts, "old"), "new"
    )
    changed_matches = comparison.where("old.place IS DISTINCT FROM new.place").groupBy(
        "old", "new"
    )

    effective_edits = changes.where("edit_id IS NOT NULL")
    deleted_keys = effective_edits.where("edit_kind = 'drop'").select(
        "dictionary", "name"
    )
    impact_by_edit = (
        changed_matches.agg(F.sum("row_count").alias("rows"))
        .join(
            deleted_keys,
            expr("dictionary = old.dictionary AND name = old.matched_key"),
            "left",
        )
        .groupBy(
            coalesce("dictionary", "new.dictionary").alias("dictionary"),
            coalesce("name", "new.matched_key").alias("name"),
        )
        .agg(
            expr("sum(if(old.place IS NULL, rows, 0)) AS gained_rows"),
            expr("sum(if(new.place IS NULL, rows, 0)) AS lost_rows"),
            expr("sum(if(old.place <> new.place, rows, 0)) AS moved_rows"),
        )
    )
    return effective_edits.join(impact_by_edit, ["dictionary", "name"], "left").fillna(
        0
    )


def edit_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the edit log to show which edits would retag many messages."""
    study = Study(spark, sf_dir)
    return measure_edit_impact(
        study.locations, study.prepared, study.table("gazetteer_edits")
    )
