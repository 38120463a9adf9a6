"""Retag the monthly partitions affected by dictionary changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit

from placetag.model import MESSAGE_KEY_COLUMNS
from placetag.operators.delimited import DelimitedResolver, attach_place_variants
from placetag.operators.edits import apply_edits
from placetag.plans.maintenance.batches import list_periods
from placetag.plans.study import Study
from placetag.session import checkpoint, checkpoint_and_measure, new_work_folder
from placetag.sources.stored_tables import MonthlyTable


def run_retag_job(
    table: MonthlyTable,
    messages: DataFrame,
    old_resolver: DelimitedResolver,
    new_resolver: DelimitedResolver,
) -> DataFrame:
    """Update a table tagged by ``old_resolver`` to match a full run with ``new_resolver``.

    Returns the messages whose place changed. The source ``messages`` are required because previously unresolved
    messages are not in the table. Change detection scans three columns of the tagged months; only months with
    changes are read in full and rewritten.
    """
    if old_resolver.rules != new_resolver.rules:
        raise ValueError("The two resolvers may differ only in their dictionaries")
    messages = messages.where(col("period").isin(*table.finished.union(table.periods)))
    variants = {
        "old_place": old_resolver.entries.table,
        "new_place": new_resolver.entries.table,
    }
    comparison = attach_place_variants(
        messages.select(*MESSAGE_KEY_COLUMNS), variants, new_resolver.rules
    )
    effect = expr(
        "CASE WHEN old_place IS NULL THEN 'gained' WHEN new_place IS NULL THEN 'lost' ELSE 'moved' END"
    )
    changes, metrics = checkpoint_and_measure(
        comparison.where("old_place IS DISTINCT FROM new_place").withColumn(
            "effect", effect
        ),
        periods=collect_set("period"),
    )
    if periods := list(metrics["periods"]):
        table.replace(
            new_resolver.tag(messages.where(col("period").isin(*periods))).select(
                *table.schema.names
            ),
            periods,
        )
    return changes


def retag_after_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the tagged messages, retag them with the logged dictionary edits, and return the changed rows."""
    study = Study(spark, sf_dir)
    table = MonthlyTable(spark, new_work_folder(spark, "tagged"))
    messages = study.messages.select(*MESSAGE_KEY_COLUMNS)
    dictionaries = checkpoint(study.prepared)
    edited = apply_edits(dictionaries, study.table("gazetteer_edits")).withColumn(
        "ord", lit(0)
    )
    old_resolver = DelimitedResolver(dictionaries)
    new_resolver = DelimitedResolver(edited)
    table.replace(old_resolver.tag(messages), finished=list_periods(messages))
    return run_retag_job(table, messages, old_resolver, new_resolver)
