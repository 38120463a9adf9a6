"""Data quality checks for the monthly source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    sha2,
    to_date,
    unhex,
    when,
)

from placetag.functions.periods import PERIOD_FORMAT
from placetag.model import LOCATION
from placetag.sources.tables import read_table


def audit_months(messages: DataFrame) -> DataFrame:
    """Count duplicate, re-fetched, late-arriving and incomplete rows per month in a single scan."""
    quality_checks = {
        "late_rows": to_date("created_at") < to_date("period", PERIOD_FORMAT),
        "undated_rows": col("created_at").isNull(),
        "no_location_rows": ~coalesce(LOCATION, lit("")).rlike(r"[\p{L}\p{N}]"),
    }
    # The message text dominates row size, and its hash works just as well for detecting duplicates.
    hashed = messages.withColumn("message", unhex(sha2("message", 256)))
    versions = hashed.groupBy(*messages.columns).agg(count("*").alias("copies"))
    per_message = versions.groupBy("period", "message_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        *(
            F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
            for name, condition in quality_checks.items()
        ),
    )
    with_first_period = per_message.withColumn(
        "first_period", F.min("period").over(Window.partitionBy("message_id"))
    )
    return with_first_period.groupBy("period").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        count("*").alias("message_count"),
        expr("count_if(first_period < period) AS seen_earlier"),
        *(F.sum(name).alias(name) for name in quality_checks),
    )


def audit_monthly_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate, re-fetched, late-arriving and incomplete rows in each monthly table."""
    return audit_months(read_table(spark, sf_dir, "messages"))
