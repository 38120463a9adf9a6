"""Parse and audit raw CSV dumps, which may have inconsistent headers and malformed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count_if, when

from placetag.functions.periods import period_of_file
from placetag.model import LOCATION
from placetag.operators.records import BROKEN, OK, RAGGED, parse_records
from placetag.session import new_work_folder
from placetag.sources.lines import Dumps, DumpTable
from placetag.sources.tables import read_table

DUMP_FIELDS = ("message_id", "user_id", "created_at", "message", LOCATION)


def landed_dumps(spark: SparkSession, sf_dir: str) -> DumpTable:
    """Load a study's dumps from its ``dump_lines`` table."""
    return DumpTable(read_table(spark, sf_dir, "dump_lines"))


def run_scan_job(
    dumps: Dumps,
    output_folder: str,
    multiline: bool = False,
    fields: Sequence[str] = DUMP_FIELDS,
) -> DataFrame:
    """Parse dumps into a new Parquet folder and return its rows.

    Parsed records go to ``destination=records``, and malformed ones go to ``destination=quarantine``
    with their source file path. With ``multiline``, quoted fields may span multiple lines.
    """
    records = parse_records(
        dumps.lines(pinned=multiline), dumps.headers(), fields, multiline
    ).drop("header")
    routed = records.withColumn(
        "destination", when(col("status") == BROKEN, "quarantine").otherwise("records")
    )
    routed.write.partitionBy("destination").parquet(output_folder)
    return (
        dumps.spark.read.schema(routed.schema)
        .parquet(output_folder)
        .drop("destination")
    )


def audit_dumps(dumps: Dumps) -> DataFrame:
    """Return one row per file with its month, header, header checks and line counts by status."""
    lines, headers = dumps.lines(), dumps.headers()
    count_exprs = {
        f"{status}_lines": count_if(col("status") == status)
        for status in (OK, RAGGED, BROKEN)
    }
    by_file = parse_records(lines, headers, fields=()).groupBy("file_path")
    most_common_header = (
        headers.table.groupBy("header")
        .count()
        .agg(F.expr("min_by(header, struct(-count, header))"))
    )
    files = headers.table.select(
        "file_path",
        period_of_file("file_path").alias("period"),
        "header",
        array_contains("names", LOCATION).alias("has_location"),
        (col("header") == most_common_header.scalar()).alias("usual_header"),
    )
    file_stats = files.join(
        by_file.agg(*(expr.alias(name) for name, expr in count_exprs.items())),
        "file_path",
        "left",
    )
    return file_stats.fillna(0, list(count_exprs))


def scan_message_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the dumps as one record per line, using each file's header and quarantining malformed lines."""
    return run_scan_job(landed_dumps(spark, sf_dir), new_work_folder(spark, "scanned"))


def scan_multiline_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the dumps in multiline mode, keeping messages and locations that contain line breaks intact."""
    return run_scan_job(
        landed_dumps(spark, sf_dir), new_work_folder(spark, "scanned"), multiline=True
    )


def audit_message_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the dumps for invalid file names, unusual headers and malformed lines before a backfill."""
    return audit_dumps(landed_dumps(spark, sf_dir))
