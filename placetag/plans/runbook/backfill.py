"""Resumable backfill job that tags a range of monthly dumps and writes one output per month."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    lit,
    when,
)

from placetag.functions.names import distinct_name, quoted
from placetag.functions.periods import (
    SOURCE_PREFIX,
    month_file_name,
    period_of_file,
    period_range,
)
from placetag.model import LOCATION, PLACE, PLACE_COLUMNS
from placetag.operators.lookup import LookupTable
from placetag.operators.records import BROKEN, parse_records
from placetag.operators.resolver import Resolver, split_place
from placetag.plans.runbook.dumps import DUMP_FIELDS, landed_dumps
from placetag.plans.study import Study
from placetag.session import new_work_folder
from placetag.sources.lines import Dumps
from placetag.sources.stored_tables import MonthlyTable

log = logging.getLogger(__name__)

BACKFILL_MONTHS = ("2022_01", "2022_11")

# Quarantine status for a file with no location column. Its header is stored as the raw line.
REJECTED_FILE = "rejected_file"

# Metadata columns that the job stores alongside the source columns.
FILE_HEADER = "file_header"
LINE_STATUS = "line_status"
_RESERVED_COLUMNS = (
    "period",
    "file_path",
    FILE_HEADER,
    LINE_STATUS,
    "raw_line",
    *PLACE_COLUMNS,
    *MonthlyTable.RESERVED,
)


class MonthReport(NamedTuple):
    """``outcome`` is ``done``, ``skipped`` (already completed), ``no_input`` (no valid file yet) or ``failed``."""

    period: str
    outcome: str
    files: int = 0
    rejected_files: int = 0
    error: str | None = None


def run_backfill_job(
    dumps: Dumps,
    output_folder: str,
    first_period: str,
    last_period: str,
    resolver: Resolver,
    months_per_commit: int = 1,
    redo: bool = False,
) -> list[MonthReport]:
    """Tag the ``msgs_<period>.csv`` files, write them to a `MonthlyTable`, and return a report for each month.

    Completed months are skipped unless ``redo`` is set; months outside the range are never modified.
    All source columns are stored, under the names from `deduplicate_column_names`.
    Malformed lines and rejected files are quarantined by month. Small months are best batched into one
    commit; if a batch fails, its months are retried individually so that one bad month does not block the rest.
    """
    table = MonthlyTable(dumps.spark, output_folder)
    months = period_range(first_period, last_period)
    pending = [month for month in months if redo or month not in table.finished]
    reports = [
        MonthReport(month, "skipped") for month in months if month not in pending
    ]

    batches = [
        pending[start : start + months_per_commit]
        for start in range(0, len(pending), months_per_commit)
    ]
    while batches:
        batch = batches.pop(0)
        try:
            reports += _tag_months(dumps, table, batch, resolver)
        except (Py4JJavaError, PySparkException) as error:
            if len(batch) > 1:
                batches += [[month] for month in batch]
            else:
                reports.append(
                    MonthReport(
                        batch[0], "failed", error=" ".join(str(error).splitlines()[:2])
                    )
                )
    for report in sorted(reports):
        log.log(
            logging.WARNING if report.error or report.rejected_files else logging.INFO,
            "%s",
            report,
        )
    return sorted(reports)


def deduplicate_column_names(header: str) -> list[str]:
    """Return unique output column names for a header, numbering any that are blank, duplicated or reserved."""
    names = []
    for name in header.split(","):
        is_standard = name in DUMP_FIELDS and name not in names
        names.append(
            name
            if is_standard
            else distinct_name(
                name or "unnamed", [*_RESERVED_COLUMNS, *DUMP_FIELDS, *names]
            )
        )
    return names


def split_by_header(stored: DataFrame, *extra_cols: str) -> list[DataFrame]:
    """Return one DataFrame per file header, with its columns in order, then the place columns and ``extra_cols``."""
    headers = sorted(row[0] for row in stored.select(FILE_HEADER).distinct().collect())
    return [
        stored.where(col(FILE_HEADER) == header).select(
            *map(quoted, deduplicate_column_names(header)), *PLACE_COLUMNS, *extra_cols
        )
        for header in headers
    ]


def _tag_lines(
    lines: DataFrame, headers: LookupTable, layouts: Collection[str], resolver: Resolver
) -> DataFrame:
    """Return resolved and malformed lines, with the standard fields and all columns in the header ``layouts``."""
    columns = {
        name.lower(): name
        for layout in sorted(layouts)
        for name in deduplicate_column_names(layout)
    }
    # Give non-standard columns temporary numbered aliases so they cannot collide with the job's internal columns.
    aliases = {key: f"column{index}" for index, key in enumerate(columns)} | {
        name: name for name in DUMP_FIELDS
    }
    names = when(lit(False), col("names"))
    for layout in layouts:
        names = names.when(
            col("header") == layout,
            lit([aliases[name.lower()] for name in deduplicate_column_names(layout)]),
        )
    valid_headers = headers.reshaped(
        headers.table.withColumn("names", names).where("names IS NOT NULL")
    )

    is_malformed = col("status") == BROKEN
    with_place = resolver.attach_place(
        parse_records(lines, valid_headers, list(aliases.values()))
    )
    resolved_or_malformed = with_place.where(is_malformed | col(PLACE).isNotNull())
    tagged = split_place(
        resolved_or_malformed.withColumn(PLACE, when(~is_malformed, col(PLACE)))
    )
    renames = {"header": FILE_HEADER, "status": LINE_STATUS} | {
        aliases[key]: name for key, name in columns.items()
    }
    return tagged.toDF(*(renames.get(name, name) for name in tagged.columns))


def _tag_months(
    dumps: Dumps, table: MonthlyTable, months: Sequence[str], resolver: Resolver
) -> list[MonthReport]:
    file_names = [month_file_name(SOURCE_PREFIX, month) for month in months]
    lines = dumps.lines(file_names)
    headers = dumps.headers(file_names)
    has_location = array_contains("names", LOCATION)
    period = period_of_file("file_path").alias("period")

    per_month = headers.table.groupBy(period).agg(
        count("*"),
        count_if(~has_location),
        collect_set(when(has_location, col("header"))),
    )
    reports = {month: MonthReport(month, "no_input") for month in months}
    layouts = set()
    for month, num_files, num_rejected, month_layouts in per_month.collect():
        reports[month] = MonthReport(
            month,
            "done" if num_files > num_rejected else "no_input",
            num_files,
            num_rejected,
        )
        layouts.update(month_layouts)

    rejected_files = headers.table.where(~has_location).select(
        "file_path",
        lit(REJECTED_FILE).alias(LINE_STATUS),
        col("header").alias("raw_line"),
    )
    rows = _tag_lines(lines, headers, layouts, resolver).unionByName(
        rejected_files, allowMissingColumns=True
    )

    # Preserve the output of a completed month whose source files are no longer available.
    completed = [month for month in months if reports[month].outcome == "done"]
    preserved_months = table.finished.intersection(months).difference(completed)
    rows = rows.select(period, "*").where(~col("period").isin(*preserved_months))
    table.replace(
        rows,
        completed,
        quarantine=col(LINE_STATUS).isin(BROKEN, REJECTED_FILE),
        finished=completed,
    )
    return list(reports.values())


def backfill_study(
    spark: SparkSession, study_folder: str, first_period: str, last_period: str
) -> MonthlyTable:
    """Backfill a range of a study's dumps into a new work folder, raising an error if any month fails."""
    folder = new_work_folder(spark, "backfill")
    dumps = landed_dumps(spark, study_folder)
    resolver = Study(spark, study_folder).delimited
    reports = run_backfill_job(
        dumps, folder, first_period, last_period, resolver, months_per_commit=24
    )
    if failures := [report for report in reports if report.error]:
        raise RuntimeError(f"The backfill is incomplete: {failures}")
    return MonthlyTable(spark, folder)


def backfill_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag the dumps for January to November 2022 and return the stored output."""
    stored = backfill_study(spark, sf_dir, *BACKFILL_MONTHS).read()
    return stored.select("period", "file_path", "message_id", LOCATION, *PLACE_COLUMNS)
