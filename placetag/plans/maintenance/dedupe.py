"""Remove exact duplicates left in tagged output by repeated deliveries and reruns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, xxhash64

from placetag.functions.names import quoted
from placetag.model import LOCATION, PLACE
from placetag.plans.study import Study
from placetag.session import new_work_folder
from placetag.sources.stored_tables import MonthlyTable

# Small monthly partitions are rewritten together, up to this many stored bytes per group.
GROUP_BYTES = 4 << 30


def _group_months_by_size(
    table: MonthlyTable, periods: Sequence[str], group_bytes: int
) -> Iterator[list[str]]:
    group, total_bytes = [], 0
    for period in periods:
        period_bytes = table.size_bytes(period)
        if group and total_bytes + period_bytes > group_bytes:
            yield group
            group, total_bytes = [], 0
        group = [*group, period]
        total_bytes = total_bytes + period_bytes
    if group:
        yield group


def run_dedupe_job(
    table: MonthlyTable,
    periods: Sequence[str] | None = None,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Deduplicate the given months (all by default) and return each row with its original count as ``copies``.

    A month's old rows stay current until its rewrite completes, so an interrupted run loses no data.
    """
    for group in _group_months_by_size(
        table, table.periods if periods is None else periods, group_bytes
    ):
        deduped = (
            table.read(group)
            .groupBy(*map(quoted, table.schema.names))
            .agg(count("*").alias("copies"))
        )
        if len(group) > 1:
            # The groupBy shuffles each month across all tasks. Repartition to avoid writing many small files.
            deduped = deduped.repartitionByRange(
                "period", xxhash64(*map(quoted, deduped.columns))
            )
        table.replace(deduped, notes=["copies"])
    return table.read(periods, notes="copies bigint")


def dedupe_tagged_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the tagged messages partitioned by month, then rewrite each partition without exact duplicates."""
    table = MonthlyTable(spark, new_work_folder(spark, "tagged"))
    table.replace(Study(spark, sf_dir).tagged)
    return run_dedupe_job(table).select(
        "message_id", "period", "collected_at", LOCATION, PLACE, "copies"
    )
