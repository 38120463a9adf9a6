"""Split a stored table's unprocessed months into batches."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import DataFrame

# Number of batches the queries use to backfill a study's history into a new table.
HISTORY_BATCHES = 3


def list_periods(messages: DataFrame) -> list[str]:
    """Return the months that have messages, in ascending order."""
    return sorted(row.period for row in messages.select("period").distinct().collect())


def get_pending_batches(
    messages: DataFrame, finished: Collection[str], batch_count: int | None = None
) -> list[list[str]]:
    """Split the months not in ``finished`` into at most ``batch_count`` batches, or one batch per month by default."""
    periods = [period for period in list_periods(messages) if period not in finished]
    batch_size = max(math.ceil(len(periods) / batch_count), 1) if batch_count else 1
    return [
        periods[start : start + batch_size]
        for start in range(0, len(periods), batch_size)
    ]
