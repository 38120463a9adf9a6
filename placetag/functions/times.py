"""Arithmetic on TIMESTAMP_NTZ columns. Results must not depend on the session time zone or daylight saving time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def descending_time_key(timestamp_col: str) -> Column:
    """Return a sort key that puts the latest timestamp first, for use in structs, which only sort ascending."""
    return expr(f"{_EPOCH} - {timestamp_col}")


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp column to fractional seconds since the Unix epoch."""
    return expr(f"(({timestamp_col} - {_EPOCH}) DIV INTERVAL 1 MICROSECOND) / 1e6")
