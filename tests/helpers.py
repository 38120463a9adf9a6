"""Test helpers for comparing results and inspecting query plans."""

import contextlib
import io
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from placetag.operators.lookup import BROADCAST_LIMIT_SETTING
from placetag.sql_specs import build_sql_spec

# Make even the smallest tables exceed the broadcast limit, and prevent shuffle partitions from being coalesced.
TINY_BUDGET = {
    BROADCAST_LIMIT_SETTING: "1500",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def collect_row_counts(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.collect()
    )


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def spec_rows(data_dir, name):
    """Run the named SQL spec and return its rows as dictionaries."""
    columns, rows = run_sql(data_dir, build_sql_spec(name))
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(df, data_dir, statement):
    """Assert that ``df`` has the SQL result's columns and rows, ignoring row order and floating-point rounding."""
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns

    def split_floats(row):
        exact = [value for value in row if not isinstance(value, float)]
        return repr(exact), [value for value in row if isinstance(value, float)]

    def normalize(rows):
        pairs = sorted(map(split_floats, rows))
        return [exact for exact, _ in pairs], [
            value for _, floats in pairs for value in floats
        ]

    (actual_exact, actual_floats), (expected_exact, expected_floats) = normalize(
        df.collect()
    ), normalize(expected)
    assert actual_exact == expected_exact
    assert actual_floats == pytest.approx(
        expected_floats, rel=1e-9, abs=1e-9, nan_ok=True
    )


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextlib.contextmanager
def changed_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextlib.contextmanager
def stopped_at(owner, method, call=1, error=SimulatedCrash):
    """Inject a crash just before the given call to ``method`` and assert that the block raises ``error``."""
    original, calls = getattr(owner, method), []

    def crash_on_nth_call(*args, **kwargs):
        calls.append(None)
        if len(calls) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(owner, method, crash_on_nth_call)
        yield
    assert len(calls) == call
