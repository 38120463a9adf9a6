"""Time-ordered, per-key operations that stay parallel under key skew.

A window partitioned only by key would sort all of a hot key's rows in one task. These windows are partitioned
by key and time slice, and state is carried across slices through a summary with one row per key and slice.
"""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from placetag.functions.times import epoch_seconds
from placetag.session import store_and_measure, get_shuffle_parallelism

_SLICES_PER_TASK = 16
_MAX_SLICES = 50_000

# Number of timestamps sampled per slice boundary, as in Spark's range partitioning.
_TIMES_PER_BOUNDARY = 100


def with_time_slices(observations: DataFrame, time_col: str) -> DataFrame:
    """Add ``_slice``, a bucket index that increases with ``time_col``.

    Boundaries are quantiles, so slices have similar row counts even if all of one key's rows fall within
    a second. The exact boundaries do not affect downstream results.
    """
    stored, metrics = store_and_measure(observations, rows=count("*"))
    with_seconds = stored.withColumn("_seconds", epoch_seconds(time_col))
    if not metrics["rows"]:
        return with_seconds.withColumnRenamed("_seconds", "_slice")
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_parallelism(stored.sparkSession), _MAX_SLICES
    )
    discretizer = QuantileDiscretizer(
        numBuckets=num_slices,
        relativeError=0.5 / num_slices,
        inputCol="_seconds",
        outputCol="_slice",
    )
    bucketizer = discretizer.fit(
        with_seconds.sample(
            fraction=min(_TIMES_PER_BOUNDARY * num_slices / metrics["rows"], 1.0),
            seed=0,
        )
    )
    return (
        bucketizer.transform(with_seconds)
        .withColumn("_slice", col("_slice").cast("int"))
        .drop("_seconds")
    )


def with_previous_value(
    observations: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``previous``, a struct of the time and value of the key's latest non-null ``value_col`` before each row.

    ``observations`` must have one row per key and time, and neither may be null.
    """
    sliced = with_time_slices(observations, time_col)
    non_null_observation = when(col(value_col).isNotNull(), struct(time_col, value_col))

    prior_slices_window = (
        Window.partitionBy(key_col)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_summary = sliced.groupBy(key_col, "_slice").agg(
        F.max(non_null_observation).alias("closing")
    )
    carryover = slice_summary.select(
        key_col,
        "_slice",
        last("closing", ignorenulls=True).over(prior_slices_window).alias("_carried"),
    )

    prior_rows_window = (
        Window.partitionBy(key_col, "_slice")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous = coalesce(
        last(non_null_observation, ignorenulls=True).over(prior_rows_window), "_carried"
    )
    return (
        sliced.join(carryover, [key_col, "_slice"])
        .withColumn("previous", previous)
        .drop("_slice", "_carried")
    )


def merge_into_intervals(
    observations: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Merge each key's consecutive observations with the same ``value_col`` into one interval (gaps and islands).

    ``observations`` must have one row per key and time, and no nulls. The result has ``spell_no`` (1-based),
    ``valid_from``, ``valid_to`` (the next interval's start, or null) and the number of ``observations``.
    """
    sliced = with_time_slices(observations, time_col)
    slice_window = Window.partitionBy(key_col, "_slice").orderBy(time_col)
    with_change_flags = sliced.withColumns(
        {
            "_changed": col(value_col) != lag(value_col).over(slice_window),
            "_next": lead(time_col).over(slice_window),
        }
    )
    with_run_ids = with_change_flags.withColumn(
        "_run", count_if("_changed").over(slice_window)
    )

    slice_summary = with_run_ids.groupBy(key_col, "_slice").agg(
        F.min(time_col).alias("start"),
        min_by(value_col, time_col).alias("opening"),
        max_by(value_col, time_col).alias("closing"),
        F.max("_run").alias("changes"),
    )
    key_window = Window.partitionBy(key_col).orderBy("_slice")
    continues_interval = col("opening").eqNullSafe(lag("closing").over(key_window))
    new_interval_counts = slice_summary.withColumn(
        "started", col("changes") + when(continues_interval, 0).otherwise(1)
    )
    carryover = new_interval_counts.select(
        key_col,
        "_slice",
        (F.sum("started").over(key_window) - col("changes")).alias("_opening_spell"),
        lead("start").over(key_window).alias("_next_slice"),
    )

    interval_number = (
        (col("_opening_spell") + col("_run")).cast("int").alias("spell_no")
    )
    return (
        with_run_ids.join(carryover, [key_col, "_slice"])
        .groupBy(key_col, interval_number, value_col)
        .agg(
            F.min(time_col).alias("valid_from"),
            max_by(coalesce("_next", "_next_slice"), time_col).alias("valid_to"),
            count("*").alias("observations"),
        )
    )
