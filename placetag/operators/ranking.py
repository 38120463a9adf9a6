"""Per-group order statistics that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    row_number,
    when,
)

from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    into: str = "rank_no",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows per group.
    """
    ranked = df.withColumn(
        into, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.where(col(into) <= limit)


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Mapping[str, float],
    totals: Mapping[str, Column] | None = None,
    bins: int = 10_000,
) -> DataFrame:
    """Compute exact, linearly interpolated ``quantiles`` per group, plus any aggregates in ``totals``.

    Values must be finite. The search range for each target position starts as the group's full value range.
    Each pass builds a histogram with ``bins`` bins and narrows the range to the bin containing the position,
    until one value remains. A trillion uniformly distributed values take three passes.
    """
    totals = totals or {}
    df = checkpoint(df)
    group_stats = df.groupBy(group).agg(
        count("*").alias("_size"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    positions = {
        name: (col("_size") - 1) * float(quantile)
        for name, quantile in quantiles.items()
    }
    target_positions = array_distinct(
        array(
            *(round_fn(pos) for pos in positions.values() for round_fn in (floor, ceil))
        )
    )
    key_cols = [group, "_size", *totals, "_position"]
    ranges = group_stats.withColumn("_position", explode(target_positions)).selectExpr(
        "*", "0L AS _below", "_size AS _inside"
    )

    while True:
        range_lookup = LookupTable.of(
            ranges, group, coarse=expr(f"count_if(_inside > {bins} AND _low < _high)")
        )
        in_range_df = range_lookup.join(
            df.select(group, value),
            "inner",
            where=expr(f"{value} BETWEEN _low AND _high"),
        )
        ranges = _narrow_ranges(in_range_df, key_cols, value, bins)
        if not range_lookup.measures["coarse"]:
            break

    def interpolate(pos: Column) -> Column:
        lower, upper = (
            F.max(when(col("_position") == round_fn(pos), col("_low")))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (pos - floor(pos))

    results = ranges.groupBy(group, "_size", *totals).agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )
    return results.drop("_size")


def _narrow_ranges(
    in_range_df: DataFrame, key_cols: Sequence[str], value: str, bins: int
) -> DataFrame:
    """Narrow each range to the bin containing its target position. Ranges with few values use one bin per value."""
    coarse_bin = f"floor(({value} - _low) / (_high - _low) * {bins})"
    bin_col = expr(
        f"if(_inside <= {bins} OR _low = _high, {value}, {coarse_bin}) AS _bin"
    )
    histogram = in_range_df.groupBy(*key_cols, "_below", bin_col).agg(
        count("*").alias("_inside"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )
    cumulative_count = F.sum("_inside").over(
        Window.partitionBy(*key_cols).orderBy("_bin")
    )
    with_offsets = histogram.withColumn(
        "_below", col("_below") + cumulative_count - col("_inside")
    )
    return with_offsets.where(
        "_position >= _below AND _position < _below + _inside"
    ).drop("_bin")
