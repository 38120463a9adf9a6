"""Skew-aware joins between a large table and a lookup table of unknown size.

All broadcast hints in the library are applied here, guarded by a size check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from placetag.session import (
    checkpoint,
    checkpoint_and_measure,
    observe_metrics,
    store_and_measure,
)

BROADCAST_LIMIT_SETTING = "spark.placetag.broadcastBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 48


def _value_bytes_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes_sql(
                        f"{value_sql}.`{subfield.name}`", subfield.dataType
                    )
                    for subfield in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value_sql}, 24L, (sum, item) -> sum + {_value_bytes_sql('item', data_type.elementType)}), 8)"
    if isinstance(data_type, AtomicType):
        return "8"
    raise TypeError(f"Cannot measure a column of type {data_type.simpleString()}")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size when broadcast."""
    size_exprs = (
        _value_bytes_sql(f"`{column.name}`", column.dataType) for column in df.schema
    )
    return expr(" + ".join([f"{_ROW_OVERHEAD_BYTES}L", *size_exprs]))


@dataclass(frozen=True)
class LookupTable:
    """A materialised table with size statistics, ready to be joined on ``keys``.

    A table within the broadcast budget is broadcast, so the other side is not shuffled. Otherwise only the
    entries for hot keys are broadcast, which avoids skewed tasks, and only the long tail is shuffled. The
    two branches each evaluate the other side, so it must not contain non-deterministic or
    partition-dependent columns.
    """

    table: DataFrame
    keys: tuple[str, ...]
    row_count: int
    size_bytes: int
    measures: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(
        cls, table: DataFrame, *keys: str, stored: bool = False, **measures: Column
    ) -> LookupTable:
        """Materialise ``table``, computing its size and any additional aggregates given as ``measures``.

        Set ``stored`` in iterative algorithms: checkpoints inherit size estimates, which multiply with each join.
        """
        materialize = store_and_measure if stored else checkpoint_and_measure
        table, metrics = materialize(
            table,
            row_count=count("*"),
            size_bytes=F.sum(_estimate_row_bytes(table)),
            **measures,
        )
        return cls(
            table,
            keys,
            metrics.pop("row_count"),
            metrics.pop("size_bytes") or 0,
            metrics,
        )

    def reshaped(self, table: DataFrame, *keys: str) -> LookupTable:
        """Return a lookup over a projection or aggregation of this table, reusing its size as an upper bound."""
        return replace(self, table=table, keys=keys or self.keys)

    @property
    def budget_bytes(self) -> int:
        return int(
            self.table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT_BYTES)
            )
        )

    @property
    def fits(self) -> bool:
        """Whether the whole table fits within the broadcast budget."""
        return self.size_bytes <= self.budget_bytes

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        on: Sequence[str] | None = None,
        where: Column | None = None,
        hot_keys: bool = True,
        usage: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table with null-safe equality, adding the table's non-key columns.

        ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. ``on`` names the join keys in ``df`` if they
        differ from the table's, and ``where`` is an additional join condition. Hot key detection costs an
        extra scan of ``df``. To avoid it, disable ``hot_keys`` when the keys cannot be skewed, or pass a
        precomputed ``df.groupBy(*on).count()`` as ``usage``.
        """
        on = tuple(on or self.keys)
        if self.fits:
            return self._join(df, broadcast(self.table), on, how, where)
        sort_merge_table = self.table.hint("merge")
        hot_keys_df = None
        if hot_keys:
            hot_keys_df = self._popular_keys(
                df.groupBy(*on).count() if usage is None else usage
            )
        if hot_keys_df is None:
            return self._join(df, sort_merge_table, on, how, where)
        hot_entries = broadcast(self._join(self.table, hot_keys_df, self.keys, "semi"))
        hot_joined = self._join(
            self._join(df, hot_keys_df, on, "semi"), hot_entries, on, how, where
        )
        tail_joined = self._join(
            self._join(df, hot_keys_df, on, "anti"), sort_merge_table, on, how, where
        )
        return hot_joined.union(tail_joined)

    def _popular_keys(self, usage: DataFrame) -> DataFrame | None:
        """Return the hot keys to broadcast, or None if there are none.

        A repeated key is hot if its fraction of the rows is at least its entries' fraction of the budget.
        Row fractions sum to one, so the selected keys and their entries always fit within the budget.
        """
        usage, observation = observe_metrics(
            usage.toDF(*self.keys, "_uses"), total=F.sum("_uses")
        )
        repeated_keys = checkpoint(usage.where("_uses > 1"))
        key_budget = col("_uses") * (
            self.budget_bytes / (observation.get["total"] or 1)
        )
        key_sizes = repeated_keys.withColumns(
            {
                "_key_bytes": _estimate_row_bytes(repeated_keys.drop("_uses")),
                "_allowance": key_budget,
            }
        )
        candidates = key_sizes.where("_key_bytes <= _allowance")
        entry_sizes = self.table.select(
            *self.keys, _estimate_row_bytes(self.table).alias("_entry_bytes")
        )
        hot_keys_df = (
            self._join(candidates, entry_sizes.hint("merge"), self.keys, "left")
            .groupBy(*self.keys, "_allowance", "_key_bytes")
            .agg(F.sum("_entry_bytes").alias("_entry_bytes"))
            .where(greatest("_key_bytes", "_entry_bytes") <= col("_allowance"))
        )
        hot_keys_df, metrics = checkpoint_and_measure(
            hot_keys_df.select(*self.keys), found=count("*")
        )
        return broadcast(hot_keys_df) if metrics["found"] else None

    def _join(
        self,
        df: DataFrame,
        table: DataFrame,
        on: Sequence[str],
        how: str,
        where: Column | None = None,
    ) -> DataFrame:
        key_aliases = {key: f"_lookup_{key}" for key in self.keys}
        keys_equal = expr(
            " AND ".join(
                f"{name} <=> {key_aliases[key]}" for name, key in zip(on, self.keys)
            )
        )
        joined = df.join(
            table.withColumnsRenamed(key_aliases),
            keys_equal if where is None else keys_equal & where,
            how,
        )
        return joined.drop(*key_aliases.values())
