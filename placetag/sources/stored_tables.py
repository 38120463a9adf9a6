"""Incrementally updated, crash-safe Parquet tables.

New data is always written to a new directory. A small commit file, written last, lists the directories that make
up the table, so readers always see a consistent snapshot. Nothing is deleted: `unused_folders` lists the
directories that can be removed once no reader needs them. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from placetag.operators.lookup import LookupTable
from placetag.session import create_small_df
from placetag.sources.storage import Storage


class CommittedTable:
    """Base class for versioned tables whose latest commit file lists the active data directories by name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.folder = spark, path
        self._storage = Storage(spark)
        commits = self._storage.entries(f"{path}/_commits")
        self.version = int(commits[-1].name.removesuffix(".json")) if commits else 0
        self._state: dict[str, Any] = (
            json.loads(self._storage.read_text(commits[-1].path)) if commits else {}
        )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"No table has been committed in {self.folder}")
        return StructType.fromJson(self._state["schema"])

    @property
    def finished(self) -> set[str]:
        """Completed work items, committed together with their data so that a restarted job can skip them."""
        return set(self._state.get("finished", ()))

    @property
    def _folders(self) -> dict[str, str]:
        return self._state.get("folders", {})

    def unused_folders(self) -> list[str]:
        """Return the data directories that belong only to earlier versions or uncommitted writes."""
        active_dirs = {path.partition("/")[0] for path in self._folders.values()}
        data_dirs = [
            entry
            for entry in self._storage.entries(self.folder)
            if re.fullmatch(r"v\d+-[0-9a-f]{12}", entry.name)
        ]
        return [entry.path for entry in data_dirs if entry.name not in active_dirs]

    def _new_folder(self) -> str:
        return f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _commit(
        self,
        schema: StructType,
        folders: dict[str, str],
        finished: Iterable[str],
        **metadata: Any,
    ) -> None:
        state = {
            **self._state,
            **metadata,
            "schema": schema.jsonValue(),
            "folders": folders,
        }
        state["finished"] = sorted(self.finished.union(finished))
        path = f"{self.folder}/_commits/{self.version + 1:010d}.json"
        if self._storage.exists(path):
            raise RuntimeError(f"Another writer has changed {self.folder}")
        self._storage.write_text(path, json.dumps(state))
        self.version, self._state = self.version + 1, state

    def _path(self, name: str) -> str:
        return f"{self.folder}/{self._folders[name]}"

    def _read(self, names: Iterable[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._path, names))


class MonthlyTable(CommittedTable):
    """A table partitioned by ``period`` and updated by overwriting whole months, each with an optional quarantine."""

    _ROWS, _QUARANTINE = "rows", "quarantine"

    # Partition column names, which data columns must not use.
    RESERVED = ("stored_as", "stored_month")

    def _names(self, kind: str, periods: Sequence[str] | None) -> list[str]:
        names = [name for name in self._folders if name.startswith(f"{kind}/")]
        return sorted(
            name
            for name in names
            if periods is None or name.partition("/")[2] in periods
        )

    @property
    def periods(self) -> list[str]:
        """The months that contain non-quarantined rows."""
        return [name.partition("/")[2] for name in self._names(self._ROWS, None)]

    def size_bytes(self, period: str) -> int:
        """Return a month's storage size in bytes, excluding quarantined rows."""
        return sum(
            self._storage.size(self._path(name))
            for name in self._names(self._ROWS, [period])
        )

    def read(
        self, periods: Sequence[str] | None = None, notes: str | None = None
    ) -> DataFrame:
        """Read some or all months. ``notes`` is a DDL schema of extra annotation columns, null where absent."""
        schema = StructType(
            [*self.schema, *(StructType.fromDDL(notes) if notes else ())]
        )
        return self._read(self._names(self._ROWS, periods), schema)

    def read_quarantine(self, periods: Sequence[str] | None = None) -> DataFrame:
        return self._read(self._names(self._QUARANTINE, periods), self.schema)

    def replace(
        self,
        rows: DataFrame,
        periods: Sequence[str] = (),
        quarantine: Column | None = None,
        notes: Sequence[str] = (),
        finished: Sequence[str] = (),
    ) -> None:
        """Atomically overwrite the months present in ``rows`` and clear any other months in ``periods``.

        Rows matching ``quarantine`` overwrite their month's quarantine partition in the same write. If it is
        omitted, existing quarantine partitions are preserved. New columns are merged into the table schema and
        read as null in other months. Columns in ``notes`` are written but excluded from the table schema.
        """
        kind = (
            lit(self._ROWS)
            if quarantine is None
            else when(quarantine, self._QUARANTINE).otherwise(self._ROWS)
        )
        new_dir = self._new_folder()
        output_df = rows.withColumns(dict(zip(self.RESERVED, (kind, col("period")))))
        output_df.write.partitionBy(*self.RESERVED).parquet(f"{self.folder}/{new_dir}")

        written = {
            f"{stored_as}/{period}": "/".join(path.split("/")[-3:])
            for stored_as, parent in self._storage.partitions(
                f"{self.folder}/{new_dir}"
            ).items()
            for period, path in self._storage.partitions(parent).items()
        }
        months = {*periods, *(name.partition("/")[2] for name in written)}
        kinds = [self._ROWS] if quarantine is None else [self._ROWS, self._QUARANTINE]
        replaced = {f"{stored_as}/{period}" for stored_as in kinds for period in months}
        unchanged = {
            name: path for name, path in self._folders.items() if name not in replaced
        }
        fields = (*(self.schema if unchanged else ()), *rows.drop(*notes).schema)
        fields_by_name = {field.name.lower(): field for field in fields}
        self._commit(
            StructType(list(fields_by_name.values())), unchanged | written, finished
        )


class KeyedTable(CommittedTable):
    """A merge-on-read table with one row per key. Upsert cost scales with the change, not the table size.

    Each upsert writes only the changed rows as a new layer, and reads take each key from its latest layer.
    At ``max_layers``, the most recent layers are compacted together with any older layer that is not much
    larger than their combined size, so large, old layers are rarely rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        max_layers: int = 8,
    ):
        """Open the table. If ``schema`` is given, a table that does not exist yet reads as empty."""
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_layers = max_layers
        self._declared_schema = schema

    @property
    def last_batch(self) -> int:
        """The ID of the last upserted micro-batch, or -1 if there is none."""
        return self._state.get("last_batch", -1)

    @property
    def basis(self) -> str | None:
        """The version of the inputs the rows were derived from, as last recorded by a writer."""
        return self._state.get("basis")

    def read(self) -> DataFrame:
        return self._newest(self._layers())

    def last_change(self) -> DataFrame:
        """Return the rows written by the latest upsert."""
        return self._newest(self._layers()[-1:])

    def rows_for(self, key_filter: LookupTable) -> DataFrame:
        """Return the current rows for the keys in ``key_filter``, filtering at the scan before any shuffle."""
        return self._newest(self._layers(), key_filter)

    def upsert(
        self,
        df: DataFrame,
        finished: Sequence[str] = (),
        batch_id: int | None = None,
        basis: str | None = None,
    ) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys."""
        if len(self._layers()) >= self.max_layers:
            self._compact()
        progress = {
            name: value
            for name, value in (("last_batch", batch_id), ("basis", basis))
            if value is not None
        }
        self._add_layer(df, self._layers(), finished, **progress)

    def _layers(self) -> list[str]:
        return list(self._folders)

    def _add_layer(
        self,
        rows: DataFrame,
        base_layers: Sequence[str],
        finished: Sequence[str] = (),
        **metadata: Any,
    ) -> None:
        new_layer = self._new_folder()
        rows.write.parquet(f"{self.folder}/{new_layer}")
        self._commit(
            rows.schema,
            {layer: layer for layer in (*base_layers, new_layer)},
            finished,
            **metadata,
        )

    def _newest(
        self, layers: Sequence[str], key_filter: LookupTable | None = None
    ) -> DataFrame:
        if not self.exists and self._declared_schema:
            return create_small_df(self.spark, [], self._declared_schema)
        schema = self.schema
        layer_dfs = [
            self._read([layer], schema).withColumn("_layer", lit(i))
            for i, layer in enumerate(layers)
        ]
        df = reduce(DataFrame.union, layer_dfs)
        if key_filter is not None:
            df = key_filter.join(df, "semi", on=self.keys, hot_keys=False)
        if len(layers) == 1:
            return df.drop("_layer")
        values = struct(*(name for name in schema.names if name not in self.keys))
        latest_df = df.groupBy(*self.keys).agg(
            max_by(values, "_layer").alias("_values")
        )
        return latest_df.select(*self.keys, "_values.*").select(*schema.names)

    def _compact(self) -> None:
        layers = self._layers()
        sizes = [self._storage.size(self._path(layer)) for layer in layers]
        start = max(len(layers) - 2, 0)
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._add_layer(self._newest(layers[start:]), layers[:start])


class BatchFolder:
    """A plain Parquet sink that writes each micro-batch to a ``batch_id=<n>`` partition exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.folder = spark, path
        self._storage = Storage(spark)

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def append(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a batch idempotently, skipping it if an earlier attempt already wrote it."""
        if not self._storage.exists(self._path(batch_id)):
            with self._storage.staging(self.folder) as staging_dir:
                rows.write.partitionBy(*partition_by).parquet(f"{staging_dir}/rows")
                self._storage.move(f"{staging_dir}/rows", self._path(batch_id))

    def read(self, schema: str, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the ``schema`` columns and ``batch_id``. With ``batch_ids``, list and read only those partitions."""
        requested_paths = (
            [self.folder]
            if batch_ids is None
            else [self._path(batch_id) for batch_id in batch_ids]
        )
        paths = list(filter(self._storage.exists, requested_paths))
        schema = f"{schema}, batch_id bigint"
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
