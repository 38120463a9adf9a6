"""An incremental suffix array index, built batch by batch (the logarithmic method of Bentley and Saxe, 1980).

Each batch gets its own sparse suffix array, which is merge-joined with every existing level to find suffixes with
the same prefix (``head``) and then becomes a new level. Two levels with the same number of batches are merged, so
n batches occupy at most log n + 1 levels, and a suffix is rewritten at most log n times.

A level is a table bucketed and sorted by ``head``. Scans and merges are therefore shuffle-free sort-merge joins:
a suffix is shuffled only once, when its batch is added.
"""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, inline, struct

from placetag.llm.suffixes import select_sparse_suffixes, extract_all_segments
from placetag.operators.lookup import LookupTable
from placetag.session import get_shared_folder, checkpoint_to_parquet
from placetag.sources.storage import Storage

# The position of a suffix and the windows that selected it.
POSITION_COLUMNS = ("doc_id", "text_hash", "first", "n_windows", "lead")
POSITION_SCHEMA = "doc_id long, text_hash long, first int, n_windows int, lead int"


class IndexLevel(NamedTuple):
    """The suffix array for one or more batches. Suffixes with the same ``head`` share a row to avoid bucket skew.

    Such a row has ``copies > 1`` and its position is meaningless: all of its suffixes have already been reported.
    """

    suffixes: DataFrame
    batches: int
    resources: ExitStack

    def beside(self, other: IndexLevel, how: str) -> DataFrame:
        """Sort-merge join two levels on ``head``, with each side's copies and position in ``ours`` and ``theirs``."""
        entry = struct("copies", *POSITION_COLUMNS)
        right = other.suffixes.select("head", entry.alias("theirs"))
        return self.suffixes.select("head", entry.alias("ours")).join(
            right.hint("merge"), "head", how
        )


class SuffixIndex:
    """Finds all candidate duplicate windows of ``length`` bytes in the batches added so far.

    Suffixes are sorted by their first ``depth`` bytes. A greater depth gives larger levels and fewer false positives
    without changing which duplicates are found. Levels are tables in the current database with their files in the
    shared folder; use the index as a context manager to drop them on exit. `StoredSuffixIndex` persists them instead.
    """

    def __init__(
        self, spark: SparkSession, length: int, depth: int, buckets: int | None = None
    ):
        if not 0 < depth <= length:
            raise ValueError("depth must lie between 1 and length")
        self.spark = spark
        self.length = length
        self.depth = depth
        self.levels: list[IndexLevel] = []
        # Default to one bucket per shuffle partition, so that each task writes whole buckets.
        self._tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = buckets or self._tasks

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *error: object) -> None:
        while self.levels:
            self.levels.pop().resources.close()

    def resume(self, path: str, n_batches: int) -> None:
        """Load, read-only, a level persisted by an index with the same settings. Load levels oldest first."""
        with ExitStack() as resources:
            table = self._new_table(resources)
            self.spark.sql(
                f"CREATE TABLE {table} (head binary, copies long, {POSITION_SCHEMA}) USING parquet "
                f"CLUSTERED BY (head) SORTED BY (head) INTO {self.buckets} BUCKETS LOCATION {{path}}",
                path=Storage(self.spark).qualified(path),
            )
            self.levels.append(
                IndexLevel(self.spark.table(table), n_batches, resources.pop_all())
            )

    def add(self, batch: DataFrame, keep_in: str | None = None) -> DataFrame:
        """Index a batch of documents and return the positions of the newly matched suffixes.

        These include suffixes from this batch and suffixes from earlier batches that are unique within their level.
        A suffix that matches in several levels is returned once per level. If ``keep_in`` is set to an unused path,
        the level that ends up containing the batch is written there and persists after the index is closed.
        """
        # The n-th batch ends up in a level whose size is the lowest set bit of n.
        batch_number = sum(level.batches for level in self.levels) + 1
        paths_by_size = {batch_number & -batch_number: keep_in}
        sparse_suffixes = select_sparse_suffixes(
            extract_all_segments(batch, self.length), self.length, self.depth
        )
        with Storage(self.spark).staging(get_shared_folder(self.spark)) as folder:
            sparse_suffixes.write.parquet(f"{folder}/suffixes")
            suffixes = self.spark.read.schema(sparse_suffixes.schema).parquet(
                f"{folder}/suffixes"
            )
            aggregations = (
                F.sum("copies").alias("copies"),
                *(F.min(name).alias(name) for name in POSITION_COLUMNS),
            )
            heads = suffixes.groupBy("head").agg(*aggregations)
            if self.buckets != self._tasks:
                heads = heads.repartition(self.buckets, "head")
            old_levels = list(self.levels)
            new_level = self._write(heads, 1, paths_by_size.get(1))
            self.levels.append(new_level)

            duplicate_heads = LookupTable.of(
                new_level.suffixes.where("copies > 1").select("head", "copies"), "head"
            )
            in_batch_matches = duplicate_heads.join(
                suffixes, "semi", usage=duplicate_heads.table
            ).select(*POSITION_COLUMNS)
            matched = checkpoint_to_parquet(
                reduce(
                    DataFrame.union,
                    (self._scan(new_level, level) for level in old_levels),
                    in_batch_matches,
                )
            )

        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            levels_to_merge = self.levels[-2:]
            self.levels[-2:] = [
                self._merge(
                    *levels_to_merge, paths_by_size.get(2 * levels_to_merge[0].batches)
                )
            ]
            for level in levels_to_merge:
                level.resources.close()
        return matched

    def _scan(self, new_level: IndexLevel, old_level: IndexLevel) -> DataFrame:
        matches = new_level.beside(old_level, "inner")
        return (
            matches.select(inline(array("ours", "theirs")))
            .where("copies = 1")
            .select(*POSITION_COLUMNS)
        )

    def _merge(
        self, left: IndexLevel, right: IndexLevel, path: str | None
    ) -> IndexLevel:
        copies = expr("coalesce(ours.copies, 0) + coalesce(theirs.copies, 0) AS copies")
        position_cols = (
            coalesce("ours", "theirs")[name].alias(name) for name in POSITION_COLUMNS
        )
        merged = left.beside(right, "full").select("head", copies, *position_cols)
        return self._write(merged, left.batches + right.batches, path)

    def _new_table(self, resources: ExitStack) -> str:
        """Generate a name for an external table that is dropped from the catalog when ``resources`` is closed."""
        table = f"suffix_level_{uuid.uuid4().hex}"
        resources.callback(self.spark.sql, f"DROP TABLE IF EXISTS {table}")
        return table

    def _write(
        self, suffixes: DataFrame, n_batches: int, path: str | None
    ) -> IndexLevel:
        storage = Storage(self.spark)
        with ExitStack() as resources:
            path = (
                path
                or resources.enter_context(
                    storage.staging(get_shared_folder(self.spark))
                )
                + "/level"
            )
            table = self._new_table(resources)
            writer = suffixes.write.bucketBy(self.buckets, "head").sortBy("head")
            writer.saveAsTable(
                table,
                format="parquet",
                path=storage.qualified(path),
                compression="zstd",
            )
            return IndexLevel(self.spark.table(table), n_batches, resources.pop_all())
