"""A suffix index persisted across runs, so that each batch of a growing corpus is indexed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placetag.llm.suffix_index import POSITION_SCHEMA, SuffixIndex
from placetag.sources.stored_tables import CommittedTable


class StoredSuffixIndex(CommittedTable):
    """Persists the levels of a `SuffixIndex` and the matches of each batch in a folder.

    Each batch writes one level and leaves larger levels untouched. It becomes visible only on commit, so an
    interrupted run leaves the index unchanged. Levels that have been merged into another become `unused_folders`.
    """

    def __init__(self, spark: SparkSession, folder: str, length: int, depth: int):
        super().__init__(spark, folder)
        self._shape = {"length": length, "depth": depth}
        if self._state.get("shape", self._shape) != self._shape:
            raise ValueError(
                f"The index in {folder} was built with {self._state['shape']}"
            )

    @property
    def levels(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return self._state.get("levels", [])

    def add(self, name: str, batch: DataFrame) -> None:
        """Index a batch of documents. Skip it if ``name`` is already indexed, as it would match itself entirely."""
        if name in self.finished:
            return
        level_folder = self._new_folder()
        matches_folder = self._new_folder()
        with SuffixIndex(
            self.spark, **self._shape, buckets=self._state.get("buckets")
        ) as index:
            for n_batches in self.levels:
                index.resume(self._path(f"level {n_batches}"), n_batches)
            matched = index.add(batch, keep_in=f"{self.folder}/{level_folder}")
            matched.write.parquet(f"{self.folder}/{matches_folder}")
            level_sizes = [level.batches for level in index.levels]
        merged_keys = {
            f"level {n_batches}"
            for n_batches in self.levels
            if n_batches not in level_sizes
        }
        folders = {
            key: path for key, path in self._folders.items() if key not in merged_keys
        }
        folders |= {
            f"level {level_sizes[-1]}": level_folder,
            f"matches {name}": matches_folder,
        }
        self._commit(
            matched.schema,
            folders,
            [name],
            shape=self._shape,
            buckets=index.buckets,
            levels=level_sizes,
        )

    def matches(self) -> DataFrame:
        """Return the positions of all matching suffixes, for `extend_matches`. An empty index returns no rows."""
        return self._read(
            (f"matches {name}" for name in sorted(self.finished)),
            StructType.fromDDL(POSITION_SCHEMA),
        )
