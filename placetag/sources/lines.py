"""Line-level readers for raw CSV dumps, producing the schema that `placetag.operators.records` expects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from placetag.operators.lookup import LookupTable
from placetag.operators.records import build_header_lookup
from placetag.session import (
    STABLE_SPLITS_SETTING,
    create_small_df,
    checkpoint_to_parquet,
)
from placetag.sources.storage import Storage

BLOCK_LINES = 16_384


def read_lines(
    spark: SparkSession, paths: Sequence[str], pinned: bool = False, **options: str
) -> DataFrame:
    """Read text files as lines, with one block per Spark file split.

    Unless the session fixes the split size, splits depend on the number of executors, so two scans may number
    the same line differently. Set ``pinned`` when comparing line positions across scans; the lines are then
    checkpointed if needed to keep positions stable.
    """
    df = (
        spark.read.options(**options)
        .text(list(paths))
        .selectExpr(
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line_no",
            "value AS line_text",
        )
    )
    return (
        checkpoint_to_parquet(df)
        if pinned and not spark.conf.get(STABLE_SPLITS_SETTING, None)
        else df
    )


def read_headers(df: DataFrame) -> LookupTable:
    """Return the header of each input file of ``df``, reading only the first bytes of each file."""
    storage = Storage(df.sparkSession)
    files = storage.scanned_files(df)
    rows = [
        (file, line.rstrip("\r\n"))
        for file, line in zip(files.values(), storage.first_lines(files))
        if line
    ]
    return build_header_lookup(
        create_small_df(df.sparkSession, rows, "file_path string, header string")
    )


@dataclass(frozen=True)
class DumpFolder:
    """Dumps stored as files in a folder, discovered recursively."""

    spark: SparkSession
    folder: str

    def lines(
        self, file_names: Sequence[str] | None = None, pinned: bool = False
    ) -> DataFrame:
        """Read lines from all files, or only those in ``file_names``; other files are not opened."""
        pattern = "*" if file_names is None else "{" + ",".join(file_names) + "}"
        return read_lines(
            self.spark,
            [self.folder],
            pinned,
            recursiveFileLookup="true",
            pathGlobFilter=pattern,
        )

    def headers(self, file_names: Sequence[str] | None = None) -> LookupTable:
        """Return the header of each file that `lines` reads."""
        return read_headers(self.lines(file_names))


@dataclass(frozen=True)
class DumpTable:
    """Dumps ingested into a table with columns ``file_path, line_no, line_text``."""

    table: DataFrame
    block_lines: int = BLOCK_LINES

    @property
    def spark(self) -> SparkSession:
        return self.table.sparkSession

    def lines(
        self, file_names: Sequence[str] | None = None, pinned: bool = False
    ) -> DataFrame:
        """Read lines from all files, or only those in ``file_names``. Positions are stable regardless of ``pinned``."""
        df = self.table.selectExpr(
            "file_path",
            f"line_no DIV {self.block_lines} AS block",
            "line_no",
            "line_text",
        )
        if file_names is None:
            return df
        return df.where(substring_index("file_path", "/", -1).isin(*file_names))

    def headers(self, file_names: Sequence[str] | None = None) -> LookupTable:
        """Return the lowest-numbered line of each file that `lines` reads.

        Header line numbers are computed without reading ``line_text``. Filtering on their maximum then lets the
        scan skip most other rows.
        """
        df = self.lines(file_names)
        min_line_df = df.groupBy("file_path").agg(F.min("line_no").alias("line_no"))
        lookup = LookupTable.of(
            min_line_df, "file_path", "line_no", highest=F.max("line_no")
        )
        headers_df = lookup.join(
            df.where(col("line_no") <= lookup.measures["highest"]),
            "semi",
            hot_keys=False,
        )
        return build_header_lookup(
            headers_df.selectExpr("file_path", "line_text AS header")
        )


Dumps = DumpFolder | DumpTable
