"""CSV readers and writers for messages and tagged rows.

Two dialects are supported. The *plain* dialect is Spark's default: it reads one record per line, and writes
trimmed values with backslash escapes. The *lossless* dialect doubles quotes, allows line breaks in quoted fields,
and writes null as an empty field and the empty string as ``""``, so every value round-trips unchanged.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv
from pyspark.sql.types import StructType

from placetag.operators.records import join_continued_lines
from placetag.sources.lines import read_headers, read_lines
from placetag.sources.storage import Storage

_TIMESTAMPS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]",
}
LOSSLESS_WRITE = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMPS,
}

# Unquoted empty fields are always null. A sentinel that never occurs in the data keeps quoted ones as empty strings.
NULL_MARKER = f"null_{uuid.uuid4().hex}"
LOSSLESS_READ = {
    "escape": '"',
    # If unset, this defaults to the NUL character, which the parser then drops from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": NULL_MARKER,
    **_TIMESTAMPS,
}
_PLAIN_READ = {
    "nullValue": NULL_MARKER,
    "multiLine": "true",
    "lineSep": "\n",
    "mode": "FAILFAST",
}

# Hidden folder where each headerless append writes a manifest with the schema and dialect of its part files.
_LAYOUTS_FOLDER = "_layouts"

# Spark's multi-line reader reads each file in a single task. That is acceptable below the lower bound and never
# above the upper bound. In between, it is acceptable only if there are enough other files to keep all cores busy.
_UNSPLIT_BYTES = (64 << 20, 2 << 30)


def scan_messages(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    lossless: bool = False,
) -> DataFrame:
    """Read messages from CSV with a header (all strings), Parquet or another Spark format, or a catalog ``table``.

    If ``file_format`` is omitted, paths ending in ``.parquet`` are read as Parquet and all others as CSV. CSV files
    read together must have the same header; `placetag.plans.runbook.dumps` handles files with differing headers.
    """
    file_format = file_format or (
        "parquet" if path.rstrip("/").endswith(".parquet") else "csv"
    )
    if file_format == "table":
        return spark.read.table(path)
    if file_format != "csv":
        return spark.read.format(file_format).load(path)
    storage = Storage(spark)
    if not lossless:
        # Skip header validation for a single file: it is unnecessary and would reject unnamed or duplicate columns.
        return spark.read.csv(
            path, header=True, escape='"', enforceSchema=len(storage.entries(path)) == 1
        )
    scan_df = spark.read.options(**LOSSLESS_READ).csv(
        path, header=True, recursiveFileLookup=True
    )
    return read_header_files(
        spark, list(storage.scanned_files(scan_df)), scan_df.schema
    )


def read_header_files(
    spark: SparkSession, files: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files from any tool with `read_lossless`. Headers must match, and determine each file's line ending."""
    first_lines = dict(zip(files, Storage(spark).first_lines(files)))
    if (
        len(headers := {line.rstrip("\r\n") for line in first_lines.values() if line})
        > 1
    ):
        raise ValueError(
            f"Files that are read together must share one header, but have {sorted(headers)}"
        )
    crlf_files = [file for file, line in first_lines.items() if line.endswith("\r\n")]
    df = read_lossless(
        spark, sorted(set(files).difference(crlf_files)), schema, header=True
    )
    return (
        df.union(read_lossless(spark, crlf_files, schema, header=True, line_end="\r\n"))
        if crlf_files
        else df
    )


def append_csv(
    rows: DataFrame,
    folder: str,
    lossless: bool = False,
    header: bool = False,
    period: str | None = None,
) -> None:
    """Append rows to a folder as CSV part files. Not idempotent: appending the same rows twice duplicates them.

    Headerless appends also write a manifest with the schema, dialect and ``period``, which `read_appended` uses.
    """
    storage = Storage(rows.sparkSession)
    existing_entries = set(storage.entries(folder))
    rows.write.options(**(LOSSLESS_WRITE if lossless else {})).csv(
        folder, mode="append", header=header
    )
    if not header:
        new_parts = [
            entry.name
            for entry in storage.entries(folder)
            if entry not in existing_entries
        ]
        manifest = {
            "schema": rows.schema.jsonValue(),
            "lossless": lossless,
            "period": period,
            "parts": new_parts,
        }
        storage.write_text(
            f"{folder}/{_LAYOUTS_FOLDER}/{uuid.uuid4().hex}.json", json.dumps(manifest)
        )


def read_appended(
    spark: SparkSession, folder: str
) -> list[tuple[DataFrame, str | None]]:
    """Read the headerless files written by `append_csv`, grouped by layout and period. Fails on any other file."""
    storage = Storage(spark)
    layouts = {}
    paths_by_layout = defaultdict(list)
    for meta in (
        json.loads(storage.read_text(entry.path))
        for entry in storage.entries(f"{folder}/{_LAYOUTS_FOLDER}")
    ):
        layouts |= dict.fromkeys(
            meta["parts"],
            (StructType.fromJson(meta["schema"]), meta["lossless"], meta["period"]),
        )
    for part in storage.entries(folder):
        if part.name not in layouts:
            raise ValueError(
                f"The layout of {part.path} is unknown: no tagging job has finished writing it"
            )
        paths_by_layout[layouts[part.name]].append(part.path)

    def read_parts(paths: list[str], schema: StructType, lossless: bool) -> DataFrame:
        if lossless:
            return read_lossless(spark, paths, schema, header=False)
        return spark.read.schema(schema).options(**_PLAIN_READ).csv(paths)

    return [
        (read_parts(paths, schema, lossless), period)
        for (schema, lossless, period), paths in paths_by_layout.items()
    ]


def read_records(
    spark: SparkSession,
    files: Sequence[str],
    header: bool = False,
    line_end: str = "\n",
) -> DataFrame:
    """Read raw records from lossless CSV files, splitting each across tasks. ``header`` skips each file's first one."""
    headers = read_headers(read_lines(spark, files)) if header else None
    return join_continued_lines(
        read_lines(spark, files, pinned=True, lineSep=line_end), headers, line_end
    )


def parse_lossless(
    records_df: DataFrame, schema: StructType, path_column: str
) -> DataFrame:
    """Parse the output of `read_records` into columns plus the source file path. Fails on malformed records."""
    row = from_csv(
        "record", schema.toDDL(), {**LOSSLESS_READ, "mode": "FAILFAST", "lineSep": "\n"}
    )
    return records_df.select("file_path", row.alias("row")).select(
        "row.*", col("file_path").alias(path_column)
    )


def read_lossless(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    header: bool,
    path_column: str | None = None,
    max_unsplit_bytes: int | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Read lossless CSV files of any size, or folders of them. Fails on records that do not match ``schema``.

    If ``path_column`` is set, each row's source file path is added under that name. Files too large for one task
    are split on line boundaries, and their records are reassembled by `join_continued_lines`.
    """
    storage = Storage(spark)
    files = [entry for path in paths for entry in storage.entries(path)]
    if max_unsplit_bytes is None:
        bytes_per_core = (
            sum(file.size for file in files) // spark.sparkContext.defaultParallelism
        )
        max_unsplit_bytes = min(
            max(2 * bytes_per_core, _UNSPLIT_BYTES[0]), _UNSPLIT_BYTES[1]
        )
    small_files = [file.path for file in files if file.size <= max_unsplit_bytes]
    large_files = [file.path for file in files if file.size > max_unsplit_bytes]

    reader = spark.read.schema(schema).options(**LOSSLESS_READ)
    unsplit_df = reader.csv(
        small_files, header=header, multiLine=True, mode="FAILFAST", lineSep=line_end
    )
    df = unsplit_df.selectExpr("*", "_metadata.file_path AS _path")
    if large_files:
        df = df.union(
            parse_lossless(
                read_records(spark, large_files, header, line_end),
                unsplit_df.schema,
                "_path",
            )
        )
    return (
        df.withColumnRenamed("_path", path_column) if path_column else df.drop("_path")
    )
