"""Writers that produce single, named CSV files without serializing all rows in one task.

Each task writes its rows as part files, with no shuffle. The parts of each output file are then concatenated as
bytes, header first. Files are renamed into place only after all of them are complete, so readers never see a
partial file and a failed write leaves existing files unchanged.
"""

from __future__ import annotations

import csv
import io
import itertools
import os
import shutil
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from placetag.sources.csv_files import LOSSLESS_WRITE
from placetag.sources.storage import FileStatus, Storage, parallel_map

_LOCAL_SCHEME = "file:"

# Small enough for a part to fit in a task's memory, and large enough to keep the number of parts per file low.
_ROWS_PER_PART = 250_000

# Up to this total size, concatenating parts on the driver is faster than launching a Spark job.
_SMALL_BYTES = 32 << 20


def format_csv_line(values: Sequence[str]) -> str:
    """Format values as one CSV record, with quotes escaped by doubling and no line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def build_csv_parts_writer(
    rows: DataFrame, name: Column, drop: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a lossless CSV writer for `assemble_files`, partitioned by file ``name`` and omitting ``drop`` columns."""
    output_df = rows.withColumn("target_file", name).drop(*drop)
    return (
        output_df.write.partitionBy("target_file")
        .format("csv")
        .options(**LOSSLESS_WRITE)
    )


def build_ordered_parts_writer(records_df: DataFrame) -> DataFrameWriter:
    """Build a writer for `assemble_files` that writes each serialized ``record`` to its ``file`` in ``row_no`` order."""
    sorted_df = records_df.withColumnRenamed("file", "target_file").orderBy(
        "target_file", "row_no"
    )
    return (
        sorted_df.select("target_file", "record")
        .write.partitionBy("target_file")
        .format("text")
    )


def assemble_files(
    spark: SparkSession,
    folder: str,
    writers: Sequence[DataFrameWriter],
    headers: Mapping[str, str] | None = None,
) -> list[str]:
    """Run the writers sequentially, overwrite their target files in ``folder``, and return the file names.

    Each file in ``headers`` starts with its header line and is written even if it has no rows.
    """
    storage = Storage(spark)
    parts_by_file = defaultdict(list)
    with storage.staging(folder) as staging:
        header_parts = {}
        for file, header in (headers or {}).items():
            if header not in header_parts:
                path = f"{staging}/header-{len(header_parts)}"
                storage.write_text(path, header + "\n")
                header_parts[header] = storage.entries(path)
            parts_by_file[file] += header_parts[header]
        for index, writer in enumerate(writers):
            writer.option("maxRecordsPerFile", _ROWS_PER_PART).save(
                f"{staging}/rows-{index}"
            )
            partitions = storage.partitions(f"{staging}/rows-{index}")
            for file, parts in zip(
                partitions, parallel_map(storage.entries, partitions.values())
            ):
                parts_by_file[file] += parts

        staged_paths = {}
        parts_by_target = {}
        qualified_staging = storage.qualified(staging)
        for index, (file, parts) in enumerate(parts_by_file.items()):
            if len(parts) == 1 and file not in (headers or {}):
                staged_paths[file] = parts[0].path
            else:
                staged_paths[file] = f"{qualified_staging}/joined-{index}"
                parts_by_target[staged_paths[file]] = parts
        concatenate_parts(spark, storage, parts_by_target)
        parallel_map(
            storage.move,
            staged_paths.values(),
            (f"{folder}/{file}" for file in staged_paths),
        )
    return sorted(parts_by_file)


def write_single_file(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a single lossless CSV file with a header, even if there are no rows."""
    folder, _, name = path.rpartition("/")
    assemble_files(
        rows.sparkSession,
        folder,
        [build_csv_parts_writer(rows, lit(name))],
        {name: format_csv_line(rows.columns)},
    )


def concatenate_parts(
    spark: SparkSession, storage: Storage, work: Mapping[str, Sequence[FileStatus]]
) -> None:
    """Concatenate the parts of each target file in ``work``, using the cheapest method the file system supports."""
    if sum(part.size for parts in work.values() for part in parts) <= _SMALL_BYTES:
        concat = storage.copy_together
    elif storage.can_concatenate(next(iter(work))):
        concat = storage.concatenate
    else:
        distributed_copy = (
            copy_to_offsets
            if next(iter(work)).startswith(_LOCAL_SCHEME)
            else copy_in_sequence
        )
        return distributed_copy(spark, work)
    parallel_map(
        concat, ([part.path for part in parts] for parts in work.values()), work
    )


def copy_to_offsets(
    spark: SparkSession, work: Mapping[str, Sequence[FileStatus]]
) -> None:
    """Copy parts to their byte offsets in parallel, on a mount shared by all executors. Retries are idempotent."""
    copy_tasks = [
        (
            part.path.removeprefix(_LOCAL_SCHEME),
            target.removeprefix(_LOCAL_SCHEME),
            offset,
        )
        for target, parts in work.items()
        for part, offset in zip(
            parts, itertools.accumulate((part.size for part in parts), initial=0)
        )
    ]

    def copy_part(task: tuple[str, str, int]) -> None:
        source, target, offset = task
        with open(source, "rb") as reader, open(
            os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as writer:
            writer.seek(offset)
            shutil.copyfileobj(reader, writer, 1 << 22)

    sc = spark.sparkContext
    sc.parallelize(copy_tasks, min(len(copy_tasks), sc.defaultParallelism)).foreach(
        copy_part
    )


def copy_in_sequence(
    spark: SparkSession, work: Mapping[str, Sequence[FileStatus]]
) -> None:
    """Copy parts sequentially in one JVM task per file, for single-writer file systems such as object stores."""
    storage = Storage(spark)

    def copy_parts(target: str) -> None:
        parts_df = reduce(
            DataFrame.union,
            (spark.read.text(part.path, wholetext=True) for part in work[target]),
        )
        trimmed_df = parts_df.where("value <> ''").selectExpr(
            "left(value, length(value) - 1)"
        )
        trimmed_df.coalesce(1).write.text(f"{target}.text")
        storage.move(storage.entries(f"{target}.text")[0].path, target)

    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        list(pool.map(inheritable_thread_target(spark)(copy_parts), work))
