"""Spark session setup and helpers for checkpointing intermediate results to shared storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import Any
from urllib.parse import urlparse

import pyarrow
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_json, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Setting this makes file splits independent of the number of active executors.
STABLE_SPLITS_SETTING = "spark.sql.files.minPartitionNum"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    STABLE_SPLITS_SETTING: "16",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("placetag").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may go without the setting. It uses Spark's own folder for the application, which
    Spark removes when the session stops.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder on storage that the whole cluster shares"
            )
        sc.setCheckpointDir(f"file:{SparkFiles.getRootDirectory()}/placetag")
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, which enables column pruning and gives the optimizer accurate size statistics."""
    spark = rows.sparkSession
    path = new_work_folder(spark, "stored")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to ``rows``, to be collected during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        ),
        observation,
    )


def checkpoint_and_measure(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `checkpoint` on ``rows`` and collect aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **measures)
    return checkpoint(rows), observation.get


def store_and_measure(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `checkpoint_to_parquet` on ``rows`` and collect aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **measures)
    return checkpoint_to_parquet(rows), observation.get


def content_digest(rows: DataFrame) -> str:
    """Return an order-independent checksum of ``rows`` for change detection."""
    row_hash = xxhash64(to_json(F.struct("*"))).cast("decimal(38, 0)")
    return "{}:{}".format(*rows.agg(count("*"), F.sum(row_hash)).first())


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a job report. Uses Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    table = pyarrow.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition rows with distinct ``key`` values across all cores before a fan-out operation.

    Adaptive query execution sizes partitions by input, so it would coalesce a few megabytes of rows into one task.
    The key is hashed explicitly, or Spark would optimize the repartition away after a group-by on the same key.
    """
    return rows.repartition(get_shuffle_parallelism(rows.sparkSession), xxhash64(key))
