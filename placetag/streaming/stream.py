"""Source, sink and checkpoint configuration for streaming jobs, and a helper to replay a table as a stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from placetag.functions.times import epoch_seconds
from placetag.model import MESSAGES_SCHEMA
from placetag.session import new_work_folder
from placetag.sources.csv_files import read_header_files
from placetag.sources.storage import Storage

_FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class MessageStream:
    """Configuration for one deployment of a streaming job.

    schema, file_format: the schema and format of the input files, either Parquet or lossless CSV with a header.
    interval: the trigger interval, such as ``"1 minute"``. If omitted, the job processes all available
        files and then stops.
    max_batch_bytes: the approximate size of each micro-batch when processing a backlog.
    """

    spark: SparkSession
    input_folder: str
    output_folder: str
    progress_folder: str
    schema: str = MESSAGES_SCHEMA
    file_format: str = "parquet"
    interval: str | None = None
    max_batch_bytes: int = 1 << 40

    def output(self, name: str) -> str:
        """Return the directory of the named output."""
        return f"{self.output_folder}/{name}"

    def start(self, handler: Callable[[DataFrame, int], None]) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its ID. A restart may rerun the last batch.

        Each batch is a static DataFrame, so joins can compute statistics on it and split its hot keys. For CSV, only
        file paths are streamed, because the built-in reader would process each multiline file in a single task.
        """
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=self.max_batch_bytes
        )

        def process_csv_batch(files_df: DataFrame, batch_id: int) -> None:
            handler(
                read_header_files(
                    self.spark, [file.path for file in files_df.collect()], self.schema
                ),
                batch_id,
            )

        if self.file_format == "csv":
            files_df = (
                reader.schema(_FILES_SCHEMA)
                .format("binaryFile")
                .load(self.input_folder)
                .select("path")
            )
            writer = files_df.writeStream.foreachBatch(process_csv_batch)
        else:
            messages_df = (
                reader.schema(self.schema)
                .format(self.file_format)
                .load(self.input_folder)
            )
            writer = messages_df.writeStream.foreachBatch(handler)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .start()
        )


def replay(
    df: DataFrame,
    start_job: Callable[[MessageStream], StreamingQuery],
    num_batches: int = 3,
) -> MessageStream:
    """Replay stored messages through a streaming job in a new work directory, to backfill its state or test it.

    Rows are delivered unchanged, in ``collected_at`` order, as ``num_batches`` batches that cover equal
    time ranges. The job is restarted for each batch.
    """
    spark = df.sparkSession
    storage = Storage(spark)
    work_dir = new_work_folder(spark, "stream")
    stream = MessageStream(
        spark,
        f"{work_dir}/input",
        f"{work_dir}/output",
        f"{work_dir}/progress",
        df.schema.toDDL(),
    )

    collected_ts = epoch_seconds("collected_at")
    min_ts, max_ts = df.agg(
        zeroifnull(F.min(collected_ts)), zeroifnull(F.max(collected_ts))
    ).first()
    batch_index = floor((collected_ts - min_ts) * num_batches / (max_ts - min_ts + 1))
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        f"{work_dir}/deliveries"
    )

    storage.make_folder(stream.input_folder)
    partition_paths = storage.partitions(f"{work_dir}/deliveries")
    for partition in map(str, range(num_batches)):
        if partition in partition_paths:
            storage.move(
                partition_paths[partition],
                f"{stream.input_folder}/delivery-{partition}",
            )
        start_job(stream).awaitTermination()
    return stream
