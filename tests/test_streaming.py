"""Test that streaming jobs match the batch results when every micro-batch is replayed, as in crash recovery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from placetag.model import MESSAGES_SCHEMA, PLACE_COLUMNS
from placetag.plans.study import Study
from placetag.sources.csv_files import append_csv
from placetag.sources.stored_tables import BatchFolder, KeyedTable
from placetag.sql_specs import build_sql_spec
from placetag.streaming.daily_counts import DailyCounts, start_daily_counts
from placetag.streaming.stream import MessageStream
from placetag.streaming.tagging import start_routing, start_tagging
from tests.helpers import assert_matches_sql, collect_row_counts, stopped_at

UPSERT = (KeyedTable, "upsert")
APPEND = (BatchFolder, "append")

OUT_OF_ORDER = ["message_id % 2 = 0", "message_id % 2 = 1"]
CUTOFF = "TIMESTAMP_NTZ '2020-11-30 23:30:00'"
IN_ORDER = [f"collected_at < {CUTOFF}", f"collected_at >= {CUTOFF}"]


@pytest.fixture(scope="module")
def study(spark, awkward_tables):
    return Study(spark, awkward_tables)


@pytest.fixture
def stream(spark, tmp_path):
    return MessageStream(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress"
    )


def feed_with_restarts(stream, study, batch_filters, start_query, failure_points=()):
    """Fail each batch at each of the ``failure_points``, complete it, then delete its commit log entry and replay it."""
    for batch_id, batch_filter in enumerate(batch_filters):
        study.messages.where(batch_filter).write.parquet(
            f"{stream.input_folder}/{batch_id}"
        )
        for target_class, method in failure_points:
            with stopped_at(target_class, method, error=StreamingQueryException):
                start_query().awaitTermination()
        start_query().awaitTermination()
        for commit_file in (str(batch_id), f".{batch_id}.crc"):
            Path(stream.progress_folder, "commits", commit_file).unlink()
        start_query().awaitTermination()


def test_single_part_locations_do_not_skew_batch_over_broadcast_budget(
    spark, stream, delimited, tiny_budget
):
    location_expr = "if(id % 3 = 0, 'India', element_at(array('Texas', 'Ohio'), int(id % 2) + 1)) AS user_location"
    spark.range(8000, numPartitions=8).selectExpr(
        "'2022_01' AS period", location_expr
    ).write.parquet(stream.input_folder)
    assert not delimited.entries.fits
    start_tagging(stream, delimited).awaitTermination()
    rows_per_task = collect_row_counts(
        spark.read.parquet(stream.output_folder).select(input_file_name())
    )
    assert sum(rows_per_task.values()) == 8000 and max(rows_per_task.values()) <= 2000


def test_span_routing_matches_sql_spec(spark, stream, study):
    feed_with_restarts(
        stream, study, OUT_OF_ORDER, lambda: start_routing(stream, study.spans)
    )
    routed_df = spark.read.parquet(stream.output_folder).select(
        "message_id", "period", "user_location", "destination", *PLACE_COLUMNS
    )
    assert_matches_sql(routed_df, study.folder, build_sql_spec("stream_tag_spans"))


def test_daily_counts_deduplicate_redelivered_messages(stream, study):
    totals = []
    for batch_id in range(2):
        study.messages.write.parquet(f"{stream.input_folder}/{batch_id}")
        start_daily_counts(stream, study.delimited).awaitTermination()
        totals.append(
            DailyCounts(stream)
            .read()
            .agg(F.sum("message_count"), F.sum("late_rows"))
            .first()
        )
    assert tuple(totals[1]) == (totals[0][0], 2 * totals[0][1])
