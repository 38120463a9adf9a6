"""Tests for scanning and backfilling dump files on disk. The malformed lines are synthetic."""

import itertools
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from placetag.model import DUMP_LINES_SCHEMA
from placetag.plans.runbook.backfill import REJECTED_FILE, run_backfill_job
from placetag.plans.runbook.dumps import run_scan_job
from placetag.sources.lines import DumpFolder, DumpTable
from placetag.sources.storage import Storage
from placetag.sources.stored_tables import MonthlyTable
from tests.helpers import collect_row_counts, stopped_at

FILES = {
    "first/msgs_2022_01.csv": 'message_id,user_location\n1,India\n2,the moon\n3,"cut off',
    "retry/msgs_2022_01.csv": "user_location,message_id\r\nIndia,1\r\n",
    "first/msgs_2022_02.csv": "message_id,user_location\n4,Texas,surplus\n",
    "retry/msgs_2022_02.csv": "message_id,profile_place\n5,India\n",
    "retry/msgs_2022_03.csv.tmp": "message_id,user_location\n6,India\n",
    "first/msgs_2022_04.csv": "message_id,user_location,lang\n7,Ohio,qaa\n",
}
TAGGED = {("2022_01", "1", "India"): 2, ("2022_02", "4", "United States"): 1}


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())


@pytest.fixture
def dumps(spark, tmp_path):
    write_files(tmp_path / "in", FILES)
    return DumpFolder(spark, f"{tmp_path}/in")


def stored(spark, folder):
    return collect_row_counts(
        MonthlyTable(spark, folder)
        .read()
        .select("period", "message_id", "user_country")
    )


def outcomes(reports):
    return [report.outcome for report in reports]


def test_large_quoted_field_is_not_truncated(frame, tmp_path):
    lines_df = frame(
        [("f", 1, "message"), ("f", 2, '"' + 'a"",' * 100_000 + '"')], DUMP_LINES_SCHEMA
    )
    assert (
        run_scan_job(DumpTable(lines_df), f"{tmp_path}/out").first().message
        == 'a",' * 100_000
    )


def test_backfill_tags_quarantines_and_reports(spark, dumps, delimited, tmp_path):
    reports = run_backfill_job(
        dumps, f"{tmp_path}/out", "2022_01", "2022_03", delimited
    )
    assert [report[:4] for report in reports] == [
        ("2022_01", "done", 2, 0),
        ("2022_02", "done", 2, 1),
        ("2022_03", "no_input", 0, 0),
    ]
    assert stored(spark, f"{tmp_path}/out") == TAGGED
    quarantine_df = MonthlyTable(spark, f"{tmp_path}/out").read_quarantine()
    assert collect_row_counts(
        quarantine_df.select("period", "line_status", "raw_line")
    ) == {
        ("2022_01", "broken", '3,"cut off'): 1,
        ("2022_02", REJECTED_FILE, "message_id,profile_place"): 1,
    }


def test_backfill_preserves_columns_with_special_or_conflicting_names(
    spark, delimited, tmp_path
):
    header = "retweetCount,User Name,status,period,User_Location,user_location,a.b,,a.b"
    write_files(
        tmp_path / "in put",
        {"msgs_2022_01.csv": f"\ufeff{header}\n1,2,3,4,5,India,7,8,9\n"},
    )
    run_backfill_job(
        DumpFolder(spark, f"{tmp_path}/in put"),
        f"{tmp_path}/out",
        "2022_01",
        "2022_01",
        delimited,
    )
    [row] = MonthlyTable(spark, f"{tmp_path}/out").read().collect()
    names = "retweetCount,User Name,status,period_2,User_Location_2,user_location,a.b,unnamed,a.b_2,period,user_country"
    assert [row[name] for name in names.split(",")] == [
        *"12345",
        "India",
        *"789",
        "2022_01",
        "India",
    ]


def test_headers_are_read_without_full_file_scan(spark, tmp_path):
    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    write_files(
        tmp_path,
        {"big.csv": "id,user_location\n" + "1,India\n" * 1_000_000, "empty.csv": ""},
    )
    bytes_before = get_bytes_read()
    assert [
        row.header for row in DumpFolder(spark, str(tmp_path)).headers().table.collect()
    ] == ["id,user_location"]
    assert get_bytes_read() - bytes_before < 100_000


def test_restart_skips_completed_months_and_reprocesses_incomplete_month(
    spark, dumps, delimited, tmp_path
):
    output_path = f"{tmp_path}/out"
    with stopped_at(Storage, "write_text", call=2):
        run_backfill_job(dumps, output_path, "2022_01", "2022_02", delimited)
    assert stored(spark, output_path) == {("2022_01", "1", "India"): 2}
    assert outcomes(
        run_backfill_job(dumps, output_path, "2022_01", "2022_02", delimited)
    ) == ["skipped", "done"]
    reports = run_backfill_job(
        dumps,
        output_path,
        "2022_02",
        "2022_04",
        delimited,
        months_per_commit=3,
        redo=True,
    )
    assert outcomes(reports) == ["done", "no_input", "done"]
    assert stored(spark, output_path) == Counter(TAGGED) + Counter(
        {("2022_04", "7", "United States"): 1}
    )
    assert collect_row_counts(
        MonthlyTable(spark, output_path).read().select("lang")
    ) == {(None,): 3, ("qaa",): 1}


def test_unreadable_month_does_not_block_other_months(
    spark, dumps, delimited, tmp_path
):
    class FailingDumpFolder(DumpFolder):
        def lines(self, file_names=None, pinned=False):
            if "msgs_2022_01.csv" in file_names:
                raise AnalysisException("cannot read")
            return super().lines(file_names, pinned)

    failing_dumps = FailingDumpFolder(spark, dumps.folder)
    reports = run_backfill_job(
        failing_dumps,
        f"{tmp_path}/out",
        "2022_01",
        "2022_02",
        delimited,
        months_per_commit=2,
    )
    assert outcomes(reports) == ["failed", "done"] and "cannot read" in reports[0].error
    assert MonthlyTable(spark, f"{tmp_path}/out").finished == {"2022_02"}
