"""Tests for CSV round trips and tagging job file I/O. The malformed strings are synthetic."""

import math
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from placetag.plans.tagging.jobs import (
    load_delimited_resolver,
    load_span_resolver,
    run_tagging_job,
)
from placetag.sources import csv_files
from placetag.sources.csv_files import (
    append_csv,
    read_appended,
    read_lossless,
    scan_messages,
)
from placetag.sources.named_files import (
    assemble_files,
    copy_in_sequence,
    copy_to_offsets,
    format_csv_line,
    build_csv_parts_writer,
)
from placetag.sources.storage import Storage
from tests import small_gazetteer
from tests.helpers import TINY_BUDGET, changed_settings, collect_row_counts

SCHEMA = "first string, id bigint, at timestamp_ntz, number double, last string"
MESSAGES_CSV = 'id,text,user_location\n1,"say ""hi"", ok","Texas, USA"\n2,"two\nlines",Bombay\n3, x ,the moon\n'


@pytest.fixture(scope="module")
def garbled(frame):
    generator = random.Random(5)
    tokens = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\N",
        "NULL",
        "#",
        "\x00",
        "\ufeff",
        "\u2028",
        "🙂",
    ]

    def generate_text():
        return generator.choice(
            [None, *["".join(generator.choices(tokens, k=generator.randint(0, 5)))] * 5]
        )

    timestamps = [
        None,
        datetime(2021, 3, 14, 2, 30),
        datetime(1500, 1, 1, 0, 0, 0, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    numbers = [None, 0.1 + 0.2, -1e-300, math.inf, -math.inf]
    rows = [
        (
            generate_text(),
            index,
            generator.choice(timestamps),
            generator.choice(numbers),
            generate_text(),
        )
        for index in range(3000)
    ]
    return frame([*rows, (None,) * 5, ("long " * 100_000, 0, None, None, "")], SCHEMA)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def count_output_lines(folder):
    return Counter(
        line
        for part in Path(folder).glob("part-*")
        for line in part.read_text().splitlines()
    )


def test_part_files_round_trip(spark, garbled, tmp_path):
    append_csv(garbled, str(tmp_path), lossless=True, header=True)
    assert collect_row_counts(
        read_lossless(spark, [str(tmp_path)], SCHEMA, header=True)
    ) == collect_row_counts(garbled)


@pytest.mark.parametrize("header", [False, True])
@pytest.mark.parametrize("max_unsplit_bytes", [None, 0])
def test_named_files_round_trip_with_and_without_splitting(
    spark, garbled, tmp_path, small_splits, header, max_unsplit_bytes
):
    file_name_col = when(col("id") % 3 == 0, "some = rows.csv").otherwise("others.csv")
    file_names = ["others.csv", "some = rows.csv"]
    headers = dict.fromkeys(
        file_names if header else (), format_csv_line(garbled.columns)
    )
    for _ in range(2):
        assert (
            assemble_files(
                spark,
                str(tmp_path),
                [build_csv_parts_writer(garbled, file_name_col)],
                headers,
            )
            == file_names
        )
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == file_names
    assert collect_row_counts(
        read_lossless(
            spark, [str(tmp_path)], SCHEMA, header, max_unsplit_bytes=max_unsplit_bytes
        )
    ) == collect_row_counts(garbled)


@pytest.mark.parametrize("copy", [copy_to_offsets, copy_in_sequence])
def test_part_files_are_concatenated_in_order(spark, tmp_path, copy):
    contents = ["h\n", "", "\ufeffé\r\n\n", "2\n3\n" * 50]
    for index, content in enumerate(contents):
        (tmp_path / f"part {index}").write_bytes(content.encode())
    copy(spark, {f"file:{tmp_path}/joined": Storage(spark).entries(str(tmp_path))})
    assert (tmp_path / "joined").read_bytes() == "".join(contents).encode()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_lossless_file_is_split_across_partitions(
    spark, tmp_path, small_splits, monkeypatch, line_end
):
    header, body = MESSAGES_CSV.split("\n", 1)
    (tmp_path / "in.csv").write_text(f"\ufeff{header}\n{body * 4000}", newline=line_end)
    unsplit_counts = collect_row_counts(
        scan_messages(spark, f"{tmp_path}/in.csv", lossless=True)
    )
    assert unsplit_counts[("2", f"two{line_end}lines", "Bombay")] == 4000
    monkeypatch.setattr(csv_files, "_UNSPLIT_BYTES", (0, 0))
    # Force Spark to treat the small test file as a large input.
    large_file_conf = {**TINY_BUDGET, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with changed_settings(spark, large_file_conf):
        split_df = scan_messages(spark, f"{tmp_path}/in.csv", lossless=True)
        assert (split_df.columns, collect_row_counts(split_df)) == (
            header.split(","),
            unsplit_counts,
        )
        assert (
            max(collect_row_counts(split_df.select(spark_partition_id())).values())
            < 4000
        )


def test_appended_parts_are_read_with_their_own_schema_and_dialect(
    spark, frame, tmp_path
):
    texts = [
        None,
        "",
        'say "hi" now',
        'say "hi", ok',
        "back\\",
        "a,\\",
        '\\"',
        "two\r\nlines",
    ]
    df = frame(enumerate(texts), "id long, text string")
    append_csv(df, str(tmp_path), period="2022_01")
    append_csv(df.select("text", "id"), str(tmp_path), lossless=True)
    appended = read_appended(spark, str(tmp_path))
    actual = {
        period: (part_df.columns, collect_row_counts(part_df.select("id", "text")))
        for part_df, period in appended
    }
    assert actual == {
        "2022_01": (["id", "text"], collect_row_counts(df)),
        None: (["text", "id"], collect_row_counts(df)),
    }


def test_embedded_newline_splits_record_only_in_plain_dialect(spark, tmp_path):
    (tmp_path / "in.csv").write_text(MESSAGES_CSV)
    plain_rows, lossless_rows = (
        scan_messages(spark, f"{tmp_path}/in.csv", lossless=lossless).collect()
        for lossless in (False, True)
    )
    assert (len(plain_rows), plain_rows[0].text) == (4, 'say "hi", ok')
    assert [row.text for row in lossless_rows] == ['say "hi", ok', "two\nlines", " x "]


def test_scan_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,user_location\n1,India\n")
    (tmp_path / "b.csv").write_text("user_location,id\nIndia,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_messages(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="one header"):
        scan_messages(spark, str(tmp_path), lossless=True)


def test_scan_accepts_unnamed_column(spark, tmp_path):
    (tmp_path / "in.csv").write_text(",user_location\n0,India\n")
    assert collect_row_counts(scan_messages(spark, f"{tmp_path}/in.csv")) == {
        ("0", "India"): 1
    }


def test_delimited_tagging_job_appends_headerless_rows(spark, tmp_path):
    (tmp_path / "in.csv").write_text(MESSAGES_CSV)
    resolver = load_delimited_resolver(
        spark, small_gazetteer.write_files(tmp_path / "dictionaries")
    )
    for _ in range(2):
        run_tagging_job(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", resolver)
    # The plain dialect splits the second record in two. Both rows have a null location, which is treated as "None".
    none_place = '"None,Turin,Piedmont,Italy",None,Turin,Piedmont,Italy'
    assert count_output_lines(tmp_path / "out") == {
        r'1,"say \"hi\", ok","Texas, USA",",,Texas,United States","","",Texas,United States': 2,
        f"2,two,,{none_place}": 2,
        rf'"lines\"",Bombay,,{none_place}': 2,
    }


def test_span_tagging_job_reads_catalog_table_and_alias_file(spark, frame, tmp_path):
    frame(
        [(1, "Bombay"), (2, "the moon")], "id int, user_location string"
    ).createOrReplaceTempView("posts")
    resolver = load_span_resolver(
        spark, small_gazetteer.write_files(tmp_path / "dictionaries")
    )
    run_tagging_job(spark, "posts", f"{tmp_path}/out", resolver, input_format="table")
    assert count_output_lines(tmp_path / "out") == {"1,Bombay,Mumbai,Mumbai,,,": 1}
