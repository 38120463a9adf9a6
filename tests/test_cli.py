"""End-to-end tests for the CLI commands."""

import csv
from pathlib import Path

import pytest

from placetag.cli import COMMANDS, main
from placetag.model import MESSAGES_SCHEMA
from placetag.plans.learning.locations import train_country_model
from placetag.plans.maintenance.cache import LocationCache
from placetag.plans.maintenance.upsert import CurrentMessages
from placetag.plans.study import Study
from tests import small_gazetteer
from tests.helpers import collect_row_counts


@pytest.fixture
def run(spark, tmp_path, awkward_tables):
    """Return a CLI runner that expands ``@`` to a temporary directory and ``%`` to the tables directory."""
    small_gazetteer.write_files(tmp_path / "raw")
    for folder in ("lists", "in"):
        (tmp_path / folder).mkdir()
    (tmp_path / "lists/study.txt").write_text("India\nUnited States\n")
    (tmp_path / "in/msgs_2022_01.csv").write_text(
        'message_id,user_location\n1,"Texas , USA"\n2,Bombay\n3,India\n3,India\n'
    )
    return lambda command: main(
        [
            arg.replace("@", f"{tmp_path}/").replace("%", f"{awkward_tables}/")
            for arg in command.split()
        ]
    )


def read_first_column(folder):
    return sorted(
        line.split(",")[0]
        for part in Path(folder).glob("part-*")
        for line in part.read_text().splitlines()
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert f"placetag {name}" in capsys.readouterr().out


def test_preparation_and_tagging_commands(spark, run, tmp_path):
    run("filter @lists/study.txt @raw @filtered")
    run("normalize @filtered @prepared")
    run("tag @in @plain @prepared")
    run("tag @in @corrected @prepared --keep-commas")
    run("tag-spans @in @spans @filtered")
    run("tag-all-lists @in @scopes @raw @lists")
    assert [
        read_first_column(tmp_path / name) for name in ("plain", "corrected", "spans")
    ] == [[*"33"], [*"133"], [*"1233"]]
    assert collect_row_counts(
        spark.read.parquet(f"{tmp_path}/scopes").select("scope")
    ) == {("list_study",): 2, ("world",): 2}


def test_backfill_dedupe_and_export_commands(spark, run, tmp_path, capsys):
    run("prepare @lists/study.txt @raw @prepared --exact")
    run("audit-files @in")
    run("scan @in @scanned --multiline")
    run("backfill @in @tagged @prepared 2022_01 2022_02 --months-per-commit 2")
    run("dedupe @tagged")
    run("export @tagged @export 2022_01 2022_02")
    run("publish-countries @tagged @lists/study.txt @countries")
    assert spark.read.parquet(f"{tmp_path}/countries/table_country=India").count() == 1
    assert "outcome='no_input'" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/scanned").count() == 4
    assert (
        len((tmp_path / "export/mapped_msgs_2022_01.csv").read_text().splitlines()) == 1
    )


SIX_COLUMNS = [
    "message_id",
    "user_id",
    "created_at",
    "message",
    "lang",
    "user_location",
]
TWELVE_COLUMNS = [column.split()[0] for column in MESSAGES_SCHEMA.split(", ")]


@pytest.mark.parametrize(
    "switch, method",
    [("--coordinates-only", "coordinates"), ("--profile-only", "profile")],
)
def test_flag_restricts_tagging_to_one_method(spark, run, tmp_path, switch, method):
    run(f"tag-coordinates %messages.parquet @out @raw %city_register.parquet {switch}")
    assert set(
        collect_row_counts(spark.read.parquet(f"{tmp_path}/out").select("method"))
    ) == {(method,)}


def test_incremental_jobs_on_built_dictionaries(spark, run, tmp_path, awkward_tables):
    Study(spark, awkward_tables).messages.write.parquet(f"{tmp_path}/arrivals")
    run("build-dictionaries %city_register.parquet @built")
    run("upsert %messages.parquet @current @built")
    run("refresh-cache %messages.parquet @cache @built")
    run("stream tag @arrivals @streamed @progress @built")
    streamed_df = spark.read.parquet(f"{tmp_path}/streamed")
    cached_df = (
        LocationCache(spark, f"{tmp_path}/cache").read().where("place IS NOT NULL")
    )
    assert streamed_df.count() == cached_df.groupBy().sum("row_count").first()[0]
    assert (
        0
        < CurrentMessages(spark, f"{tmp_path}/current").read().count()
        < streamed_df.count()
    )


def test_query_and_predict_commands(spark, run, tmp_path, awkward_tables):
    study = Study(spark, awkward_tables)
    train_country_model(
        study.table("location_labels"), study.messages, f"{tmp_path}/model"
    )
    run("predict country @model %messages.parquet @guesses")
    run("query resolve_delimited % --output-folder @explained")
    assert (
        spark.read.parquet(f"{tmp_path}/explained").count()
        == spark.read.parquet(f"{tmp_path}/guesses").count() + 1
    )
