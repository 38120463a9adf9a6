"""Tests for stored tables and their maintenance jobs."""

import random

import pytest
from pyspark.sql.functions import col

from placetag import DelimitedResolver
from placetag.plans.maintenance.cache import LocationCache
from placetag.plans.maintenance.dedupe import run_dedupe_job
from placetag.plans.maintenance.retag import run_retag_job
from placetag.plans.study import Study
from placetag.sources.storage import Storage
from placetag.sources.stored_tables import KeyedTable, MonthlyTable
from tests.helpers import collect_row_counts, stopped_at

POSTS_SCHEMA = "message_id bigint, period string, user_location string"


@pytest.fixture(scope="module")
def study(spark, awkward_tables):
    return Study(spark, awkward_tables)


def test_keyed_table_preserves_upserts_across_compaction(spark, frame, tmp_path):
    rng, expected = random.Random(1), {}
    for step, batch_size in enumerate([20_000, 5, 5, 5, 0, 5, 5]):
        updates = dict.fromkeys(
            rng.sample(range(max(batch_size, 10)), batch_size),
            step if step % 3 else None,
        )
        KeyedTable(spark, str(tmp_path), ["key"], max_layers=3).upsert(
            frame(updates.items(), "key int, value int")
        )
        expected |= updates
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert collect_row_counts(table.read()) == dict.fromkeys(expected.items(), 1)
    layers = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert len(layers) <= 3 and any(layer.startswith("v1-") for layer in layers)
    assert {path.rpartition("/")[2] for path in table.unused_folders()} == {
        path.name for path in tmp_path.glob("v*")
    } - layers


def test_concurrent_writer_is_rejected(spark, frame, tmp_path):
    first_writer = MonthlyTable(spark, str(tmp_path))
    second_writer = MonthlyTable(spark, str(tmp_path))
    first_writer.replace(frame([(1, "2022_01", "a")], POSTS_SCHEMA))
    with pytest.raises(RuntimeError, match="Another writer"):
        second_writer.replace(frame([(2, "2022_01", "b")], POSTS_SCHEMA))


def test_cache_resolves_only_uncached_locations(
    spark, frame, delimited, tmp_path, monkeypatch
):
    requested_locations = []
    attach_place = delimited.attach_place

    def spy_attach_place(df, into):
        requested_locations.extend(row.user_location for row in df.collect())
        return attach_place(df, into)

    monkeypatch.setattr(delimited, "attach_place", spy_attach_place)
    locations = [
        ("2022_01", "India"),
        ("2022_01", "the moon"),
        ("2022_02", "India"),
        ("2022_02", "the moon"),
        ("2022_02", "Ohio"),
    ]
    LocationCache(spark, str(tmp_path)).refresh(
        frame(locations, "period string, user_location string"), delimited
    )
    assert sorted(requested_locations) == ["India", "Ohio", "the moon"]


def test_cache_refresh_applies_gazetteer_changes(
    spark, frame, gazetteer, delimited, tmp_path
):
    messages_df = frame(
        [("2022_01", name) for name in ("India", "Ohio", "Tejas")],
        "period string, user_location string",
    )
    LocationCache(spark, str(tmp_path)).refresh(messages_df, delimited)
    cache = LocationCache(spark, str(tmp_path))
    cache.refresh(messages_df, DelimitedResolver(gazetteer.replace("ohio", "tejas")))
    assert collect_row_counts(
        cache.read().select("user_location", "place", "row_count")
    ) == {
        ("India", ",,,India", 1): 1,
        ("Ohio", None, 1): 1,
        ("Tejas", ",,Ohio,United States", 1): 1,
    }


def test_interrupted_deduplication_loses_no_partitions(spark, frame, tmp_path):
    posts_df = frame(
        [(1, "2022_01", None)] * 3 + [(1, "2022_01", "")] + [(2, "2022_02", "x")] * 2,
        POSTS_SCHEMA,
    )
    MonthlyTable(spark, str(tmp_path)).replace(posts_df)
    with stopped_at(Storage, "write_text"):
        run_dedupe_job(MonthlyTable(spark, str(tmp_path)))
    assert collect_row_counts(
        MonthlyTable(spark, str(tmp_path)).read()
    ) == collect_row_counts(posts_df)

    run_dedupe_job(MonthlyTable(spark, str(tmp_path)), ["2022_01"])
    assert collect_row_counts(MonthlyTable(spark, str(tmp_path)).read()) == {
        (1, "2022_01", None): 1,
        (1, "2022_01", ""): 1,
        (2, "2022_02", "x"): 2,
    }


def test_deduplication_preserves_quarantined_rows(spark, frame, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    posts_df = frame(
        [(1, "2022_01", "x"), (1, "2022_01", "x"), (2, "2022_01", None)], POSTS_SCHEMA
    )
    table.replace(posts_df, quarantine=col("user_location").isNull())
    run_dedupe_job(table)
    assert collect_row_counts(table.read()) == {(1, "2022_01", "x"): 1}
    assert collect_row_counts(table.read_quarantine()) == {(2, "2022_01", None): 1}


def test_large_partitions_are_deduplicated_and_committed_separately(
    spark, frame, tmp_path
):
    table = MonthlyTable(spark, str(tmp_path))
    table.replace(
        frame([(1, "2022_01", None)] * 3 + [(2, "2022_02", "x")] * 2, POSTS_SCHEMA)
    )
    assert collect_row_counts(run_dedupe_job(table, group_bytes=1)) == {
        (1, "2022_01", None, 3): 1,
        (2, "2022_02", "x", 2): 1,
    }
    assert table.version == 3


def test_retagging_matches_full_run_and_skips_unaffected_partitions(
    spark, frame, gazetteer, tmp_path
):
    posts_df = frame(
        [
            (1, "2022_01", "India"),
            (2, "2022_02", "Ohio"),
            (3, "2022_03", "Texas"),
            (4, "2022_03", "India"),
        ],
        POSTS_SCHEMA,
    )
    old_resolver, new_resolver = (
        DelimitedResolver(gazetteer.where(col("name") != excluded))
        for excluded in ("texas", "ohio")
    )
    table = MonthlyTable(spark, str(tmp_path))
    table.replace(old_resolver.tag(posts_df))
    unaffected_files = table.read(["2022_01"]).inputFiles()

    changes_df = run_retag_job(table, posts_df, old_resolver, new_resolver)
    assert dict(changes_df.select("message_id", "effect").collect()) == {
        2: "lost",
        3: "gained",
    }
    assert collect_row_counts(table.read()) == collect_row_counts(
        new_resolver.tag(posts_df)
    )
    assert (table.periods, table.read(["2022_01"]).inputFiles()) == (
        ["2022_01", "2022_03"],
        unaffected_files,
    )
