"""Tests for the landing, export and load jobs and the end-to-end runbook, including interruptions and reruns."""

import csv
import math
from dataclasses import replace

import pytest
from placetag.plans.runbook.countries import run_publish_job
from placetag.plans.study import Study
from placetag.sources.csv_files import append_csv
from tests.helpers import collect_row_counts

MONTHS = ["2020_12", "2021_01"]


@pytest.fixture(scope="module")
def study(spark, awkward_tables):
    return Study(spark, awkward_tables)


def test_country_tables_are_independently_readable_and_overwritten_on_rerun(
    spark, frame, tmp_path
):
    places = [",,,Korea, South", ",,D.C.,Oskel", ",,,Upper Oskel", ",,,A/B: 1"]
    tagged_df = frame([(place,) for place in places], "state_abbreviation string")

    def publish(*countries):
        return dict(
            run_publish_job(
                tagged_df, frame(zip(countries), "country string"), str(tmp_path)
            ).collect()
        )

    expected = dict(zip(places, ["Korea, South", "Oskel", None, "A/B: 1"]))
    assert publish(" South", "Korea, South", "Oskel", "Oskel", "", "A/B: 1") == expected
    assert collect_row_counts(
        spark.read.parquet(f"{tmp_path}/table_country=Oskel")
    ) == {(",,D.C.,Oskel",): 1}
    assert publish("Elsewhere") == dict.fromkeys(places)
    assert [path.name for path in tmp_path.glob("[!_]*")] == ["remainder"]
