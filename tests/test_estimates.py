"""Tests that approximate queries stay within their error bounds."""

import math
from collections import Counter

import pytest

from placetag.model import COUNTRY_LISTS_SCHEMA
from placetag.plans.analysis.places import estimate_users, store_user_sketches
from placetag.plans.curation.worklists import find_frequent_locations
from placetag.plans.quality.coverage import estimate_coverage, estimate_list_coverage
from placetag.sources.stored_tables import MonthlyTable
from tests.helpers import run_sql, spec_rows


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_separately_stored_monthly_sketches_can_be_merged(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    for period, first_user_id in [("2022_01", 0), ("2022_02", 200_000)]:
        users_df = spark.range(first_user_id, first_user_id + 400_000)
        store_user_sketches(
            users_df.selectExpr(
                "id AS user_id",
                "'c' AS user_country",
                "'s' AS user_admin1",
                f"'{period}' AS period",
            ),
            table,
        )
    estimates = dict(
        estimate_users(table.read()).select("period", "user_estimate").collect()
    )
    assert estimates == pytest.approx(
        {"2022_01": 400_000, "2022_02": 400_000, "all": 600_000}, rel=0.05
    )


def test_finds_frequent_locations_in_long_tailed_data(spark):
    repeated_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN '' WHEN id % 3000 = 2 THEN 'rare' END"
    messages_df = spark.range(300_000, numPartitions=8).selectExpr(
        f"coalesce({repeated_expr}, string(id)) AS user_location"
    )
    assert dict(find_frequent_locations(messages_df, 0.0015).collect()) == {
        "hot": 100_000,
        "": 1000,
    }


def test_coverage_estimate_uses_all_rows_of_small_table(spark, tables):
    tagged_counts = Counter(
        row["list_name"] for row in spec_rows(tables, "tag_all_lists")
    )
    _, list_totals = run_sql(
        tables,
        "SELECT DISTINCT list_name, (SELECT count(*) FROM messages) FROM country_lists",
    )
    assert sorted(
        map(tuple, estimate_list_coverage(spark, tables).collect())
    ) == sorted(
        (name, row_count, row_count, tagged_counts[name] / row_count)
        for name, row_count in list_totals
    )


def test_sampled_coverage_of_large_sorted_table_is_within_error_margin(
    spark, frame, gazetteer
):
    messages_df = spark.range(1_000_000).selectExpr(
        "if(id < 300000, 'India', if(id > 900000, 'Ohio', '')) AS user_location"
    )
    country_lists_df = frame(
        [("east", "India"), ("west", "United States")], COUNTRY_LISTS_SCHEMA
    )
    estimates = estimate_coverage(messages_df, gazetteer, country_lists_df).collect()
    assert {row.list_name: row.share_estimate for row in estimates} == pytest.approx(
        {"east": 0.3, "west": 0.1}, abs=0.02
    )
    assert all(
        row.row_count == 1_000_000 and row.sampled_rows < 30_000 for row in estimates
    )
