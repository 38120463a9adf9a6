"""Test that lookup joins return the same rows under or over the broadcast budget and keep hot keys distributed."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from placetag.operators.lookup import LookupTable
from placetag.session import new_work_folder, get_shared_folder
from tests.helpers import get_physical_plan, collect_row_counts


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame in which a third of the join keys are 0 and a sixth are null."""
    return spark.range(12_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, if(id % 6 = 1, NULL, id % 5000 + 1)) AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(3000).selectExpr("id % 2500 AS key", "id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_over_broadcast_budget_matches_plain_join(
    skewed_rows, table, tiny_budget, how
):
    lookup = LookupTable.of(table, "key")
    joined_df = lookup.join(skewed_rows, how)
    assert not lookup.fits
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_rows.join(table, "key", how).select(*joined_df.columns)
    )


def test_hot_keys_stay_distributed_across_partitions(skewed_rows, table, tiny_budget):
    joined_df = LookupTable.of(table, "key").join(skewed_rows)
    partition_counts_df = joined_df.groupBy(spark_partition_id(), "key").agg(
        count_distinct("id").alias("rows")
    )
    assert partition_counts_df.agg(F.max("rows")).first()[0] == 12_000 / 3 / 8


def test_table_is_broadcast_only_within_budget(spark, table, tiny_budget):
    df = spark.range(5000).selectExpr("id AS key")
    assert "Broadcast" not in get_physical_plan(LookupTable.of(table, "key").join(df))
    assert "BroadcastHashJoin" in get_physical_plan(
        LookupTable.of(table.where("value < 5"), "key").join(df)
    )


def test_join_over_broadcast_budget_handles_empty_input(
    skewed_rows, table, tiny_budget
):
    assert LookupTable.of(table, "key").join(skewed_rows.where("id < 0")).count() == 0


def test_join_is_null_safe(frame):
    lookup = LookupTable.of(
        frame([(None, 1), ("", 2)], "key string, value int"),
        "key",
        total=F.sum("value"),
    )
    assert dict(
        lookup.join(frame([(None,), ("",), ("x",)], "key string")).collect()
    ) == {None: 1, "": 2, "x": None}
    assert (lookup.row_count, lookup.measures) == (2, {"total": 3})


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first_path = new_work_folder(spark, "test")
    second_path = new_work_folder(spark, "test")
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in first_path
