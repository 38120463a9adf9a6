"""Message and user counts by place."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from placetag.functions.places import comma_suffixes
from placetag.model import LEVELS, PLACE, PLACE_FIELDS, STATE_COLUMNS
from placetag.operators.ranking import top_per_group
from placetag.operators.resolver import split_place
from placetag.plans.analysis.users import infer_home_places
from placetag.plans.study import STUDY_DAYS, Study
from placetag.session import new_work_folder
from placetag.sources.stored_tables import MonthlyTable

_COARSE_TO_FINE = PLACE_FIELDS[::-1]

# A HyperLogLog (HLL) sketch of 2**15 registers takes about 16 KB and has a standard error of 0.6 percent.
SKETCH_PRECISION = 15


def roll_up_by_place(tagged: DataFrame) -> DataFrame:
    """Count rows, distinct messages and distinct users per country, state, district and city, with a grand total.

    A plain rollup would shuffle every message ID once per depth. Instead, each ID's places are sorted, and
    the ID is counted only from the depth at which a place differs from the previous one. These counts are
    additive, so the rollup runs over a pre-aggregated table the size of the gazetteer.
    """
    ids = tagged.selectExpr(
        PLACE, "stack(2, true, message_id, false, user_id) AS (is_message, id)"
    ).dropna()
    id_places = (
        split_place(ids.groupBy("is_message", "id", PLACE).count())
        .fillna("", list(PLACE_FIELDS))
        .drop(PLACE)
    )

    id_window = Window.partitionBy("is_message", "id").orderBy(*_COARSE_TO_FINE)
    first_new_depth = when(row_number().over(id_window) == 1, 0)
    for depth, level in enumerate(_COARSE_TO_FINE, start=1):
        first_new_depth = first_new_depth.when(
            col(level) != lag(level).over(id_window), depth
        )
    place_counts = (
        id_places.withColumn("new_from", first_new_depth)
        .groupBy(*_COARSE_TO_FINE, "is_message", "new_from")
        .agg(count("*").alias("ids"), F.sum("count").alias("rows"))
    )

    counts_by_depth = place_counts.withColumn(
        "depth", explode(sequence(lit(0), lit(len(_COARSE_TO_FINE))))
    )
    level_cols = [
        when(col("depth") > index, col(level)).alias(level)
        for index, level in enumerate(_COARSE_TO_FINE)
    ]
    return counts_by_depth.groupBy("depth", *level_cols).agg(
        expr("sum(if(is_message, rows, 0)) AS row_count"),
        expr("sum(if(is_message AND new_from <= depth, ids, 0)) AS message_count"),
        expr("sum(if(NOT is_message AND new_from <= depth, ids, 0)) AS user_count"),
    )


def place_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tagged messages and users by city, district, state and country, with subtotals."""
    return roll_up_by_place(Study(spark, sf_dir).tagged)


def compute_daily_volume(
    tagged: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count messages and users per country and day in an inclusive range, with a 7-day moving average of messages."""
    with_date = tagged.withColumn("created_day", col("created_at").cast("date"))
    daily_counts = (
        with_date.where(
            (col("user_country") != "")
            & col("created_day").between(start_date, end_date)
        )
        .groupBy("user_country", "created_day")
        .agg(
            expr(
                "struct(count(DISTINCT message_id) AS messages, count(DISTINCT user_id) AS users) AS counts"
            )
        )
    )
    series = daily_counts.groupBy("user_country").agg(
        expr("map_from_entries(collect_list((created_day, counts))) AS series")
    )
    gap_filled = series.withColumn(
        "created_day", explode(sequence(lit(start_date), lit(end_date)))
    ).selectExpr(
        "user_country",
        "created_day",
        "coalesce(series[created_day].messages, 0) AS message_count",
        "coalesce(series[created_day].users, 0) AS user_count",
    )
    rolling_window = (
        Window.partitionBy("user_country").orderBy("created_day").rowsBetween(-6, 0)
    )
    return gap_filled.withColumn("mean_7d", avg("message_count").over(rolling_window))


def daily_country_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country's daily message volume over the study period, filling missing days with zeros."""
    return compute_daily_volume(Study(spark, sf_dir).tagged, *STUDY_DAYS)


def top_cities(spark: SparkSession, sf_dir: str, per_country: int = 10) -> DataFrame:
    """Return each country's top cities by user count. Cities that share a name are counted separately."""
    count_exprs = [
        count_distinct("user_id").alias("user_count"),
        count_distinct("message_id").alias("message_count"),
    ]
    place_counts = (
        Study(spark, sf_dir)
        .tagged.where(~col(PLACE).startswith(","))
        .groupBy(PLACE)
        .agg(*count_exprs)
    )
    cities = (
        split_place(place_counts)
        .where("user_country <> ''")
        .withColumnRenamed(PLACE, "place")
    )
    top = top_per_group(
        cities,
        ["user_country"],
        [desc("user_count"), desc("message_count"), "place"],
        per_country,
    )
    return top.select(
        "user_country", "rank_no", "place", "user_city", "user_count", "message_count"
    )


def users_per_capita(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's resident users per 100,000 inhabitants of its cities in the register."""
    study = Study(spark, sf_dir)
    city_populations = (
        study.table("city_register")
        .where("admin1 <> ''")
        .groupBy(*LEVELS)
        .agg(F.max("population").alias("size"))
    )
    state_populations = city_populations.groupBy("country", "admin1").agg(
        zeroifnull(F.sum("size")).alias("population")
    )

    home_counts = infer_home_places(study.tagged).groupBy("home_place").count()
    place_suffixes = home_counts.select(
        explode(comma_suffixes("home_place")).alias("ending"), "count"
    )
    user_counts = place_suffixes.groupBy("ending").agg(
        F.sum("count").alias("user_count")
    )
    state_stats = (
        state_populations.join(
            user_counts, expr("ending = admin1 || ',' || country"), "left"
        )
        .drop("ending")
        .fillna(0)
    )
    return state_stats.withColumn(
        "users_per_100k",
        expr("if(population > 0, 100000 * user_count / population, NULL)"),
    )


def store_user_sketches(tagged: DataFrame, table: MonthlyTable) -> None:
    """Write an HLL sketch of user IDs per state and month, overwriting only the months present in ``tagged``."""
    grouped = (
        tagged.where("user_id IS NOT NULL")
        .fillna("", list(STATE_COLUMNS))
        .groupBy(*STATE_COLUMNS, "period")
    )
    table.replace(
        grouped.agg(
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users")
        ).repartition("period")
    )


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per state for each month and for ``all`` months combined, using only the sketches."""
    period_sketches = sketches.withColumn(
        "period", explode(array("period", lit("all")))
    )
    estimate = hll_sketch_estimate(hll_union_agg("users"))
    return period_sketches.groupBy(*STATE_COLUMNS, "period").agg(
        estimate.alias("user_estimate")
    )


def approx_users_per_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users per state and month from stored HLL sketches that can be merged across months."""
    table = MonthlyTable(spark, new_work_folder(spark, "user-sketches"))
    store_user_sketches(Study(spark, sf_dir).tagged, table)
    return estimate_users(table.read())
