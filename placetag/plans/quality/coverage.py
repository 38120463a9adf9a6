"""Coverage metrics: the share of messages that resolve to a place."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, try_divide, when, zeroifnull

from placetag.functions.places import place_field
from placetag.functions.text import is_non_empty
from placetag.model import LOCATION
from placetag.operators.delimited import tag_in_every_scope
from placetag.operators.resolver import count_locations
from placetag.plans.study import Study
from placetag.plans.tagging.variants import LIST_SCOPE_PREFIX, build_scoped_dictionaries
from placetag.session import checkpoint, checkpoint_and_measure


def coverage_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly counts of the messages resolved by each resolver and of those resolved to city level."""
    study = Study(spark, sf_dir)
    location_counts = checkpoint(study.messages.groupBy("period", LOCATION).count())
    resolved = study.delimited.attach_place(
        study.spans.attach_place(location_counts, "by_spans"), "by_commas"
    )
    has_delimited_place = col("by_commas").isNotNull()
    has_span_place = col("by_spans").isNotNull()
    count_conditions = {
        "row_count": lit(True),
        "located_rows": is_non_empty(LOCATION),
        "delimited_rows": has_delimited_place,
        "span_rows": has_span_place,
        "either_rows": has_delimited_place | has_span_place,
        "city_rows": is_non_empty(place_field("by_commas", "user_city")),
    }
    monthly_counts = resolved.groupBy("period").agg(
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    return monthly_counts.selectExpr(
        "*",
        "delimited_rows / row_count AS delimited_share",
        "span_rows / row_count AS span_share",
    )


def estimate_coverage(
    messages: DataFrame,
    gazetteer: DataFrame,
    country_lists: DataFrame,
    margin: float = 0.02,
    alpha: float = 1e-9,
) -> DataFrame:
    """Estimate the share of messages that each country list would tag, using a uniform random sample.

    The sample size comes from Hoeffding's inequality: regardless of table size, the probability that an
    estimate is off by more than ``margin`` is at most about ``alpha``.
    """
    row_count = messages.count()
    fraction = min(math.log(2 / alpha) / (2 * margin**2) / max(row_count, 1), 1.0)
    sampled_locations, metrics = checkpoint_and_measure(
        count_locations(messages.select(LOCATION).sample(fraction=fraction, seed=0)),
        rows=F.sum("row_count"),
    )
    tagged = tag_in_every_scope(
        sampled_locations,
        build_scoped_dictionaries(gazetteer, country_lists, world=False),
    )
    scopes = country_lists.select(
        "list_name", concat(lit(LIST_SCOPE_PREFIX), "list_name").alias("scope")
    ).distinct()
    sampled_rows = lit(metrics["rows"] or 0).cast("long")
    return scopes.join(
        tagged.groupBy("scope").agg(F.sum("row_count").alias("hits")), "scope", "left"
    ).select(
        "list_name",
        lit(row_count).cast("long").alias("row_count"),
        sampled_rows.alias("sampled_rows"),
        try_divide(zeroifnull("hits"), sampled_rows).alias("share_estimate"),
    )


def estimate_list_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each country list's coverage to within two percentage points, as a check before a long backfill."""
    study = Study(spark, sf_dir)
    return estimate_coverage(
        study.messages, study.gazetteer, study.table("country_lists")
    )
