"""Keyword and word frequency analysis by state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, explode, expr

from placetag.functions.text import lowercase_words, contains_any_word
from placetag.model import STATE_COLUMNS
from placetag.operators.lookup import LookupTable
from placetag.plans.analysis.users import infer_home_places
from placetag.plans.study import Study
from placetag.session import checkpoint_to_parquet

# Keywords that identify messages about the study's topic.
KEYWORDS = ("vaccine", "vaccines", "booster", "dose")

_HAS_STATE = "user_country <> '' AND user_admin1 <> ''"


def compute_keyword_share(tagged: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Compute the share of messages per month and state that contain a keyword (whole word, case-insensitive)."""
    grouped_by_message = tagged.where(_HAS_STATE).groupBy(
        "period", *STATE_COLUMNS, "message_id"
    )
    messages = grouped_by_message.agg(
        bool_or(contains_any_word("message", keywords)).alias("uses")
    )
    state_counts = messages.groupBy("period", *STATE_COLUMNS).agg(
        count("*").alias("message_count"), count_if("uses").alias("keyword_messages")
    )
    return state_counts.selectExpr("*", "keyword_messages / message_count AS share")


def keyword_share_by_state(
    spark: SparkSession, sf_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return the share of each state's monthly messages that are about the study's topic."""
    return compute_keyword_share(Study(spark, sf_dir).tagged, keywords)


def compute_word_frequencies(messages: DataFrame, home_places: DataFrame) -> DataFrame:
    """Compute each word's relative frequency per user, averaged over users with the same home state."""
    home_state_lookup = LookupTable.of(
        home_places.where(_HAS_STATE).select("user_id", *STATE_COLUMNS), "user_id"
    )
    distinct_messages = home_state_lookup.join(
        messages.select("user_id", "message_id", "message"), "semi"
    ).distinct()
    tokens = distinct_messages.select(
        "user_id", explode(lowercase_words("message")).alias("word")
    )
    word_counts = checkpoint_to_parquet(tokens.groupBy("user_id", "word").count())

    user_totals = word_counts.groupBy("user_id").agg(F.sum("count").alias("total"))
    user_lookup = LookupTable.of(
        home_state_lookup.join(user_totals, "inner", hot_keys=False), "user_id"
    )
    state_user_counts = LookupTable.of(
        user_lookup.table.groupBy(*STATE_COLUMNS).agg(count("*").alias("writers")),
        *STATE_COLUMNS,
    )
    frequency_sums = (
        user_lookup.join(word_counts, "inner")
        .groupBy(*STATE_COLUMNS, "word")
        .agg(count("*").alias("user_count"), expr("sum(count / total) AS frequency"))
    )
    return state_user_counts.join(frequency_sums, "inner").selectExpr(
        *STATE_COLUMNS, "word", "user_count", "frequency / writers AS mean_frequency"
    )


def state_word_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return word frequencies per state, weighting users equally regardless of message volume."""
    study = Study(spark, sf_dir)
    return compute_word_frequencies(study.messages, infer_home_places(study.tagged))
