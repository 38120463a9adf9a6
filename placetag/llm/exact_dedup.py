"""Exact deduplication using salted aggregation to handle skew, implemented with DataFrame functions only.

Texts are aggregated in three stages: within each task, then by digest and salt, then by digest. The full text is
part of the grouping key in all three, so a digest collision never causes different texts to be treated as equal.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lower,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    translate,
    when,
)

from placetag.llm.documents import apply_dedup_decisions, read_documents, text_or_empty
from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint_to_parquet, get_shuffle_parallelism


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII text uses the much faster ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    salts: int | None = None,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` for each row of ``documents``.

    Rows are duplicates if their texts match after ``normalize``; null and empty texts are equal. ``keep_id`` is the
    largest id in the group, with null ordered lowest. Identical rows all count toward ``group_size`` and get the same
    result, since ``kept`` is determined by the id. Other columns are ignored, and empty input produces no rows.

    Each group is spread over up to ``salts`` tasks, which defaults to the shuffle parallelism.
    """
    texts_df = documents.select("doc_id", normalize(text_or_empty()).alias("content"))
    texts_df = texts_df.withColumn("digest", digest(col("content")))

    # A text with a unique digest has no duplicates, so it does not need to be shuffled.
    digests_df = checkpoint_to_parquet(texts_df.drop("content"))
    counts_df = digests_df.groupBy("digest").count()
    duplicate_digests = LookupTable.of(
        counts_df.where("count > 1").select("digest"), "digest"
    )
    unique_df = duplicate_digests.join(digests_df, "anti", usage=counts_df).selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )

    # One salt per partition allows full map-side aggregation. Checkpointing keeps the salt from being recomputed.
    salt = spark_partition_id() % (
        salts or get_shuffle_parallelism(documents.sparkSession)
    )
    candidates_df = checkpoint_to_parquet(
        duplicate_digests.join(texts_df, "semi", usage=counts_df).withColumn(
            "salt", salt
        )
    )
    salted_keys = ["digest", "salt", "content"]
    partial_agg_df = candidates_df.groupBy(*salted_keys).agg(
        F.max("doc_id").alias("winner"), count("*").alias("copies")
    )
    window = Window.partitionBy("digest", "content")
    group_stats_df = partial_agg_df.select(
        *salted_keys,
        F.max("winner").over(window).alias("keep_id"),
        F.sum("copies").over(window).alias("group_size"),
    )
    grouped_df = candidates_df.join(group_stats_df.hint("merge"), salted_keys).select(
        *unique_df.columns
    )
    return unique_df.union(grouped_df).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame, normalize: Callable[[Column], Column] = lower_ascii
) -> DataFrame:
    """Keep only the row with the largest id in each `find_exact_duplicates` group, with all columns unchanged.

    If several duplicates share that id, an arbitrary one is kept.
    """
    duplicates_df = find_exact_duplicates(documents, normalize).where("group_size > 1")
    key = struct("doc_id", sha256(normalize(text_or_empty())).alias("digest"))
    return apply_dedup_decisions(
        documents, key, duplicates_df.select(struct("doc_id", "digest"), "kept")
    )


def find_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the largest id with the same text, ignoring ASCII case, and to that text's SHA-256."""
    return find_exact_duplicates(read_documents(spark, sf_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )
