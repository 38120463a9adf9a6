"""Schema of the documents table, plus conventions and helpers shared by all corpus operators.

Null text is treated as empty. A word is a run of characters other than ASCII whitespace, matching ``bytes.split``.
``doc_id`` is an integer that may be null or duplicated, so results are joined back to their rows on `document_key`.
Operators read only the columns they name, and a column added by an operator replaces any input column of the same
name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint_to_parquet, get_shuffle_parallelism
from placetag.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

_REPEATS_PER_TASK = 1024


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(folder, "documents"))


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element in any lambda inside ``func``."""
    return transform(array(value), lambda bound: func(bound))[0]


def document_key(*columns: str) -> Column:
    """Build a composite row key from the id, a text hash and the given columns. Keys sort by id, nulls first."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
        *columns,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that neither equals nor is a suffix of any column name in ``df``."""
    while any(column.lower().endswith(name) for column in df.columns):
        name += "_"
    return name


def attach(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a wide ``df`` to a narrow ``lookup_df`` whose first column holds distinct values of the join ``key``.

    ``df`` is shuffled only if the measured size of ``lookup_df`` is too large to broadcast.
    """
    key_col = unique_column_name(df, "fact_key")
    value_cols = lookup_df.columns[1:]
    return (
        LookupTable.of(lookup_df.toDF(key_col, *value_cols), key_col)
        .join(df.withColumn(key_col, key).drop(*value_cols), how)
        .drop(key_col)
    )


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Keep one arbitrary row for each value of ``key``."""
    key_col = unique_column_name(df, "row_key")
    return df.withColumn(key_col, key).dropDuplicates([key_col]).drop(key_col)


def apply_dedup_decisions(
    df: DataFrame, key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Deduplicate ``df`` using ``decisions_df``, which holds the ``key`` and a keep flag for each row with a duplicate.

    Rows without a decision are retained. Rows flagged as kept are reduced to one per key.
    """
    counts_df = checkpoint_to_parquet(
        decisions_df.toDF("key", "kept").groupBy("key", "kept").count()
    )
    unique_df = attach(
        df, key, counts_df.where("NOT kept OR count > 1").select("key"), "anti"
    )
    duplicates_df = attach(
        df, key, counts_df.where("kept AND count > 1").select("key"), "semi"
    )
    return unique_df.union(deduplicate_by_key(duplicates_df, key))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, replacing that column with a zero-based copy index.

    Counts must be positive. The copies of a row with a large count are generated across multiple tasks.
    """
    block_col = unique_column_name(df, "block")
    last_index = col(count_col) - 1
    blocks_df = df.withColumn(
        block_col, explode(sequence(lit(0), last_index, lit(_REPEATS_PER_TASK)))
    )
    copy_indices = sequence(
        block_col, least(col(block_col) + _REPEATS_PER_TASK - 1, last_index)
    )
    repartitioned_df = blocks_df.repartition(
        get_shuffle_parallelism(df.sparkSession), "doc_id", block_col
    )
    return repartitioned_df.withColumn(count_col, explode(copy_indices)).drop(block_col)


def number_duplicate_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Add a deterministic zero-based index within each group of identical rows."""
    return repeat_rows(
        df.groupBy(*df.columns).agg(count("*").alias(output_col)), output_col
    )
