"""Mix sources to target weights using balanced sampling.

All documents in a source have the same fractional expected copy count. The cube method rounds those counts up or
down at random while keeping the source's word and document totals at their expected values. Independent sampling
would miss a source's word target by about the square root of its size; here the error is a fraction of one document.

The flight phase runs on blocks within a source, so a large source is distributed across many tasks. The few documents
that each block leaves fractional are regrouped into fewer blocks, until a single block runs the landing phase.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from placetag.llm.cube import run_flight_phase, land, run_unbiased_landing_phase
from placetag.llm.documents import (
    attach,
    document_key,
    number_duplicate_rows,
    deduplicate_by_key,
    read_documents,
    repeat_rows,
    unique_column_name,
    text_or_empty,
    word_count,
)
from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint_to_parquet, store_and_measure

WEIGHT_CYCLE = (5, 2, 1)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_repeats`` copies per document.

    A task runs the flight phase on about ``block_size`` documents at a time. In each source, ``landing_size`` mostly
    large documents are rounded for the best balance rather than at random, which biases their inclusion probabilities.
    For samples used in estimation, ``unbiased`` preserves every probability but may miss a target by up to one document.
    """

    share: float = 1.5
    max_repeats: int = 2
    seed: int = 0
    block_size: int = 1024
    landing_size: int = 14
    unbiased: bool = False

    def __post_init__(self):
        if not 2 <= self.landing_size <= min(20, self.block_size // 2):
            raise ValueError(
                "landing_size must lie between 2 and 20, and be at most half of block_size"
            )


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sort_order = asc_nulls_last("source")
    partitioned = documents.select("source").distinct().repartitionByRange(sort_order)
    sources = checkpoint_to_parquet(
        partitioned.withColumn("part", spark_partition_id())
    )
    # This unpartitioned window only processes one row per partition of the sources.
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = (
        sources.groupBy("part")
        .count()
        .select("part", partition_offset.alias("earlier"))
    )
    rank = (
        col("earlier")
        + row_number().over(Window.partitionBy("part").orderBy(sort_order))
        - 1
    )
    weight = lit([float(weight) for weight in cycle])[(rank % len(cycle)).cast("int")]
    return sources.join(offsets, "part").select("source", weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add the ``target`` size to rows of ``source_size, weight``.

    The mix is allocated in proportion to weight. Each source is capped by ``max_repeats`` and the excess is
    redistributed until no source exceeds its cap. If every source is capped, the mix is smaller than requested.
    """
    limit = col("source_size") * config.max_repeats
    weight = col("weight")
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight > limit
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * size_per_weight, limit.cast("double"))
            )
        size_per_weight = (
            config.share * total_size - (capped_size or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped


def _round_copies(units: DataFrame, config: MixConfig) -> DataFrame:
    """Round the fractional ``copies`` of sampling units with ``source``, ``size``, a random ``draw`` and ``n_blocks``."""

    def round_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("draw")
        base_copies, probabilities = np.divmod(block["copies"].to_numpy(), 1)
        sizes = block["size"].to_numpy()
        n_blocks = block["n_blocks"][0].as_py()
        rng = np.random.default_rng([block["draw"][0].as_py() % 2**64, n_blocks])
        probabilities = run_flight_phase(probabilities, sizes, rng, config.landing_size)
        if n_blocks == 1:
            probabilities = (
                run_unbiased_landing_phase(probabilities, sizes, rng)
                if config.unbiased
                else land(probabilities, sizes)
            )
        return block.set_column(
            block.schema.get_field_index("copies"),
            "copies",
            pa.array(base_copies + probabilities),
        )

    is_fractional = col("copies") != floor("copies")
    rounded = []
    while True:
        blocks = units.withColumn("block", pmod("draw", "n_blocks"))
        sampled = blocks.groupBy("source", "block").applyInArrow(
            round_block, blocks.schema.toNullable()
        )
        units, metrics = store_and_measure(sampled, open=count_if(is_fractional))
        rounded.append(units.where(~is_fractional))
        if not metrics["open"]:
            return reduce(DataFrame.union, rounded).withColumn(
                "copies", col("copies").cast("long")
            )
        next_n_blocks = ceil(col("n_blocks") * config.landing_size / config.block_size)
        units = units.where(is_fractional).withColumn("n_blocks", next_n_blocks)


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id, text_hash, source``, ``size`` in words, ``source_size, target`` and ``copies`` for each row.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source. Sources with no positive
    weight or no words are not sampled. Null and empty texts have size zero. Duplicate rows are sampled individually.
    The result depends on the seed but not on row order or partitioning. Other columns are ignored, and empty input
    returns no rows.
    """
    doc_sizes = documents.select(
        document_key("source").alias("key"), word_count(text_or_empty()).alias("size")
    )
    doc_sizes = checkpoint_to_parquet(
        number_duplicate_rows(doc_sizes.select("key.*", "size"), "repeat_no")
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / config.block_size).alias("n_blocks"),
    )
    weighted = LookupTable.of(
        weights.groupBy("source").agg(F.max("weight").alias("weight")), "source"
    ).join(totals)
    sources = compute_source_targets(
        checkpoint_to_parquet(
            weighted.withColumn("weight", greatest("weight", lit(0.0)))
        ),
        config,
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    random_key = xxhash64(lit(config.seed), "text_hash", "repeat_no", "doc_id")
    units = (
        LookupTable.of(sources, "source")
        .join(doc_sizes)
        .withColumns({"copies": expected_copies, "draw": random_key})
    )
    plan = _round_copies(units, config)
    return plan.select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix by repeating each row, with all columns unchanged, as many times as `plan_mix` specifies."""
    copy_counts = plan_mix(documents, weights, config).groupBy(
        struct("doc_id", "text_hash", "source").alias("key")
    )
    copy_counts = checkpoint_to_parquet(
        copy_counts.agg(
            F.sum("copies").alias("copies"), count("*").alias("rows")
        ).where("copies > 0")
    )
    key = document_key("source")
    repeat_col = unique_column_name(documents, "times")
    base_rows = attach(
        documents,
        key,
        copy_counts.select("key", expr("copies DIV rows").alias(repeat_col)),
        "inner",
    )
    base_rows = base_rows.withColumn(
        repeat_col, explode(array_repeat(lit(0), col(repeat_col).cast("int")))
    )

    # Duplicate rows are indistinguishable, so one of them supplies the remainder when copies do not divide evenly.
    remainders = copy_counts.select(
        "key", expr("copies % rows").alias(repeat_col)
    ).where(col(repeat_col) > 0)
    remainder_rows = repeat_rows(
        deduplicate_by_key(attach(documents, key, remainders, "inner"), key), repeat_col
    )
    return base_rows.union(remainder_rows).drop(repeat_col)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    documents = read_documents(spark, sf_dir)
    return plan_mix(documents, assign_cyclic_weights(documents)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )
