"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
Chunks are hash-partitioned into shards rather than grouped by source or cluster, so a hot key cannot skew a task.
Each shard is packed in descending order of conflict-weighted size. Open bins are sorted by remaining capacity and
track their sources and duplicate clusters as bitmasks. Each chunk goes to the first bin that has enough capacity and
no conflict, which is the tightest valid fit.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Collection, Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from placetag.llm.documents import (
    SPACE,
    WORD,
    document_key,
    number_duplicate_rows,
    read_documents,
    text_or_empty,
    word_count,
)
from placetag.llm.simhash import find_near_duplicate_groups
from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint_to_parquet, store_and_measure

# A chunk with a conflict in every bin is ranked as if it were longer by this fraction of the bin capacity.
_CONFLICT_WEIGHT = 0.25


@dataclass(frozen=True)
class PackingConstraints:
    """Constraints on the contents of a bin. A bin never holds two chunks from the same duplicate cluster.

    With ``distinct_sources``, a bin also holds at most one chunk per source. This mixes sources within each sequence
    but needs as many bins as the largest source has chunks. Sources paired in ``rival_sources`` never share a bin.
    A task packs about ``shard_size`` chunks at a time.
    """

    capacity: int = 1024
    distinct_sources: bool = True
    rival_sources: Collection[tuple[str, str]] = ()
    shard_size: int = 2048

    def __post_init__(self):
        if self.capacity < 1 or self.shard_size < 1:
            raise ValueError("capacity and shard_size must be positive")


class _Bin(NamedTuple):
    room: int
    number: int
    sources: int = 0
    clusters: int = 0


def _assign_bitmasks(values: Sequence[Hashable]) -> dict[Hashable, int]:
    """Map each distinct value to a unique single-bit mask, and null to zero."""
    return {value: 1 << index for index, value in enumerate(dict.fromkeys(values))} | {
        None: 0
    }


def order_by_weighted_size(
    lengths: Sequence[int],
    sources: Sequence[str | None],
    clusters: Sequence[Hashable],
    constraints: PackingConstraints,
) -> list[int]:
    """Return chunk indices in descending order of length plus a conflict weight (Muritiba et al., 2010).

    Sorted by length alone, the short chunks of a hot source would come last and each need a separate bin.
    """
    source_counts = Counter(sources if constraints.distinct_sources else ())
    cluster_counts = Counter(clusters)
    del source_counts[None], cluster_counts[None]
    weight_per_conflict = _CONFLICT_WEIGHT * constraints.capacity**2 / sum(lengths)
    conflicts = (
        max(source_counts[source], cluster_counts[cluster])
        for source, cluster in zip(sources, clusters)
    )
    weighted_sizes = [
        length + weight_per_conflict * count
        for length, count in zip(lengths, conflicts)
    ]
    return sorted(range(len(lengths)), key=weighted_sizes.__getitem__, reverse=True)


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence[str | None],
    clusters: Sequence[Hashable],
    constraints: PackingConstraints,
) -> list[tuple[int, int]]:
    """Pack chunks in the given order and return each one's bin number and offset. Ties go to the oldest bin."""
    source_bits = _assign_bitmasks(sources)
    cluster_bits = _assign_bitmasks(clusters)
    conflict_masks = {
        source: bit if constraints.distinct_sources else 0
        for source, bit in source_bits.items()
    }
    for source_a, source_b in constraints.rival_sources:
        if source_a in conflict_masks and source_b in conflict_masks:
            conflict_masks[source_a] |= source_bits[source_b]
            conflict_masks[source_b] |= source_bits[source_a]

    open_bins: list[_Bin] = []
    placements, n_bins = [], 0
    for length, source, cluster in zip(lengths, sources, clusters):
        source_conflicts = conflict_masks[source]
        cluster_conflicts = cluster_bits[cluster]
        for index in range(bisect_left(open_bins, (length,)), len(open_bins)):
            if not (
                open_bins[index].sources & source_conflicts
                or open_bins[index].clusters & cluster_conflicts
            ):
                free_capacity, bin_no, bin_sources, bin_clusters = open_bins.pop(index)
                break
        else:
            free_capacity, bin_no, bin_sources, bin_clusters = _Bin(
                constraints.capacity, n_bins
            )
            n_bins += 1
        placements.append((bin_no, constraints.capacity - free_capacity))
        if free_capacity > length:
            updated_masks = (
                bin_sources | source_bits[source],
                bin_clusters | cluster_bits[cluster],
            )
            insort(open_bins, _Bin(free_capacity - length, bin_no, *updated_masks))
    return placements


def assign_bins(
    documents: DataFrame,
    constraints: PackingConstraints = PackingConstraints(),
    size: Column | None = None,
    cluster: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per chunk: ``doc_id, copy_no, source, cluster, start, length``, ``bin_id`` and ``bin_offset``.

    ``size`` defaults to the word count; pass a column of token counts to pack by tokens. ``cluster`` identifies the
    row's duplicate cluster and defaults to a hash of the text. ``start`` is the chunk's offset in its document. A null
    source or cluster never conflicts. A row with zero or null size yields one zero-length chunk with no bin.
    Duplicate rows are numbered by ``copy_no`` and all packed. The result does not depend on row order or partitioning.
    Columns in ``carry`` are part of the row key and are passed through to the output. Other columns are ignored, and
    empty input returns no rows.
    """
    items = documents.select(
        "doc_id",
        "source",
        *carry,
        (xxhash64(text_or_empty()) if cluster is None else cluster).alias("cluster"),
        greatest(word_count(text_or_empty()) if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
    )
    starts = sequence(
        lit(0), greatest(col("size") - 1, lit(0)), lit(constraints.capacity)
    )
    exploded = number_duplicate_rows(items, "copy_no").withColumn(
        "start", explode(starts)
    )
    key_cols = ["doc_id", "copy_no", "source", "cluster", *carry, "start"]
    length = least(col("size") - col("start"), lit(constraints.capacity)).alias(
        "length"
    )
    chunks, metrics = store_and_measure(
        exploded.select(*key_cols, length), pieces=F.count("*")
    )

    def get_packing_inputs(shard: pa.Table) -> list[list]:
        return [shard[name].to_pylist() for name in ("length", "source", "cluster")]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in key_cols])
        shard = shard.take(
            order_by_weighted_size(*get_packing_inputs(shard), constraints)
        )
        bins, offsets = zip(*pack_best_fit(*get_packing_inputs(shard), constraints))
        return shard.append_column("bin_no", pa.array(bins)).append_column(
            "bin_offset", pa.array(offsets)
        )

    n_shards = metrics["pieces"] // constraints.shard_size + 1
    sharded = chunks.where("length > 0").withColumn(
        "shard", pmod(xxhash64(*key_cols), n_shards)
    )
    schema = sharded.schema.toNullable().add("bin_no", "long").add("bin_offset", "long")
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    assignments = packed.select(
        *chunks.columns,
        (col("bin_no") * n_shards + col("shard")).alias("bin_id"),
        "bin_offset",
    )
    return assignments.unionByName(chunks.where("length = 0"), allowMissingColumns=True)


def build_packed_sequences(
    documents: DataFrame,
    constraints: PackingConstraints = PackingConstraints(),
    cluster: Column | None = None,
) -> DataFrame:
    """Run `assign_bins` by word count and collect the text of each bin.

    Returns ``bin_id, n_words`` and an ordered ``pieces`` array of ``bin_offset, doc_id, start, text``. Each chunk
    spans its first word to its last, with internal whitespace preserved. Rows with no words are omitted.
    """
    text_hash = xxhash64(text_or_empty())
    keyed = documents.withColumns(
        {"text_hash": text_hash, "cluster": text_hash if cluster is None else cluster}
    )
    chunks = checkpoint_to_parquet(
        assign_bins(keyed, constraints, cluster=col("cluster"), carry=["text_hash"])
    )

    # The possessive quantifier avoids a regex stack overflow at large capacities.
    chunk_texts = regexp_extract_all(
        "text", lit(f"{WORD}(?:{SPACE}{WORD}){{0,{constraints.capacity - 1}}}+"), 0
    )
    texts = keyed.select(
        "doc_id", "text_hash", posexplode(chunk_texts).alias("start", "text")
    ).distinct()
    texts = texts.withColumn("start", col("start").cast("long") * constraints.capacity)
    chunks_with_text = LookupTable.of(
        texts, "doc_id", "text_hash", "start", stored=True
    ).join(chunks, "inner")
    return chunks_with_text.groupBy("bin_id").agg(
        F.sum("length").alias("n_words"),
        sort_array(collect_list(struct("bin_offset", "doc_id", "start", "text"))).alias(
            "pieces"
        ),
    )


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 1,024-word sequences, each with at most one chunk per source and per cluster.

    Clusters come from `find_near_duplicate_groups` and are identified by the text hash of their canonical document.
    """
    documents = read_documents(spark, sf_dir)
    groups = find_near_duplicate_groups(documents).selectExpr(
        "document.text_hash", "keeper.text_hash AS keeper_hash"
    )
    near_duplicates = LookupTable.of(
        groups.where("text_hash <> keeper_hash").distinct(), "text_hash"
    )
    doc_sizes = documents.select(
        document_key("source").alias("document"),
        word_count(text_or_empty()).alias("n_words"),
    )
    clustered = near_duplicates.join(
        checkpoint_to_parquet(doc_sizes.select("document.*", "n_words"))
    )
    return assign_bins(
        clustered, size=col("n_words"), cluster=coalesce("keeper_hash", "text_hash")
    )
