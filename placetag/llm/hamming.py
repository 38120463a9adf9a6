"""Find edges between 64-bit fingerprints within a small Hamming distance, using pigeonhole blocking.

Fingerprints are split into blocks. Two that differ in at most d bits agree on all but d blocks, so bucketing by every
combination of that many blocks puts them in a common bucket (Manku et al., "Detecting Near-Duplicates for Web
Crawling", 2007). Oversized buckets are not truncated: they are split again in the same way on their remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    getbit,
    lit,
    sequence,
)

from placetag.llm.batches import balanced_slices, lengths_to_offsets
from placetag.operators.lookup import LookupTable
from placetag.session import spread, checkpoint_to_parquet

BITS = 64

# Approximate number of bucket members compared per chunk.
_CHUNK_MEMBERS = 8192


def block_masks(n_blocks: int, max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of blocks that omits ``max_distance`` of them."""
    block_bits = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = map(sum, combinations(block_bits, n_blocks - max_distance))
    return np.array([*masks], np.uint64).view(np.int64).tolist()


def _refine_mask(mask: Column, max_distance: int) -> Column:
    """Split the mask's unset bits into d + 1 parts and return the mask extended by each part.

    Fingerprints within ``max_distance`` agree on at least one part.
    """
    n_parts = max_distance + 1
    unset_bits = F.filter(
        sequence(lit(0), lit(BITS - 1)), lambda bit: getbit(mask, bit) == 0
    )

    def extend_mask(part: int) -> Column:
        bits = F.filter(unset_bits, lambda _, index: index % n_parts == part)
        one = lit(1).cast("long")
        return aggregate(
            bits,
            mask,
            lambda acc, bit: acc.bitwiseOR(call_function("shiftleft", one, bit)),
        )

    return array(*map(extend_mask, range(n_parts)))


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check pairwise distances in each bucket and yield at most one edge per member, preserving connectivity."""
    for batch in batches:
        buckets = batch["members"]
        sizes = buckets.value_lengths().to_numpy()
        for chunk in balanced_slices(lengths_to_offsets(sizes), _CHUNK_MEMBERS):
            members = buckets[chunk].flatten().to_numpy()
            nodes, node_indices = np.unique(members, return_inverse=True)
            bucket_end = np.repeat(np.cumsum(sizes[chunk]), sizes[chunk])
            active, edges = np.arange(len(members)), []
            for offset in range(1, sizes[chunk].max()):
                active = active[active + offset < bucket_end[active]]
                distances = np.bitwise_count(
                    (members[active] ^ members[active + offset]).view(np.uint64)
                )
                matches = active[distances <= max_distance]
                edges.append(node_indices[[matches, matches + offset]])
            roots = nodes[_find_component_roots(len(nodes), *np.hstack(edges))]
            yield pa.record_batch({"node": nodes, "neighbour": roots}).filter(
                nodes != roots
            )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    key_blocks: int = 3,
    bucket_size: int = 512,
) -> DataFrame:
    """Return ``node, neighbour`` edges between distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within ``max_distance``.

    There are ``max_distance + key_blocks`` blocks. With both set to three, a fingerprint goes to 20 buckets with keys
    of about 32 bits, which scales to roughly ten billion fingerprints. Pairwise comparison is limited to buckets of at
    most ``bucket_size`` fingerprints. Neither ``key_blocks`` nor ``bucket_size`` affects the components.
    """
    if not (
        0 <= max_distance < max_distance + key_blocks <= BITS
        and bucket_size >= 2**max_distance
    ):
        raise ValueError(
            "The blocks must fit in 64 bits, and a bucket must hold 2 ** max_distance fingerprints"
        )
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in block_masks(max_distance + key_blocks, max_distance)
        )
    )
    pending = spread(fingerprints, "fingerprint").select(
        "fingerprint", explode(masks).alias("mask")
    )
    edges = []
    verify = partial(_verify_buckets, max_distance=max_distance)
    while True:
        keyed = pending.withColumn("key", expr("fingerprint & mask"))
        oversized = (
            keyed.groupBy("mask", "key").count().where(col("count") > bucket_size)
        )
        hot_keys = LookupTable.of(
            oversized.withColumn("finer", _refine_mask(col("mask"), max_distance)),
            "mask",
            "key",
        )
        buckets = (
            hot_keys.join(keyed, "anti")
            .groupBy("mask", "key")
            .agg(collect_list("fingerprint").alias("members"))
        )
        candidate_buckets = buckets.where("size(members) > 1").select("members")
        edges.append(candidate_buckets.mapInArrow(verify, "node long, neighbour long"))
        if not hot_keys.row_count:
            return reduce(DataFrame.union, edges)
        pending = checkpoint_to_parquet(
            hot_keys.join(keyed, "inner")
            .select("fingerprint", explode("finer").alias("mask"))
            .distinct()
        )
