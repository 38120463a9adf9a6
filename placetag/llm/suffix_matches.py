"""Extend suffixes with the same prefix (``head``) to exact byte-level matches of whole windows.

Two windows are equal if their suffixes share a long enough prefix and the preceding bytes also match. The suffixes
of each head are therefore fully sorted twice, reading forwards and backwards, and the longest common prefixes (LCP)
of adjacent entries in the two orders identify equal windows. No candidate pairs are generated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, substring

from placetag.llm.batches import balanced_slices, flatten_bytes, lengths_to_offsets
from placetag.llm.suffixes import select_sparse_suffixes
from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint_to_parquet

# Approximate number of suffix bytes a task sorts at a time.
_CHUNK_BYTES = 1 << 21

_RANGES_SCHEMA = "doc_id long, text_hash long, start int, end int"


def _compute_ranks_and_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort rank of each byte string and, in rank order, its LCP length with the previous string."""
    strings = np.ascontiguousarray(strings)
    order = np.argsort(strings.view(f"S{strings.shape[1]}")[:, 0])
    mismatches = strings[order[1:]] != strings[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1])
    return np.argsort(order), np.concatenate([[0], lcp])


def _unique_window_ranges(suffixes: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the ranges of windows that occur once in ``suffixes``, which must contain complete ``head`` groups."""
    data, offsets = flatten_bytes(suffixes["bytes"])
    lead, first, copies = (
        suffixes[name].to_numpy() for name in ("lead", "first", "copies")
    )
    min_lead = lead - (np.diff(offsets) - length)
    # A row overlaps the adjacent row's bytes, but only beyond the part that is compared for any of its windows.
    context = sliding_window_view(np.pad(data, length), length)
    forward_rank, forward_lcp = _compute_ranks_and_lcp(
        context[offsets[:-1] + lead + length]
    )
    backward_rank, backward_lcp = _compute_ranks_and_lcp(
        context[offsets[:-1] + lead, ::-1]
    )

    # Column 1 + shift corresponds to the window that starts `shift` bytes before the suffix.
    is_unique = np.zeros((len(lead), lead.max() + 3), np.int8)
    for shift in range(lead.max() + 1):
        rows = np.flatnonzero((min_lead <= shift) & (shift <= lead))
        forward_group = np.cumsum(forward_lcp < length - shift)[forward_rank[rows]]
        backward_group = np.cumsum(backward_lcp < shift)[backward_rank[rows]]
        _, window_ids, counts = np.unique(
            forward_group << 32 | backward_group,
            return_inverse=True,
            return_counts=True,
        )
        is_unique[rows, 1 + shift] = (counts[window_ids] == 1) & (copies[rows] == 1)

    rows, transitions = np.nonzero(np.diff(is_unique))
    bounds = ((first + lead + 1)[rows] - transitions).astype(np.int32)
    doc_keys = suffixes.select(["doc_id", "text_hash"]).take(rows[::2])
    return doc_keys.append_column("start", pa.array(bounds[1::2])).append_column(
        "end", pa.array(bounds[::2])
    )


def _emit_unique_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch["suffixes"]
        for chunk in balanced_slices(
            lengths_to_offsets(groups.value_lengths().to_numpy()) * length, _CHUNK_BYTES
        ):
            yield _unique_window_ranges(
                pa.RecordBatch.from_struct_array(groups[chunk].flatten()), length
            )


def find_unique_windows(
    segments: DataFrame, length: int, depth: int, max_group_size: int
) -> DataFrame:
    """Return the ``doc_id, text_hash, start, end`` ranges of windows that occur only once across all ``segments``.

    Suffixes with identical context are aggregated before the shuffle, however many there are. If more than
    ``max_group_size`` distinct suffixes still share a head, their windows select suffixes again with the head length
    doubled. This terminates because a head as long as a window has only one possible context.
    """
    results = []
    while True:
        position_aggs = (
            F.min(name).alias(name) for name in ("doc_id", "text_hash", "first")
        )
        suffixes = select_sparse_suffixes(segments, length, depth, context=True)
        distinct = checkpoint_to_parquet(
            suffixes.groupBy("bytes", "lead").agg(
                F.sum("copies").alias("copies"), *position_aggs
            )
        )
        with_head = distinct.withColumn(
            "head", substring("bytes", col("lead") + 1, depth)
        )
        skewed_heads = LookupTable.of(
            with_head.groupBy("head").count().where(col("count") > max_group_size),
            "head",
        )
        suffix_list = collect_list(struct(*distinct.columns)).alias("suffixes")
        groups = skewed_heads.join(with_head, "anti").groupBy("head").agg(suffix_list)
        candidates = groups.where("array_min(suffixes.copies) = 1").select("suffixes")
        results.append(
            candidates.mapInArrow(
                partial(_emit_unique_windows, length=length), _RANGES_SCHEMA
            )
        )
        if not skewed_heads.row_count:
            return reduce(DataFrame.union, results)
        segments = skewed_heads.join(with_head, "semi")
        depth = min(2 * depth, length)
