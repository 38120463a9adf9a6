"""Sparse suffix selection: sample a few positions per text so that identical passages yield the same samples.

A *window* is a substring of the minimum duplicate length, identified by its starting byte offset. The *head* of a
suffix is its first few bytes. Each window selects its minimizer: of the suffixes whose head lies inside the window,
the one with the smallest head hash (Schleimer et al., "Winnowing", 2003). Selection depends only on the window's
contents, so identical windows select suffixes with identical heads, and the sparse suffix array misses no duplicate.

Text *segments* are rows of ``doc_id, text_hash, first, bytes, copies``: a document's bytes starting at offset
``first``, and the number of identical occurrences they represent. Each segment contains at least one window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    flatten,
    inline_outer,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
)

from placetag.llm.batches import balanced_slices, concat_ranges, flatten_bytes
from placetag.llm.documents import document_key, bind_once, text_bytes

# Maximum windows per segment (long texts are split into overlapping segments), and bytes a task processes per chunk.
_SEGMENT_WINDOWS = _RUN_BYTES = 1 << 16


def extract_segments(documents: DataFrame, windows: Column, length: int) -> DataFrame:
    """Return the segments covering each row's ``windows``, an array of ``start, end`` ranges."""

    def split_range(text: Column, window_range: Column) -> Column:
        def build_segment(first: Column) -> Column:
            size = least(window_range.end - first, lit(_SEGMENT_WINDOWS)) + length - 1
            return struct(
                first.alias("first"), substring(text, first + 1, size).alias("bytes")
            )

        return transform(
            sequence(window_range.start, window_range.end - 1, lit(_SEGMENT_WINDOWS)),
            build_segment,
        )

    segments = bind_once(
        text_bytes(),
        lambda text: flatten(transform(windows, lambda span: split_range(text, span))),
    )
    keyed = documents.select(document_key().alias("document"), segments.alias("pieces"))
    return keyed.select(
        "document.*", inline_outer("pieces"), lit(1).cast("long").alias("copies")
    )


def extract_all_segments(documents: DataFrame, length: int) -> DataFrame:
    """Return the segments covering every window of every text."""
    count = octet_length("text") - length + 1
    return extract_segments(
        documents.where(count > 0),
        array(struct(lit(0).alias("start"), count.alias("end"))),
        length,
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from 1 to ``width`` values by merging it with a shifted copy."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _minimizer_positions(data: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Return the minimizer position for each window of ``data``. Hash ties go to the leftmost position."""
    hashes = data.astype(np.uint32)
    for step in _doubling_steps(depth):
        hashes = (hashes[:-step] * 0x9E3779B1 + hashes[step:] + 1) * 0x85EBCA6B
        hashes ^= hashes >> 15
    minimizers = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    for step in _doubling_steps(length - depth + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return minimizers & 0x7FFFFFFF


def _emit_minimizer_suffixes(
    batches: Iterator[pa.RecordBatch], length: int, depth: int, context: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in balanced_slices(flatten_bytes(batch["bytes"])[1], _RUN_BYTES):
            data, offsets = flatten_bytes(batch["bytes"][chunk])
            windows = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
            minimizers = _minimizer_positions(data, length, depth)[windows]
            changes = np.flatnonzero(np.diff(minimizers, prepend=-1))
            suffix_starts, window_starts, counts = (
                minimizers[changes],
                windows[changes],
                np.diff(changes, append=len(minimizers)),
            )

            row_indices = np.searchsorted(offsets, window_starts, "right") - 1
            source_rows = batch[chunk].drop_columns("bytes").take(row_indices)
            if context:
                text, ends = data.tobytes(), window_starts + counts + length - 1
                payload = pa.array(
                    [
                        text[start:end]
                        for start, end in zip(window_starts.tolist(), ends.tolist())
                    ]
                )
            else:
                heads = pa.py_buffer(sliding_window_view(data, depth)[suffix_starts])
                payload = pa.Array.from_buffers(
                    pa.binary(depth), len(suffix_starts), [None, heads]
                ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": source_rows["doc_id"],
                    "text_hash": source_rows["text_hash"],
                    "first": (
                        source_rows["first"].to_numpy()
                        + window_starts
                        - offsets[row_indices]
                    ).astype(np.int32),
                    "n_windows": counts.astype(np.int32),
                    "lead": (suffix_starts - window_starts).astype(np.int32),
                    "bytes" if context else "head": payload,
                    "copies": source_rows["copies"],
                }
            )


def select_sparse_suffixes(
    segments: DataFrame, length: int, depth: int, context: bool = False
) -> DataFrame:
    """Return the minimizer suffixes of ``segments``, about two per ``length - depth`` bytes.

    Each suffix starts at byte ``first + lead`` and is the minimizer of ``n_windows`` windows starting at ``first``.
    Each row includes the ``depth``-byte ``head`` or, if ``context`` is set, the segment covering those windows.
    """
    payload_col = "bytes" if context else "head"
    schema = f"doc_id long, text_hash long, first int, n_windows int, lead int, {payload_col} binary, copies long"
    emit_suffixes = partial(
        _emit_minimizer_suffixes, length=length, depth=depth, context=context
    )
    return segments.select(
        "doc_id", "text_hash", "first", "bytes", "copies"
    ).mapInArrow(emit_suffixes, schema)
