"""Helpers for viewing Arrow binary columns as NumPy arrays and splitting them into evenly sized batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def balanced_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split the values delimited by ``offsets`` into similar-sized slices of at most ``target_size`` plus one value."""
    num_slices = -(-int(offsets[-1] - offsets[0]) // target_size)
    split_points = np.searchsorted(
        offsets, np.linspace(offsets[0], offsets[-1], num_slices + 1)[1:-1]
    )
    return (
        slice(*bounds)
        for bounds in pairwise(sorted({0, *split_points.tolist(), len(offsets) - 1}))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
