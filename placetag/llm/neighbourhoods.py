"""Executor-side helpers for edit-distance joins on lines, each represented as a list of words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

Words = Sequence[bytes]


def anchors(words: Words, max_edits: int, min_length: int = 0) -> set[int]:
    """Hash a few long segments of the line. Lines within ``max_edits`` of each other always share a hash.

    Split the shorter line into k + 1 segments. After k edits, either the j-th segment is intact and shifted by at most
    j words, or all edits precede the last segment, which is then a suffix of both lines. Lines with fewer than
    ``min_length`` words are excluded: they have no anchors, and other lines generate none to match them.
    """
    hashes = set()
    for size in {
        length // (max_edits + 1)
        for length in range(max(len(words) - max_edits, min_length), len(words) + 1)
    }:
        starts = [
            (j, j * size + shift)
            for j in range(max_edits)
            for shift in range(-j, j + 1)
        ]
        for j, start in [*starts, (max_edits, len(words) - size)]:
            hashes.add(xxh3_64_intdigest(b" ".join(words[start : start + size]), j))
    return hashes


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def deletion_variants(
    words: Words, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash and a row of gap codes for every variant with up to ``max_edits`` words deleted.

    A gap code identifies the n-th word deleted at a given position in the variant. Two lines are within k edits if
    and only if they share a variant with at most k distinct gap codes between them; a shared code is a substitution.
    Each hash is a sum over words and their new positions, so prefix sums give it in constant time. Each yielded batch
    holds at most one variant per word of the line.
    """
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    positions = np.arange(len(words), dtype=np.uint64)
    # prefix_sums[d, i] covers the first i words, each shifted left by d positions.
    prefix_sums = np.zeros((max_edits + 1, len(words) + 1), np.uint64)
    for shift in range(max_edits + 1):
        np.cumsum(
            _splitmix64_finalize(hashes + positions - shift), out=prefix_sums[shift, 1:]
        )

    def add_deletion(
        prefix_hash: np.ndarray, start: int, gaps: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shift = len(gaps)
        prefix_hashes = (
            prefix_hash + prefix_sums[shift, start:-1] - prefix_sums[shift, start]
        )
        codes = np.empty((len(prefix_hashes), shift + 1), np.int32)
        codes[:, :-1], codes[:, -1] = gaps, (positions[start:] - shift) * max_edits
        if shift:
            codes[:1, -1] = gaps[-1] + 1
        yield prefix_hashes + prefix_sums[shift + 1, -1] - prefix_sums[
            shift + 1, start + 1 :
        ], codes
        if shift + 1 < max_edits:
            for i in range(len(prefix_hashes) - 1):
                yield from add_deletion(prefix_hashes[i], start + i + 1, codes[i])

    yield prefix_sums[0, -1:], np.empty((1, 0), np.int32)
    if max_edits:
        yield from add_deletion(prefix_sums[0, 0], 0, np.empty(0, np.int32))


def is_within_edit_distance(left: Words, right: Words, max_edits: int) -> bool:
    """Return whether the word-level Levenshtein distance between two lines is at most ``max_edits``."""
    if left == right:
        return True
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return False
    first_mismatch = next(
        (
            index
            for index, (left_word, right_word) in enumerate(zip(left, right))
            if left_word != right_word
        ),
        None,
    )
    steps = ((1, 1), (1, 0), (0, 1))
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + i :], right[first_mismatch + j :], max_edits - 1
        )
        for i, j in steps
    )
