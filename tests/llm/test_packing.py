import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, substring

from placetag.llm.documents import DOCUMENTS_SCHEMA, WORD
from placetag.llm.packing import (
    PackingConstraints,
    pack_best_fit,
    assign_bins,
    pack_documents,
    build_packed_sequences,
)
from tests.helpers import collect_row_counts
from tests.llm.corpus import generate_text


def brute_force(pieces, constraints):
    """Yield the best-fit bin index and offset for each piece by scanning all bins."""

    def has_conflict(left, right):
        same_source = (
            constraints.distinct_sources and left[1] is not None and left[1] == right[1]
        )
        return (
            same_source
            or {left[1], right[1]} in map(set, constraints.rival_sources)
            or None is not left[2] == right[2]
        )

    bins = []
    for piece in pieces:
        bins = [*filter(None, bins), []]
        loads = [sum(packed[0] for packed in contents) for contents in bins]
        candidates = [
            i for i, load in enumerate(loads) if load + piece[0] <= constraints.capacity
        ]
        best_bin = max(
            (
                i
                for i in candidates
                if not any(has_conflict(piece, packed) for packed in bins[i])
            ),
            key=loads.__getitem__,
        )
        bins[best_bin].append(piece)
        yield best_bin, loads[best_bin]


def validate_and_group_bins(pieces, capacity=1024):
    """Group non-empty pieces by bin, asserting that they are contiguous, within capacity and conflict-free."""
    bins = defaultdict(list)
    for piece in sorted(
        (piece for piece in pieces if piece.length), key=lambda piece: piece.bin_offset
    ):
        assert (
            piece.bin_offset
            == sum(packed.length for packed in bins[piece.bin_id])
            <= capacity - piece.length
        )
        for column in ("source", "cluster"):
            assert piece[column] is None or piece[column] not in [
                packed[column] for packed in bins[piece.bin_id]
            ]
        bins[piece.bin_id].append(piece)
    return bins


def expected_pieces(documents):
    sizes = ((row.doc_id, len((row.text or "").encode().split())) for row in documents)
    return Counter(
        (doc_id, start, min(size - start, 1024))
        for doc_id, size in sizes
        for start in range(0, size or 1, 1024)
    )


@pytest.mark.parametrize(
    "rules",
    [
        PackingConstraints(50),
        PackingConstraints(50, False, [("a", "b"), ("c", "absent")]),
    ],
)
def test_best_fit_selects_fullest_compatible_bin(rules):
    choice = random.Random(0).choice
    pieces = [
        (choice(range(1, 51)), choice([*"aaabcde", None]), choice([*range(12), None]))
        for _ in range(300)
    ]
    assert pack_best_fit(*zip(*pieces), rules) == list(brute_force(pieces, rules))


def test_query_packs_every_word_once_with_high_bin_utilization(
    spark, small_tables, study_documents
):
    pieces = pack_documents(spark, small_tables).collect()
    assert Counter(
        (piece.doc_id, piece.start, piece.length) for piece in pieces
    ) == expected_pieces(study_documents)
    assert sum(piece.length for piece in pieces) > 0.93 * 1024 * len(
        validate_and_group_bins(pieces)
    )


def test_query_packs_cross_source_near_duplicates_in_separate_bins(
    spark, frame, tmp_path
):
    texts = [
        generate_text(1, 300),
        generate_text(1, 300) + " fin",
        generate_text(1, 300, line_words=7),
        generate_text(2, 100),
    ]
    rows = [(i, text, "en", f"s{i}", len(text)) for i, text in enumerate(texts)]
    frame(rows, DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    bin_by_doc = {
        piece.doc_id: piece.bin_id
        for piece in pack_documents(spark, str(tmp_path)).collect()
    }
    assert (
        len({bin_by_doc[0], bin_by_doc[1], bin_by_doc[2]})
        == len(set(bin_by_doc.values()))
        == 3
    )


def test_query_packs_every_edge_case_row_once(spark, odd, tmp_path):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = pack_documents(spark, str(tmp_path)).collect()
    validate_and_group_bins(pieces)
    assert Counter(
        (piece.doc_id, piece.start, piece.length) for piece in pieces
    ) == expected_pieces(odd.collect())
    assert len({piece.cluster for piece in pieces if piece.doc_id in (4, 10)}) == 1


def test_skewed_source_and_cluster_are_sharded_evenly_independent_of_partitioning(
    frame,
):
    rows = [
        (i, "hot" if i % 3 == 0 else f"s{i % 17}", 1 + i * 37 % 90, i * (i % 3 != 1))
        for i in range(3000)
    ]
    documents = frame(rows, "doc_id long, source string, n_tokens long, component long")
    input_dfs = documents, documents.repartition(7)
    constraints = PackingConstraints(100, shard_size=300)
    result, repartitioned_result = (
        assign_bins(df, constraints, col("n_tokens"), col("component"))
        for df in input_dfs
    )
    pieces = result.collect()
    assert collect_row_counts(repartitioned_result) == Counter(pieces)
    assert sum(row[2] for row in rows) > 0.9 * 100 * len(
        validate_and_group_bins(pieces, 100)
    )
    assert max(Counter(piece.bin_id % 11 for piece in pieces).values()) < 350


def test_edge_case_rows(odd):
    pieces = assign_bins(odd).collect()
    validate_and_group_bins(pieces)
    assert Counter(
        (piece.doc_id, piece.start, piece.length) for piece in pieces
    ) == expected_pieces(odd.collect())
    assert all((piece.bin_id is None) == (piece.length == 0) for piece in pieces)
    assert sorted(piece.copy_no for piece in pieces if piece.doc_id == 7) == [
        0,
        0,
        1,
        2,
    ]


@pytest.mark.parametrize("budget, capacity", [("spark", 32_768), ("tiny_budget", 100)])
def test_sequences_preserve_words_and_offsets_for_edge_case_rows(
    odd, request, budget, capacity
):
    request.getfixturevalue(budget)
    expected = Counter()
    for row in odd.collect():
        words = list(re.finditer(WORD, row.text or ""))
        for start in range(0, len(words), capacity):
            expected[
                row.doc_id,
                start,
                row.text[words[start].start() : words[: start + capacity][-1].end()],
            ] += 1
    sequences = build_packed_sequences(odd, PackingConstraints(capacity)).collect()
    assert (
        Counter(tuple(piece)[1:] for sequence in sequences for piece in sequence.pieces)
        == expected
    )
    for sequence in sequences:
        offsets = [
            0,
            *accumulate(len(piece.text.encode().split()) for piece in sequence.pieces),
        ]
        assert offsets == [
            *(piece.bin_offset for piece in sequence.pieces),
            sequence.n_words,
        ]
        assert sequence.n_words <= capacity


def test_documents_with_same_custom_cluster_key_get_separate_sequences(corpus):
    constraints = PackingConstraints(distinct_sources=False)
    sequences = build_packed_sequences(
        corpus(["a 1", "a 2", "b 1", "b 2"]), constraints, substring("text", 1, 1)
    ).collect()
    assert [
        sorted(piece.text[0] for piece in sequence.pieces) for sequence in sequences
    ] == [["a", "b"]] * 2


def test_empty_table(empty):
    assert assign_bins(empty).collect() == build_packed_sequences(empty).collect() == []
