import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from placetag.llm.line_dedup import (
    dedupe_lines,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from placetag.llm.neighbourhoods import (
    anchors,
    deletion_variants,
    is_within_edit_distance,
)
from tests.helpers import collect_row_counts


def edit_distance(left, right):
    row = range(len(right) + 1)
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def brute_force(texts, max_edits=1, min_words=5):
    """Yield each text without its duplicate lines, comparing each line with all earlier ones. Expects corpus order."""
    seen = []
    for text in texts:
        kept_lines = []
        for line in (text or "").split("\n"):
            words = line.encode().split()
            candidates = (
                (other, max_edits * (len(words) >= min_words)) for other in seen
            )
            if not words or not any(
                is_within_edit_distance(words, other, max_distance)
                for other, max_distance in candidates
            ):
                kept_lines.append(line)
            seen.append(words)
        yield text and "\n".join(kept_lines)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_variants_anchors_and_verification_agree_with_edit_distance(max_edits):
    def group_gaps_by_variant(words):
        gaps_by_variant = defaultdict(list)
        for hashes, gaps in deletion_variants(words, max_edits):
            for variant, gap_codes in zip(hashes.tolist(), gaps.tolist()):
                gaps_by_variant[variant].append(set(gap_codes))
        return gaps_by_variant

    rng = random.Random(max_edits)
    for _ in range(600):
        left, right = (rng.choices([b"a", b"b"], k=rng.randint(4, 8)) for _ in range(2))
        is_match = edit_distance(left, right) <= max_edits
        left_gaps, right_gaps = group_gaps_by_variant(left), group_gaps_by_variant(
            right
        )
        assert (
            any(
                len(a | b) <= max_edits
                for key in left_gaps
                for a in left_gaps[key]
                for b in right_gaps[key]
            )
            == is_match
        )
        assert is_within_edit_distance(left, right, max_edits) == is_match
        assert not is_match or anchors(left, max_edits) & anchors(right, max_edits)


@pytest.mark.parametrize("max_edits, budget", [(1, "tiny_budget"), (2, "spark")])
def test_many_similar_lines_match_brute_force(corpus, request, max_edits, budget):
    request.getfixturevalue(budget)
    rng = random.Random(max_edits)
    lines = [" ".join(rng.choices("abc", k=rng.randrange(11))) for _ in range(480)]
    texts = [
        "\n".join(
            [*lines[i::80], f"posted by user{i} in the forum", "all rights reserved"]
        )
        for i in range(80)
    ]
    result = drop_duplicate_lines(corpus(texts), max_edits).select("doc_id", "text")
    assert collect_row_counts(result) == Counter(
        enumerate(brute_force(texts, max_edits))
    )


def test_duplicate_lines_reference_earliest_match(corpus):
    texts = [
        "a b c d e\nshort one",
        "x\na b X d e\n\na  b c d e\r\nshort two",
        "a b X d e f\nb a c d e",
    ]
    result = find_duplicate_lines(corpus(texts)).select(
        "place.document.doc_id",
        "place.line_no",
        "earliest.document.doc_id",
        "earliest.line_no",
        "exact",
    )
    assert collect_row_counts(result) == Counter(
        [(1, 1, 0, 0, False), (1, 3, 0, 0, True), (2, 0, 1, 1, False)]
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_drops_long_near_duplicate_of_short_line_but_keeps_short_lines(
    corpus, max_edits
):
    pairs = []
    for pair_id, kept_positions in enumerate(combinations(range(5), 5 - max_edits)):
        pairs.append(
            [
                " ".join(f"w{pair_id}_{i}" for i in positions)
                for positions in (kept_positions, range(5))
            ]
        )
    texts = [*map("\n".join, pairs), "a b c d e\na b c d\na b c x"]
    result = drop_duplicate_lines(corpus(texts), max_edits).select("doc_id", "text")
    assert collect_row_counts(result) == Counter(
        enumerate([*(short_line for short_line, _ in pairs), texts[-1]])
    )


def test_scales_to_long_lines_of_one_repeated_word(corpus):
    texts = [
        "la " * 40_000,
        "la " * 40_001,
        "la " * 20_000 + "di " + "la " * 19_999,
        "di di " + "la " * 39_998,
    ]
    assert collect_row_counts(
        find_duplicate_lines(corpus(texts)).select("place.document.doc_id")
    ) == Counter([(1,), (2,)])


def test_query_matches_brute_force(spark, small_tables, study_documents):
    ids, texts = zip(*sorted(row[:2] for row in study_documents))
    assert collect_row_counts(
        dedupe_lines(spark, small_tables).select("doc_id", "text")
    ) == Counter(zip(ids, brute_force(texts)))


def test_edge_case_rows(odd):
    rows = odd.collect()
    distinct_docs = sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is not None, row[0] or 0)
    )
    expected_texts = dict(
        zip(distinct_docs, brute_force(text for _, text in distinct_docs))
    )
    result = drop_duplicate_lines(odd).select("doc_id", "text", "place")
    assert collect_row_counts(result) == Counter(
        (row.doc_id, expected_texts[row[:2]], "place") for row in rows
    )


def test_empty_table(empty):
    assert drop_duplicate_lines(empty).collect() == []
