import hashlib
import random
import re
from collections import Counter

import pytest

from placetag.llm.passage_dedup import (
    remove_spans,
    dedupe_passages,
    drop_duplicate_passages,
    extend_matches,
)
from placetag.llm.stored_index import StoredSuffixIndex
from placetag.llm.suffix_index import SuffixIndex
from tests.helpers import changed_settings, get_physical_plan, collect_row_counts
from tests.llm.corpus import generate_text


def brute_force(texts, length=200):
    """Yield each text's removed spans and remaining bytes by counting every substring of `length` bytes."""
    texts = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(result, rows, length=200):
    expected = zip(rows, brute_force([row.text for row in rows], length))
    actual = result.select("doc_id", "removed", "kept_bytes")
    assert collect_row_counts(actual) == Counter(
        (row.doc_id, *values) for row, values in expected
    )


def test_query_matches_brute_force(spark, small_tables, study_documents):
    expected = Counter(
        (
            row.doc_id,
            size := len(row.text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            study_documents, brute_force([row.text for row in study_documents])
        )
    )
    assert collect_row_counts(dedupe_passages(spark, small_tables)) == expected


def test_skewed_prefix_groups_are_split_without_missing_duplicates(corpus, tiny_budget):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("abé", [6, 6, 1], k=rng.randrange(70))) for _ in range(150)
    ]
    documents = corpus(
        [*texts, "c" * 14, "d" * 15, *["the same in a third of all rows"] * 70]
    )
    result = drop_duplicate_passages(
        documents, batches=4, min_bytes=14, depth=4, group_size=5
    )
    assert_matches_brute_force(result, documents.collect(), 14)


def test_min_length_is_inclusive_and_matches_never_span_documents(corpus):
    short_text, long_text, split_text = (
        generate_text(seed, 90).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [
        f"1{short_text[:199]}2",
        f"3{short_text[:199]}4",
        f"5{long_text[:199]}é",
        f"6{long_text[:199]}è",
    ]
    texts += [split_text[:150], split_text[150:300]]
    result = drop_duplicate_passages(
        corpus([*texts, split_text[:300]]), batches=1
    ).select("doc_id", "text", "kept_bytes")
    changed = {
        row.doc_id: row[1:]
        for row in result.collect()
        if row.text not in [*texts, split_text[:300]]
    }
    assert changed == {2: ("5", b"5\xa9"), 3: ("6", b"6\xa8")}


def test_levels_merge_in_powers_of_two_and_join_without_shuffle(spark, corpus):
    documents = corpus(
        [
            generate_text(0, 100),
            generate_text(1, 100),
            generate_text(2, 100),
            generate_text(0, 100),
            generate_text(0, 100),
        ]
    )
    level_sizes, matched_ids = [], []
    with SuffixIndex(spark, 200, 32) as index:
        for doc_id in range(5):
            matched_ids.append(
                {
                    row.doc_id
                    for row in index.add(
                        documents.where(f"doc_id = {doc_id}")
                    ).collect()
                }
            )
            level_sizes.append([level.batches for level in index.levels])
        join_plan = get_physical_plan(index.levels[0].beside(index.levels[1], "inner"))
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert matched_ids == [set(), set(), set(), {0, 3}, {4}]
    assert "SortMergeJoin" in join_plan and "Exchange" not in join_plan
    assert not spark.catalog.listTables(pattern="suffix_level_*")


def test_stored_index_finds_duplicates_across_runs_after_failed_commit_and_redelivery(
    spark, corpus, tmp_path, monkeypatch
):
    documents = corpus(
        [
            generate_text(0, 100),
            generate_text(1, 100),
            None,
            f"{generate_text(3, 50)} {generate_text(0, 70)}",
            generate_text(1, 60),
        ]
    )
    index_dir = str(tmp_path / "the crawl's index")

    def ingest_batch(doc_id):
        StoredSuffixIndex(spark, index_dir, 200, 32).add(
            f"day {doc_id}", documents.where(f"doc_id = {doc_id}")
        )

    def fail_commit(*args, **kwargs):
        raise InterruptedError

    ingest_batch(0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredSuffixIndex, "_commit", fail_commit)
        ingest_batch(1)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        for doc_id in (1, 2, 3, 3, 4):
            ingest_batch(doc_id)

    index = StoredSuffixIndex(spark, index_dir, 200, 32)
    assert index.levels == [4, 1]
    # Three levels superseded by merges, plus the level and matches orphaned by the interrupted run.
    assert len(index.unused_folders()) == 5
    assert not spark.catalog.listTables(pattern="suffix_level_*")
    assert_matches_brute_force(
        remove_spans(documents, extend_matches(documents, index.matches())),
        documents.collect(),
    )
    with pytest.raises(ValueError, match="was built with"):
        StoredSuffixIndex(spark, index_dir, 100, 32)


def test_stored_index_without_batches_has_no_matches(spark, tmp_path):
    assert StoredSuffixIndex(spark, str(tmp_path), 200, 32).matches().collect() == []


def test_edge_case_rows(odd):
    result = drop_duplicate_passages(odd, batches=2)
    assert result.columns == [
        *(name for name in odd.columns if name != "removed"),
        "removed",
        "kept_bytes",
    ]
    assert_matches_brute_force(result, odd.collect())


def test_empty_table(empty):
    assert drop_duplicate_passages(empty, batches=2).collect() == []
