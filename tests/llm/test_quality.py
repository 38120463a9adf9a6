import re
from collections import Counter

import numpy as np
import pytest

from placetag.llm.documents import DOCUMENTS_SCHEMA, WORD
from placetag.llm.quality import (
    COUNT_COLUMNS,
    filter_by_quality,
    evaluate_quality,
    judge_quality,
    compute_quality_metrics,
    sketch_signals,
)
from tests.helpers import get_physical_plan, collect_row_counts
from tests.llm.corpus import generate_text


def brute_force(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return *counts, len(words) < 10 or 100 * n_repeated_words > 20 * len(words)


def generate_symbol_heavy_text(seed):
    """Generate text with a symbol on every second or third word to mimic source code."""
    return " ".join(
        word + "#" * (i % (2 + seed % 2) == 0)
        for i, word in enumerate(generate_text(seed, 60).split())
    )


@pytest.fixture(scope="module")
def two_registers(frame):
    rows = [
        (doc_id, generate_text(doc_id, 60), "en", "news", 0) for doc_id in range(300)
    ]
    rows += [
        (doc_id, generate_symbol_heavy_text(doc_id), "en", "code", 0)
        for doc_id in range(300, 360)
    ]
    group_keys = [("en", "news"), ("en", "code"), ("en", "tiny"), ("xx", "tiny")]
    return frame(
        rows
        + [
            (1000 + i, generate_symbol_heavy_text(0), *key, 0)
            for i, key in enumerate(group_keys)
        ],
        DOCUMENTS_SCHEMA,
    )


def test_query_counts_match_brute_force_without_python_udfs(
    spark, small_tables, study_documents
):
    result = judge_quality(spark, small_tables)
    expected = Counter((row.doc_id, *brute_force(row.text)) for row in study_documents)
    assert (
        collect_row_counts(result.select("doc_id", *COUNT_COLUMNS, "base_failed"))
        == expected
    )
    assert "Python" not in get_physical_plan(result)


def test_filter_decisions_agree_with_labels(spark, medium_tables):
    labels = spark.read.parquet(f"{medium_tables}/labels.parquet")
    result = (
        judge_quality(spark, medium_tables)
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    confusion_matrix = collect_row_counts(result.select("quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_counts_for_boundary_cases(corpus):
    texts = [
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e",
        "x\n\nx\n \nx\r\n \nx",
        "a b c d e " * 2 + generate_text(1, 40),
    ]
    actual = collect_row_counts(
        compute_quality_metrics(corpus(texts)).select(
            "document.doc_id", *COUNT_COLUMNS, "base_failed"
        )
    )
    assert actual == Counter(
        (doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)
    )


def test_identical_texts_are_evaluated_against_per_group_thresholds(two_registers):
    rows_by_id = {
        row.document.doc_id: row for row in evaluate_quality(two_registers).collect()
    }
    assert [doc_id for doc_id, row in sorted(rows_by_id.items()) if not row.kept] == [
        1000,
        1002,
        1003,
    ]
    assert rows_by_id[1000].outside == rows_by_id[1003].outside == ["symbols"]

    ratios = [
        row.n_symbols / row.n_words
        for row in rows_by_id.values()
        if row.source == "code"
    ]
    q1, q3 = np.quantile(ratios, [0.25, 0.75], method="inverted_cdf")
    assert rows_by_id[1001].fences.symbols.high == pytest.approx(q3 + 3 * (q3 - q1))


def test_corpus_below_min_group_size_falls_back_to_global_thresholds(frame):
    # The symbol-heavy text is synthetic test data.
    rows = [
        (doc_id, generate_text(doc_id, 60), f"l{doc_id % 3}", "web", 0)
        for doc_id in range(9)
    ]
    evaluated_rows = evaluate_quality(
        frame(
            [*rows, (9, generate_symbol_heavy_text(0), None, "web", 0)],
            DOCUMENTS_SCHEMA,
        )
    ).collect()
    assert all(row.fences for row in evaluated_rows)
    assert [
        (row.document.doc_id, row.outside) for row in evaluated_rows if not row.kept
    ] == [(9, ["symbols"])]


def test_small_batch_is_evaluated_with_sketches_from_previous_batches(two_registers):
    previous_batches = two_registers.where("doc_id < 1000")
    batch = two_registers.where("doc_id IN (1000, 1001)")
    result = evaluate_quality(
        batch, earlier=sketch_signals(compute_quality_metrics(previous_batches))
    )
    assert collect_row_counts(result.select("document.doc_id", "kept")) == Counter(
        [(1000, False), (1001, True)]
    )


def test_edge_case_rows(odd):
    rows = odd.collect()
    assert collect_row_counts(
        compute_quality_metrics(odd).select(*COUNT_COLUMNS, "base_failed")
    ) == Counter(brute_force(row.text) for row in rows)
    assert collect_row_counts(filter_by_quality(odd)) == Counter(
        tuple(row) for row in rows if not brute_force(row.text)[-1]
    )


def test_empty_table(empty):
    assert filter_by_quality(empty).collect() == []
