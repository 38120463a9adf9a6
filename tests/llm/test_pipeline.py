from collections import Counter

import pytest

import corpus_pipeline
from placetag.llm.documents import DOCUMENTS_SCHEMA
from placetag.session import checkpoint_to_parquet
from tests.helpers import stopped_at
from tests.llm.corpus import generate_text
from tests.llm.test_packing import validate_and_group_bins, expected_pieces


def stage_results(spark, documents):
    """Collect each stage's output rows, asserting that all stages but the last preserve the documents schema."""
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert (
            not results
            or ", ".join(map(" ".join, documents.dtypes)) == DOCUMENTS_SCHEMA
        )
        documents = checkpoint_to_parquet(stage(spark, documents, ""))
        results.append(documents.collect())
    return results


def test_each_stage_produces_expected_output(spark, corpus):
    footer = "\nsent to reader {} of the weekly letter"
    texts = [generate_text(seed, 300) + footer.format(seed) for seed in range(20)]
    texts += ["too short", texts[0], generate_text(1, 300, line_words=7)]
    filtered, line_deduped, simhash_deduped, mixed, packed = stage_results(
        spark, corpus(texts)
    )

    assert {row.doc_id for row in filtered} == {*range(20), 21, 22}
    expected = {0: texts[0], 22: texts[22]} | {
        seed: generate_text(seed, 300) for seed in range(1, 20)
    }
    assert {row.doc_id: row.text for row in line_deduped} == expected
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in simhash_deduped) == list(range(20))
    assert set(mixed) == set(simhash_deduped) and Counter(Counter(mixed).values()) == {
        1: 10,
        2: 10,
    }
    assert Counter(
        (piece.doc_id, piece.start, piece.length) for piece in packed
    ) == expected_pieces(mixed)


def test_run_resumes_after_interruption_and_packs_corpus(
    spark, small_tables, medium_tables, study_documents, tmp_path
):
    with stopped_at(corpus_pipeline, "mix_sources"):
        corpus_pipeline.run(spark, small_tables, str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("[!._]*")) == [
        "line_dedup",
        "quality_rules",
        "simhash_dedup",
    ]

    pieces = corpus_pipeline.run(spark, small_tables, str(tmp_path)).collect()
    validate_and_group_bins(pieces)
    assert (
        len(study_documents) / 2
        < len({piece.doc_id for piece in pieces})
        < len(study_documents)
    )
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, medium_tables, str(tmp_path))


def test_edge_case_rows(spark, odd):
    *_, simhash_deduped, mixed, packed = stage_results(spark, odd)
    assert Counter(row.doc_id for row in simhash_deduped) == {
        None: 2,
        4: 1,
        7: 2,
        9: 1,
        12: 1,
    }
    assert Counter(
        (piece.doc_id, piece.start, piece.length) for piece in packed
    ) == expected_pieces(mixed)


def test_empty_table(spark, empty):
    assert stage_results(spark, empty) == [[]] * 5
