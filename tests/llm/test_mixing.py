from collections import Counter, defaultdict

import numpy as np
import pytest

from placetag.llm.cube import (
    run_flight_phase,
    is_fractional,
    land,
    run_unbiased_landing_phase,
)
from placetag.llm.documents import DOCUMENTS_SCHEMA
from placetag.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.helpers import collect_row_counts
from tests.llm.corpus import as_documents

WEIGHTS = "source string, weight double"


def expected_targets(sizes):
    """Allocate 150% of the total size using cyclic weights 5, 2, 1, capping each source at twice its size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(30)
    sizes = np.array([*rng.integers(0, 500, 24), *[7] * 6])
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    assert is_fractional(samples).sum(axis=1).max() <= 2
    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_landing_phase_finds_balanced_rounding():
    sample = land(
        np.array([1, 0.5, 0.5, 0.5, 0.5, 0]), np.array([9, 10, 20, 30, 40, 9])
    )
    assert sample.tolist() in ([1, 1, 0, 0, 1, 0], [1, 0, 1, 1, 0, 0])


def test_unbiased_landing_phase_preserves_probabilities_with_bounded_error():
    rng = np.random.default_rng(0)
    probabilities = np.array([0.2, 0.5, 0.7, 0.4, 0.3, 0, 1])
    sizes = np.array([5000, 10, 20, 0, 0, 30, 40])
    samples = np.array(
        [run_unbiased_landing_phase(probabilities, sizes, rng) for _ in range(4000)]
    )
    assert set(samples.flat) == {0, 1}
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.03)
    assert (
        abs((samples - probabilities) @ sizes).max() < 5000
        and abs((samples - probabilities).sum(axis=1)).max() < 2
    )


def test_unbiased_mix_samples_dominant_document_at_target_rate(frame):
    rows = [
        (i, "w " * (1, 2, 300)[i % 3], "en", f"source {i // 3}", 0) for i in range(900)
    ]
    weights = frame([(f"source {i}", 1.0) for i in range(300)], WEIGHTS)
    plan = plan_mix(
        frame(rows, DOCUMENTS_SCHEMA), weights, MixConfig(share=0.3, unbiased=True)
    ).collect()
    assert np.mean([row.copies for row in plan if row.size == 300]) == pytest.approx(
        0.3, abs=0.08
    )


def test_query_meets_source_targets_within_tolerance(spark, medium_tables):
    rows_by_source = group_by_source(mix_documents(spark, medium_tables).collect())
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            row.taken == row.size * row.copies
            and abs(row.copies - target / sizes[source]) < 1
            for row in rows
        )
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=0.005)


def test_skewed_source_is_balanced_across_blocks_independent_of_partitioning(
    frame, request
):
    sizes = np.random.default_rng(1).integers(1, 200, 1200).tolist()
    rows = [
        (i, "w " * size, "en", "hot" if i % 6 else "cold", 0)
        for i, size in enumerate(sizes)
    ]
    weights = frame([("hot", 3.0), ("cold", 1.0)], WEIGHTS)
    config = MixConfig(share=0.8, block_size=64, landing_size=10)
    plan = plan_mix(frame(rows, DOCUMENTS_SCHEMA), weights, config).collect()
    for source_rows in group_by_source(plan).values():
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=20
        )
        assert sum(
            row.copies - row.target / row.source_size for row in source_rows
        ) == pytest.approx(0, abs=1.5)
    request.getfixturevalue("tiny_budget")
    assert collect_row_counts(
        plan_mix(frame(rows[::-1], DOCUMENTS_SCHEMA).repartition(5), weights, config)
    ) == Counter(plan)


def test_targets_stay_capped_when_all_weighted_sources_are_exhausted(frame):
    rows = [("a", 10, 1.0), ("b", 30, 1.0), ("c", 900, 0.0), ("d", 0, 4.0)]
    sources = frame(rows, "source string, source_size long, weight double")
    assert dict(
        compute_source_targets(sources).select("source", "target").collect()
    ) == {"a": 20, "b": 60, "c": 0, "d": 0}


def test_edge_case_rows(odd):
    weights = assign_cyclic_weights(odd)
    assert dict(weights.collect()) == {
        "books": 5,
        "news": 2,
        "web": 1,
        "Éa": 5,
        None: 2,
    }
    config = MixConfig(share=0.028)
    plan = plan_mix(odd, weights, config).collect()
    mixed = mix_sources(odd, weights, config).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row.doc_id, len((row.text or "").encode().split())) for row in odd.collect()
    )
    assert set(mixed) <= set(odd.collect())
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_duplicate_rows_are_sampled_individually(frame):
    documents = frame([(1, "the same row", "en", "web", 12)] * 3000, DOCUMENTS_SCHEMA)
    assert mix_sources(documents, frame([("web", 1.0)], WEIGHTS)).count() == 4500


def test_null_and_empty_text_with_same_id_get_planned_copy_counts(frame):
    documents = frame(
        [(1, None, "en", "web", 0), (1, "", "en", "web", 0), *as_documents("ab")],
        DOCUMENTS_SCHEMA,
    )
    assert mix_sources(documents, frame([("web", 1.0)], WEIGHTS)).count() == 6


def test_empty_table(empty):
    assert mix_sources(empty, assign_cyclic_weights(empty)).collect() == []
