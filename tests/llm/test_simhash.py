import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from placetag.llm.hamming import find_hamming_edges
from placetag.llm.simhash import (
    drop_near_duplicates,
    find_near_copies,
    find_near_duplicate_groups,
    simhash,
)
from tests.helpers import collect_row_counts
from tests.llm.corpus import generate_text


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_columns = zip(*(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def find_connected_components(nodes, has_edge):
    """Return the connected components as a set of frozensets of nodes."""
    components = []
    for node in set(nodes):
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset({node}).union(*adjacent)]
    return set(components)


def within_hamming_distance(max_distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "one TWO", "a b c d", "É é\xa0x y z", generate_text(1, 70_000)],
    ids=len,
)
def test_fingerprint(text):
    assert simhash(text.encode()) % 2**64 == plain_fingerprint(text)


def test_query_matches_brute_force(spark, small_tables, study_documents):
    fingerprints = {row.doc_id: plain_fingerprint(row.text) for row in study_documents}
    groups = find_connected_components(
        fingerprints,
        lambda left, right: within_hamming_distance(3)(
            fingerprints[left], fingerprints[right]
        ),
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group), len(group))
        for group in groups
        for doc_id in group
    ]
    assert collect_row_counts(find_near_copies(spark, small_tables)) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "bits, key_blocks, bucket_size", [(3, 3, 512), (3, 1, 24), (1, 2, 8)]
)
def test_skewed_buckets_preserve_connected_components(
    frame, bits, key_blocks, bucket_size
):
    rng = random.Random(bits)
    values = {0, 2**64 - 1}
    for n_varying_bits in (22, 30, 64):
        centre, varying_bits = rng.getrandbits(64), rng.sample(
            range(64), n_varying_bits
        )
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(varying_bits, rng.randrange(7)))
            for _ in range(200)
        }
    values = [value - 2**63 for value in values]
    fingerprints = frame([(value,) for value in values], "fingerprint long")
    edges = set(
        map(
            frozenset,
            find_hamming_edges(fingerprints, bits, key_blocks, bucket_size).collect(),
        )
    )
    assert find_connected_components(
        values, lambda *pair: frozenset(pair) in edges
    ) == find_connected_components(values, within_hamming_distance(bits))


def test_transitive_near_duplicates_keep_lowest_doc_id(corpus, tiny_budget):
    words = generate_text(3, 3000).split()
    texts = [" ".join(words[start : start + 2000]) for start in range(0, 160, 4)]
    fingerprints = [*map(plain_fingerprint, texts)]
    groups = find_connected_components(
        range(len(texts)),
        lambda left, right: within_hamming_distance(3)(
            fingerprints[left], fingerprints[right]
        ),
    )
    assert any(
        not within_hamming_distance(3)(
            fingerprints[min(group)], fingerprints[max(group)]
        )
        for group in groups
    )
    assert {row.doc_id for row in drop_near_duplicates(corpus(texts)).collect()} == set(
        map(min, groups)
    )


def test_null_doc_ids_do_not_cause_group_id_collisions(frame):
    rows = [
        (None, generate_text(1, 50)),
        (5, generate_text(1, 50)),
        (None, generate_text(2, 50)),
        (6, generate_text(2, 50)),
        (None, generate_text(3, 50)),
    ]
    groups = find_near_duplicate_groups(frame(rows, "doc_id long, text string"))
    result = groups.selectExpr("document.doc_id", "keeper.doc_id AS keeper")
    assert collect_row_counts(result) == Counter(
        [(None, 5), (5, 5), (None, 6), (6, 6), (None, None)]
    )


def test_deduplicates_null_and_empty_text_with_same_id(frame):
    assert (
        drop_near_duplicates(
            frame([(1, None), (1, ""), (2, " ")], "doc_id long, text string")
        ).count()
        == 1
    )


def test_edge_case_rows(odd):
    rows = odd.collect()
    fingerprints = {row.text: plain_fingerprint(row.text) for row in rows}
    groups = find_connected_components(
        rows,
        lambda left, right: within_hamming_distance(3)(
            fingerprints[left.text], fingerprints[right.text]
        ),
    )
    canonical_rows = [
        min(group, key=lambda row: (row.doc_id is None, row.doc_id)) for group in groups
    ]
    assert collect_row_counts(drop_near_duplicates(odd)) == Counter(
        map(tuple, canonical_rows)
    )


def test_empty_table(empty):
    assert drop_near_duplicates(empty).collect() == []
