import hashlib
from collections import Counter, defaultdict

from pyspark.sql.functions import length

from placetag.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_exact_copies,
)
from placetag.sql_specs import build_sql_spec
from tests.helpers import assert_matches_sql, get_physical_plan, collect_row_counts


def brute_force(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[(row.text or "").encode().lower()].append(row.doc_id)
    expected = Counter()
    for content, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                hashlib.sha256(content).hexdigest(),
            )
            for doc_id in ids
        )
    return expected


def test_query_matches_sql_spec_without_python_udfs(spark, medium_tables):
    result = find_exact_copies(spark, medium_tables)
    assert_matches_sql(result, medium_tables, build_sql_spec("find_exact_copies"))
    assert "Python" not in get_physical_plan(result)


def test_edge_case_rows(odd):
    assert collect_row_counts(find_exact_duplicates(odd)) == brute_force(odd.collect())


def test_keeps_one_complete_row_per_text(odd):
    rows = sorted(odd.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))
    latest_by_text = {(row.text or "").encode().lower(): tuple(row) for row in rows}
    assert collect_row_counts(drop_exact_duplicates(odd)) == Counter(
        latest_by_text.values()
    )


def test_deduplicates_rows_with_same_text_and_id(frame):
    documents = frame(
        [(1, "ab"), (1, "AB"), (0, "Ab"), (1, None), (1, ""), (1, "cd")],
        "doc_id long, text string",
    )
    deduped_rows = drop_exact_duplicates(documents).collect()
    assert sorted((row.doc_id, (row.text or "").lower()) for row in deduped_rows) == [
        (1, ""),
        (1, "ab"),
        (1, "cd"),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(corpus):
    documents = corpus(["ab", "AB", "cd", "Éa", "éa", "cd", "xyz"])
    actual = {
        row.doc_id: row.keep_id
        for row in find_exact_duplicates(documents, digest=length).collect()
    }
    assert actual == {0: 1, 1: 1, 2: 5, 3: 3, 4: 4, 5: 5, 6: 6}


def test_skewed_group_is_merged_across_salts_above_broadcast_threshold(
    corpus, tiny_budget
):
    documents = corpus(
        ["Hot" if i % 3 == 0 else f"text {i % 700}" for i in range(1500)]
    ).repartition(11)
    assert collect_row_counts(find_exact_duplicates(documents, salts=4)) == brute_force(
        documents.collect()
    )


def test_empty_table(empty):
    assert (
        find_exact_duplicates(empty).collect()
        == drop_exact_duplicates(empty).collect()
        == []
    )
