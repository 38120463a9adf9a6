"""Exact edit-distance joins.

To avoid an all-pairs comparison, each string generates blocking keys such that similar strings are
guaranteed to share one. Only strings with a common key are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    levenshtein,
    lit,
    xxhash64,
)

from placetag.operators.lookup import LookupTable
from placetag.session import spread, get_shuffle_parallelism


def _explode_deletion_variants(
    df: DataFrame, text_col: str, max_deletions: int
) -> DataFrame:
    """Return one row per way to delete up to ``max_deletions`` characters, with the result hashed as ``_variant``."""
    df = df.withColumns({"_rest": col(text_col), "_cut": lit(1)})
    for _ in range(max_deletions):
        # Deletion positions never decrease, which avoids duplicate combinations. The position past the end is a no-op.
        df = df.withColumn("_cut", expr("explode(sequence(_cut, length(_rest) + 1))"))
        df = df.withColumn(
            "_rest", expr("left(_rest, _cut - 1) || substring(_rest, _cut + 1)")
        )
    return df.withColumn("_variant", xxhash64("_rest")).drop("_rest", "_cut")


def find_similar_names(
    terms: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Join each ``term`` to every ``name`` within ``max_distance`` edits, adding the ``distance``.

    Uses symmetric deletion: such strings become equal after deleting at most that many characters from each.
    A pair appears once per variant match, so aggregate the result. Other columns of both inputs are preserved.
    """
    name_index = LookupTable.of(
        _explode_deletion_variants(names, "name", max_distance),
        "_variant",
        lengths=collect_set(F.length("name")),
    )
    length_offsets = range(-max_distance, max_distance + 1)
    candidate_lengths = {
        length + offset
        for length in name_index.measures["lengths"]
        for offset in length_offsets
    }
    candidate_terms = terms.where(F.length("term").isin(*candidate_lengths))
    pairs = name_index.join(
        _explode_deletion_variants(
            spread(candidate_terms, "term"), "term", max_distance
        ),
        "inner",
    ).drop("_variant")
    return pairs.withColumn(
        "distance", levenshtein("term", "name", max_distance)
    ).where("distance >= 0")


def _gap_digests(terms: DataFrame) -> DataFrame:
    """Hash the prefix and suffix around each edit position (``gap``) of each ``node``, in time linear in term length.

    Even positions lie between characters and odd ones cover a character. Prefix characters are hashed with their
    offset from the start, suffix characters with their offset from the end, and the hashes are combined with XOR.
    """
    char_arrays = terms.repartition(
        get_shuffle_parallelism(terms.sparkSession), "node"
    ).selectExpr("node", "split(term, '') AS letters")
    chars = char_arrays.selectExpr(
        "node", "size(letters) AS size", "posexplode_outer(letters) AS (index, letter)"
    )
    char_hashes = chars.selectExpr(
        "*",
        "xxhash64(index, letter) AS front",
        "xxhash64(index - size, letter) AS back",
    )
    running_window = "OVER (PARTITION BY node ORDER BY index ROWS UNBOUNDED PRECEDING)"
    context_hashes = char_hashes.selectExpr(
        "*",
        f"bit_xor(front ^ back) {running_window} ^ front ^ bit_xor(back) OVER (PARTITION BY node) AS others",
    )
    gap_before = "2 * index, others ^ back"
    gap_at = "2 * index + 1, others"
    gap_after = "2 * index + 2, others ^ front"
    gaps = context_hashes.selectExpr(
        "node",
        "index",
        f"stack(3, {gap_before}, {gap_at}, {gap_after}) AS (gap, digest)",
    )
    return gaps.where("gap = 0 OR gap > 2 * index").drop("index")


def find_one_edit_edges(terms: DataFrame) -> DataFrame:
    """Return ``node, neighbour`` edges that connect distinct ``node, term`` rows at edit distance 1.

    Two terms are one edit apart if and only if they share a prefix and suffix around at most one character.
    Linking each such group to its minimum node gives the same connected components as linking every pair.
    """
    # Nearly all groups are singletons. Filtering them out by hash keeps the strings out of the large shuffle.
    group_size = count("*").over(Window.partitionBy("digest"))
    shared_digests = (
        _gap_digests(terms).withColumn("members", group_size).where("members > 1")
    )

    affixes = shared_digests.join(terms, "node").selectExpr(
        "node",
        "left(term, gap DIV 2) AS beginning",
        "substring(term, (gap + 1) DIV 2 + 1) AS ending",
    )
    edges = affixes.select(
        "node",
        F.min("node")
        .over(Window.partitionBy("beginning", "ending"))
        .alias("neighbour"),
    )
    return edges.where("node <> neighbour")
