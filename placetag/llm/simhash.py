"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated first, so any number of copies becomes one
graph node. `find_hamming_edges` links the distinct fingerprints, and each connected component forms a group.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, isnotnull, when
from xxhash import xxh64_intdigest

from placetag.llm.documents import (
    document_key,
    apply_dedup_decisions,
    read_documents,
    text_bytes,
)
from placetag.llm.hamming import BITS, find_hamming_edges
from placetag.operators.graph import connected_components
from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Maximum number of shingles hashed at a time for a long text.
_CHUNK_SHINGLES = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint whose bits are those set in over half the word shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text with too few words is a single shingle; one with none returns zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(BITS, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _CHUNK_SHINGLES), np.uint64)):
        votes += 2 * np.unpackbits(chunk.view(np.uint8)).reshape(-1, BITS).sum(
            axis=0, dtype=np.int32
        ) - len(chunk)
    return int(np.packbits(votes > 0).view(np.int64)[0])


def _fingerprint(shingle_words: int) -> Column:
    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprint(text_bytes())


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    **options: int,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint``, smallest key in its group (``keeper``) and ``group_size``.

    A group is a connected component whose edges have Hamming distance at most ``max_distance``. Null, empty and
    blank texts have fingerprint zero and are grouped normally. A row with a null id is the ``keeper`` only if all
    ids in its group are null, and duplicate rows get the same result. Other columns are ignored, and empty input
    returns no rows. ``options`` are passed to `find_hamming_edges`.
    """
    fingerprints = checkpoint_to_parquet(
        documents.select(
            document_key().alias("document"),
            _fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    edges = find_hamming_edges(
        checkpoint_to_parquet(fingerprints.select("fingerprint").distinct()),
        max_distance,
        **options,
    )
    component_lookup = LookupTable.of(connected_components(edges), "node")

    group_id = coalesce("component", "fingerprint").alias("group")
    members = checkpoint_to_parquet(
        component_lookup.join(fingerprints, on=["fingerprint"]).select(
            "document", "fingerprint", group_id
        )
    )
    canonical_key = coalesce(
        F.min(when(isnotnull("document.doc_id"), col("document"))), F.min("document")
    )
    groups = members.groupBy("group").agg(
        canonical_key.alias("keeper"), count("*").alias("group_size")
    )
    return (
        LookupTable.of(groups.where("group_size > 1"), "group")
        .join(members)
        .selectExpr(
            "document",
            "fingerprint",
            "coalesce(keeper, document) AS keeper",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep only the row with the smallest id in each `find_near_duplicate_groups` group, with all its columns.

    If several rows share that row's id and text, an arbitrary one is kept.
    """
    duplicates = find_near_duplicate_groups(documents, **options).where(
        "group_size > 1"
    )
    return apply_dedup_decisions(
        documents,
        document_key(),
        duplicates.selectExpr("document", "document = keeper"),
    )


def find_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint, and the smallest id and size of its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, sf_dir)).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "keeper.doc_id AS component_id",
        "group_size",
    )
