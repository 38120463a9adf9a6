"""Remove lines within a few word edits of an earlier line in the corpus, using a deletion-neighbourhood join.

Exact duplicates are grouped first. Each distinct line that may have a near duplicate then emits all its variants with
up to k words deleted, as hashed join keys. Lines that share a variant are joined, their edit distance is verified on
the actual words, and the later line is dropped. A variant is paired only with the earliest lines it matches within the
edit limit, so the number of pairs grows linearly rather than quadratically, even for a million lines from one template.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    first,
    inline_outer,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from placetag.llm.batches import balanced_slices, flatten_bytes, lengths_to_offsets
from placetag.llm.documents import (
    KEY_TYPE,
    attach,
    document_key,
    bind_once,
    read_documents,
    text_bytes,
)
from placetag.llm.neighbourhoods import (
    anchors,
    deletion_variants,
    is_within_edit_distance,
)
from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint_to_parquet

MAX_EDITS = 1
MIN_WORDS = 5

# The position of a line. Positions sort in corpus order.
_POSITION_SCHEMA = f"place struct<document: {KEY_TYPE}, line_no: int>"

# Approximate bytes of input text, or number of variants, per output batch.
_RUN_BYTES, _RUN_VARIANTS = 1 << 22, 1 << 17


def _compute_line_signatures(
    batches: Iterator[pa.RecordBatch], max_edits: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position, 128-bit digest and anchor hashes of each non-blank line."""
    for batch in batches:
        for chunk in balanced_slices(flatten_bytes(batch["text"])[1], _RUN_BYTES):
            row_indices = []
            line_numbers = []
            digests = []
            anchor_hashes = []
            for row_index, text in enumerate(
                batch["text"][chunk].to_pylist(), chunk.start
            ):
                for line_no, words in enumerate(map(bytes.split, text.split(b"\n"))):
                    if words:
                        row_indices.append(row_index)
                        line_numbers.append(line_no)
                        digests.append(xxh3_128_digest(b" ".join(words)))
                        anchor_hashes.append(
                            [*anchors(words, max_edits, min_words - max_edits)]
                        )
            position_fields = [
                batch["document"].take(pa.array(row_indices, pa.int32())),
                pa.array(line_numbers, pa.int32()),
            ]
            yield pa.record_batch(
                {
                    "place": pa.StructArray.from_arrays(
                        position_fields, ["document", "line_no"]
                    ),
                    "digest": pa.array(digests, pa.binary()),
                    "anchors": pa.array(anchor_hashes, pa.list_(pa.uint64())).view(
                        pa.list_(pa.int64())
                    ),
                }
            )


def _emit_variants(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        positions: pa.Array, buffer: list[tuple[int, np.ndarray, np.ndarray]]
    ) -> pa.RecordBatch:
        row_indices, hashes, gaps = zip(*buffer)
        counts, widths = zip(*(codes.shape for codes in gaps))
        offsets = lengths_to_offsets(np.repeat(widths, counts)).astype(np.int32)
        return pa.record_batch(
            {
                "place": positions.take(np.repeat(row_indices, counts)),
                "variant": np.concatenate(hashes).view(np.int64),
                "gaps": pa.ListArray.from_arrays(
                    offsets, np.concatenate(gaps, axis=None)
                ),
            }
        )

    for batch in batches:
        buffer, n_buffered = [], 0
        for row_index, line in enumerate(batch["line"]):
            for hashes, gaps in deletion_variants(line.as_py().split(), max_edits):
                if n_buffered >= _RUN_VARIANTS:
                    yield build_batch(batch["place"], buffer)
                    buffer, n_buffered = [], 0
                buffer.append((row_index, hashes, gaps))
                n_buffered += len(hashes)
        if buffer:
            yield build_batch(batch["place"], buffer)


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs more than once."""
    duplicate_keys = LookupTable.of(df.groupBy(key).count().where("count > 1"), key)
    return duplicate_keys.join(df, "semi", usage=duplicate_keys.table)


def _find_candidate_lines(documents: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return ``place, line`` for the distinct lines that share an anchor with another line.

    Most lines in a corpus share no anchor and therefore cannot have a near duplicate.
    """
    shared_anchors = _filter_duplicate_keys(
        distinct_lines.select("place", explode("anchors").alias("anchor")), "anchor"
    )
    line_numbers = shared_anchors.groupBy("place.document").agg(
        collect_set("place.line_no").alias("wanted")
    )
    texts = attach(
        documents.select(document_key().alias("document"), "text"),
        col("document"),
        line_numbers,
        "inner",
    )
    selected_lines = bind_once(
        split("text", "\n"),
        lambda lines: transform(
            "wanted", lambda i: struct(i.alias("line_no"), lines[i].alias("line"))
        ),
    )
    lines = texts.select("document", inline_outer(selected_lines))
    return lines.select(
        struct("document", "line_no").alias("place"), col("line").cast("binary")
    ).distinct()


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the ``place`` and ``earliest`` match of each distinct line with an earlier near duplicate.

    Only lines with at least ``min_words`` words are returned.
    """
    emit = partial(_emit_variants, max_edits=max_edits)
    variants = checkpoint_to_parquet(
        _filter_duplicate_keys(
            candidates.mapInArrow(
                emit, f"{_POSITION_SCHEMA}, variant long, gaps array<int>"
            ),
            "variant",
        )
    )

    # The join key is a variant plus a subset of its gaps that two lines might share. Keeping only the earliest
    # line per gap count leaves at most k + 1 lookup rows per key.
    subsets = variants.withColumn(
        "subset", expr("explode(sequence(0, shiftleft(1, size(gaps)) - 1))")
    )
    keyed = subsets.selectExpr(
        "place",
        "xxhash64(variant, filter(gaps, (gap, at) -> getbit(subset, at) = 1)) AS key",
        "size(gaps) AS n_gaps",
        "size(gaps) - bit_count(subset) AS n_unshared",
    )
    earliest_lines = keyed.groupBy("key", col("n_gaps").alias("its_gaps")).agg(
        F.min("place").alias("earliest")
    )
    join_condition = expr(f"earliest < place AND n_unshared + its_gaps <= {max_edits}")
    pairs = LookupTable.of(earliest_lines, "key").join(
        keyed, "inner", where=join_condition
    )
    pairs = checkpoint_to_parquet(pairs.select("place", "earliest").distinct())

    @arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, others: pa.Array) -> pa.Array:
        tokenized_pairs = zip(
            map(bytes.split, lines.to_pylist()), map(bytes.split, others.to_pylist())
        )
        matches = [
            len(line) >= min_words and is_within_edit_distance(line, other, max_edits)
            for line, other in tokenized_pairs
        ]
        return pa.array(matches, pa.bool_())

    originals = candidates.toDF("earliest", "original").join(
        pairs.select("earliest").distinct(), "earliest", "semi"
    )
    line_pairs = (
        LookupTable.of(originals, "earliest")
        .join(pairs, "inner")
        .join(candidates, "place")
    )
    return (
        line_pairs.where(is_near_duplicate("line", "original"))
        .groupBy("place")
        .agg(F.min("earliest").alias("earliest"))
    )


def find_duplicate_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return ``place, earliest, exact`` for each line within ``max_edits`` word edits of an earlier line.

    ``place`` and ``earliest`` identify the line and its earliest match by document key and zero-based line number.
    Lines are ordered by document id, nulls first, then by line number. They are split on line feeds and compared as
    word sequences. Lines with fewer than ``min_words`` words are reported only as exact duplicates, and blank lines
    are ignored. The earlier line counts as a match even if it is below ``min_words`` or is itself a duplicate. Rows
    with the same id and text are treated as one document.

    A line of n words has about ``n ** max_edits`` variants, so limits above one are only practical for short lines.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    compute_signatures = partial(
        _compute_line_signatures, max_edits=max_edits, min_words=min_words
    )
    texts = documents.select(
        document_key().alias("document"), text_bytes().alias("text")
    )
    lines = checkpoint_to_parquet(
        texts.mapInArrow(
            compute_signatures,
            f"{_POSITION_SCHEMA}, digest binary, anchors array<long>",
        )
    )
    aggregations = (
        F.min("place").alias("place"),
        count("*").alias("copies"),
        first("anchors").alias("anchors"),
    )
    distinct_lines = checkpoint_to_parquet(lines.groupBy("digest").agg(*aggregations))

    duplicate_digests = LookupTable.of(
        distinct_lines.where("copies > 1").selectExpr(
            "digest", "copies", "place AS earliest"
        ),
        "digest",
    )
    digest_counts = duplicate_digests.table.select("digest", "copies")
    exact_duplicates = duplicate_digests.join(
        lines, "inner", where=expr("earliest < place"), usage=digest_counts
    ).select("place", "earliest")
    near_duplicates = _find_near_duplicate_lines(
        checkpoint_to_parquet(_find_candidate_lines(documents, distinct_lines)),
        max_edits,
        min_words,
    )
    return exact_duplicates.withColumn("exact", lit(True)).union(
        near_duplicates.withColumn("exact", lit(False))
    )


def drop_duplicate_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines` from ``text``.

    Adds their line numbers as ``removed_lines`` and the near-duplicate count as ``n_near_lines``. All rows and other
    columns are preserved; a text becomes empty if all its lines are removed. Null and empty texts are unchanged, and
    duplicate rows get the same result.
    """
    removals = (
        find_duplicate_lines(documents, max_edits, min_words)
        .groupBy("place.document")
        .agg(
            sort_array(collect_list("place.line_no")).alias("removed_lines"),
            count_if(~col("exact")).alias("n_near_lines"),
        )
    )
    remaining_lines = bind_once(
        split("text", "\n"),
        lambda lines: transform(
            array_except(sequence(lit(0), size(lines) - 1), "removed_lines"),
            lambda i: lines[i],
        ),
    )
    return attach(documents, document_key(), removals).withColumns(
        {
            "text": when(isnull("removed_lines"), col("text")).otherwise(
                concat_ws("\n", remaining_lines)
            ),
            "removed_lines": coalesce("removed_lines", array()),
            "n_near_lines": coalesce("n_near_lines", lit(0)),
        }
    )


def dedupe_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines within one word edit of an earlier line and return each document with its removal statistics."""
    return drop_duplicate_lines(read_documents(spark, sf_dir)).select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_near_lines",
        "removed_lines",
    )
