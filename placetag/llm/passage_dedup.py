"""Remove long duplicate passages using suffix arrays.

Duplicates are defined as in Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022. The corpus
is added in batches to a `SuffixIndex`, which finds matching suffixes. Only the text around those suffixes is read
again, to extend the matches to their exact boundaries.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from placetag.llm.documents import (
    attach,
    document_key,
    read_documents,
    text_bytes,
    unique_column_name,
)
from placetag.llm.suffix_index import SuffixIndex
from placetag.llm.suffix_matches import find_unique_windows
from placetag.llm.suffixes import extract_segments
from placetag.session import checkpoint_to_parquet

MIN_BYTES = 200
SORT_DEPTH = 32
GROUP_SIZE = 4096


def _merge_covered_ranges(ranges: DataFrame, widen: int = 0) -> DataFrame:
    """Sum each ``document``'s ``start, end, sign`` rows into maximal ``ranges``, extending each end by ``widen``.

    The sum must be zero or one at every offset. Opposite boundaries cancel out before the rest are collected, so a
    long duplicate span needs only two offsets, however fragmented the input is.
    """
    keyed = ranges.withColumn("document", struct("doc_id", "text_hash"))
    boundaries = keyed.selectExpr(
        "document", "stack(2, start, sign, end, -sign) AS (at, step)"
    )
    deltas = (
        boundaries.groupBy("document", "at")
        .agg(F.sum("step").alias("step"))
        .where("step <> 0")
    )
    window_spec = Window.partitionBy("document").orderBy("at")
    offset = col("at")
    is_start = col("step") > 0
    gap = when(is_start, offset - lag(offset).over(window_spec)).otherwise(
        lead(offset).over(window_spec) - offset
    )
    outer_boundaries = deltas.withColumn("gap", gap).where(
        isnull("gap") | (col("gap") > widen)
    )
    endpoints = outer_boundaries.groupBy("document").agg(
        sort_array(collect_list(when(is_start, offset))).alias("start"),
        sort_array(collect_list(when(~is_start, offset + widen))).alias("end"),
    )
    return endpoints.select("document", arrays_zip("start", "end").alias("ranges"))


def extend_matches(
    documents: DataFrame,
    matches: DataFrame,
    min_bytes: int = MIN_BYTES,
    depth: int = SORT_DEPTH,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Extend suffix matches into the exact spans described in `find_duplicate_spans`.

    ``documents`` are the documents in a `SuffixIndex`, and ``matches`` is everything its ``add`` has returned so far.
    """
    windows = matches.selectExpr(
        "doc_id", "text_hash", "first AS start", "first + n_windows AS end", "1 AS sign"
    )
    candidates = checkpoint_to_parquet(_merge_covered_ranges(windows.distinct()))

    candidate_docs = attach(
        documents.select("doc_id", "text"), document_key(), candidates, "inner"
    )
    unique_windows = find_unique_windows(
        extract_segments(candidate_docs, col("ranges"), min_bytes),
        min_bytes,
        depth,
        group_size,
    )
    candidate_ranges = candidates.select(
        "document.*", inline("ranges"), lit(1).alias("sign")
    )
    spans = _merge_covered_ranges(
        candidate_ranges.union(unique_windows.withColumn("sign", lit(-1))),
        widen=min_bytes - 1,
    )
    return spans.withColumnRenamed("ranges", "removed")


def find_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    batches: int = 4,
    batch_by: str = "doc_id",
    depth: int = SORT_DEPTH,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return ``document, removed``: the maximal byte spans covered by duplicate substrings of length ``min_bytes``.

    Texts are encoded as UTF-8, and each span has a zero-based ``start`` and an exclusive ``end``. A substring may recur
    in another document or the same one, even overlapping itself, but never crosses documents. Every occurrence counts,
    and duplicate rows count as copies of each other. Documents with no duplicate spans are omitted.

    Rows are split into ``batches`` by a hash of the ``batch_by`` column. Use a partition column so that each batch
    reads only its own files. The result does not depend on batching, the sort ``depth`` or ``group_size``.
    """
    depth = min(depth, min_bytes)
    batch_id = pmod(xxhash64(batch_by), batches)
    with SuffixIndex(documents.sparkSession, min_bytes, depth) as index:
        matches = reduce(
            DataFrame.union,
            [index.add(documents.where(batch_id == i)) for i in range(batches)],
        )
    return extend_matches(documents, matches, min_bytes, depth, group_size)


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove each document's ``spans`` from ``text``. Add them as ``removed`` and the remainder as ``kept_bytes``.

    A span boundary may split a multi-byte character; its remaining bytes appear in ``kept_bytes`` but not in ``text``.
    Null and empty texts are unchanged and have empty ``kept_bytes``. All rows and other columns are preserved, and
    empty input returns no rows.
    """

    def strip_spans(
        text: bytes | None, removed: list[dict] | None
    ) -> tuple[str, bytes] | None:
        if removed is None:
            return None
        boundaries = [
            0,
            *(span[field] for span in removed for field in ("start", "end")),
            len(text),
        ]
        segments = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        return "".join(
            segment.decode(errors="ignore") for segment in segments
        ), b"".join(segments)

    @arrow_udf("text string, bytes binary")
    def strip_spans_udf(texts: pa.Array, removed: pa.Array) -> pa.Array:
        rows = (
            strip_spans(text.as_py(), doc_spans.as_py())
            for text, doc_spans in zip(texts, removed)
        )
        return pa.array(
            rows,
            pa.struct({"text": pa.string(), "bytes": pa.binary()}),
            size=len(texts),
        )

    # Texts with no spans to remove stay in the JVM; the UDF receives null instead.
    result_col = unique_column_name(documents, "rest")
    joined = attach(documents, document_key(), spans)
    joined = joined.withColumn(
        result_col, strip_spans_udf(when(isnotnull("removed"), text_bytes()), "removed")
    )
    output_cols = {
        "text": coalesce(f"{result_col}.text", "text"),
        "removed": coalesce("removed", array()),
        "kept_bytes": coalesce(f"{result_col}.bytes", text_bytes()),
    }
    return joined.withColumns(output_cols).drop(result_col)


def drop_duplicate_passages(documents: DataFrame, **options: int | str) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans`. See `remove_spans` for added columns and edge cases."""
    return remove_spans(documents, find_duplicate_spans(documents, **options))


def dedupe_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document byte and span counts for duplicates of 200 bytes or more, and the SHA-256 of the rest."""
    n_removed = expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return drop_duplicate_passages(read_documents(spark, sf_dir)).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
