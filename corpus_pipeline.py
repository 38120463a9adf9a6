"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return only the columns of the documents table. See the docstring of each stage's operator for how it handles nulls,
empty texts, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from placetag.llm.documents import WORD, read_documents
from placetag.llm.line_dedup import drop_duplicate_lines
from placetag.llm.mixing import assign_cyclic_weights, mix_sources
from placetag.llm.packing import assign_bins
from placetag.llm.quality import filter_by_quality
from placetag.llm.simhash import drop_near_duplicates
from placetag.session import build_session, new_work_folder
from placetag.sources.storage import Storage
from placetag.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return filter_by_quality(docs.select(COLUMNS))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and update ``n_chars``. Drop a document if the removal leaves it with no words."""
    deduped_df = drop_duplicate_lines(docs.select(COLUMNS))
    is_changed = size("removed_lines") > 0
    updated_df = deduped_df.withColumn(
        "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
    )
    return updated_df.where(~is_changed | col("text").rlike(WORD)).select(COLUMNS)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each cluster linked by a SimHash Hamming distance of at most 3."""
    return drop_near_duplicates(docs.select(COLUMNS))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match source weights that cycle through 5, 2 and 1."""
    return mix_sources(docs.select(COLUMNS), assign_cyclic_weights(docs))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Copies created by source mixing never share a sequence."""
    return assign_bins(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def _register_input_path(
    storage: Storage, output_folder: str, documents_path: str
) -> None:
    """Record the input path and size in a marker file, so a run on different input cannot reuse these results."""
    marker_path = f"{output_folder}/_input"
    fingerprint = f"{storage.qualified(documents_path)} {storage.size(documents_path)}"
    if not storage.exists(marker_path):
        storage.write_text(marker_path, fingerprint)
    elif storage.read_text(marker_path) != fingerprint:
        raise ValueError(f"{output_folder} holds a run for other documents")


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the last one.

    Each stage's output is written as Parquet under its name in ``output_folder`` (by default a new work folder) and
    read back for the next stage. An interrupted run resumes at its first incomplete stage.
    """
    storage = Storage(spark)
    output_folder = output_folder or new_work_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    _register_input_path(storage, output_folder, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        if not storage.exists(f"{output_folder}/{name}"):
            with storage.staging(output_folder) as staging:
                stage(spark, docs, sf_dir).write.parquet(f"{staging}/{name}")
                storage.move(f"{staging}/{name}", f"{output_folder}/{name}")
        docs = spark.read.parquet(f"{output_folder}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mix and pack a table of documents."
    )
    parser.add_argument("tables_folder", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_folder",
        help="gets one Parquet table per stage; finished stages are not run again",
    )
    args = parser.parse_args()
    run(build_session(), args.tables_folder, args.output_folder)


if __name__ == "__main__":
    main()
