"""Access to a study's Parquet tables, which are stored in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetag import model

SCHEMAS = {
    "messages": model.MESSAGES_SCHEMA,
    "dump_lines": model.DUMP_LINES_SCHEMA,
    "location_labels": model.LABELS_SCHEMA,
    "gazetteer": model.GAZETTEER_SCHEMA,
    "city_aliases": model.ALIASES_SCHEMA,
    "country_lists": model.COUNTRY_LISTS_SCHEMA,
    "city_register": model.REGISTER_SCHEMA,
    "gazetteer_edits": model.EDITS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
