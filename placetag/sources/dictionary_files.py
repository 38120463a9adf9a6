"""Readers and writers for dictionary, city alias and country list files.

Each dictionary is stored as ``<dictionary>.csv`` with a header and three columns: a row index, ``name`` and
``mapped_data``. Resolvers need no other columns. If the index is missing, rows are numbered in file order.
"""

from __future__ import annotations

import csv
import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StructType

from placetag.functions.names import distinct_name
from placetag.model import DICTIONARIES, GAZETTEER_SCHEMA
from placetag.session import create_small_df
from placetag.sources.csv_files import LOSSLESS_READ, NULL_MARKER
from placetag.sources.named_files import (
    assemble_files,
    format_csv_line,
    build_csv_parts_writer,
    write_single_file,
)
from placetag.sources.storage import Storage

log = logging.getLogger(__name__)

ALIAS_FILE = "cityAlias2city.csv"
CLEAN_ALIAS_HEADER = "city alias clean"

_FILE_COLUMNS = ("ord", "name", "mapped_data")

# Column names that this library and pandas use for the row index.
UNNAMED_INDEX = "Unnamed: 0"
_INDEX_HEADERS = ("ord", "", UNNAMED_INDEX)


def csv_file_names(spark: SparkSession, folder: str) -> list[str]:
    """List the CSV file names in a folder, which must exist."""
    storage = Storage(spark)
    if not storage.exists(folder):
        raise FileNotFoundError(folder)
    return [
        entry.name for entry in storage.entries(folder) if entry.name.endswith(".csv")
    ]


def decoded_file_name(path_column: str) -> Column:
    """Extract the URL-decoded file name from a path reported by a file scan."""
    return url_decode(
        replace(substring_index(path_column, "/", -1), lit("+"), lit("%2B"))
    )


def _entry_positions(header: Sequence[str]) -> tuple[int, int] | None:
    """Return the key and value column positions. Alias tables use other names, but are always (index, key, value)."""
    if {"name", "mapped_data"} <= set(header):
        return header.index("name"), header.index("mapped_data")
    return (1, 2) if len(header) == 3 and header[0] in _INDEX_HEADERS else None


def _scan_files_with_header(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str]
) -> DataFrame:
    """Read dictionary files that share a header."""
    schema = StructType()
    for name in header:
        schema.add(distinct_name(name or NULL_MARKER, schema.names), "string")
    df = (
        spark.read.schema(schema)
        .options(**LOSSLESS_READ)
        .csv(list(paths), header=True, multiLine=True)
    )
    row_index = (
        df[0].cast("long")
        if header[0] in _INDEX_HEADERS
        else monotonically_increasing_id()
    )
    dictionary = regexp_replace(
        decoded_file_name("_metadata.file_name"), r"\.csv\z", ""
    )
    key_pos, value_pos = _entry_positions(header)
    return df.select(dictionary, row_index, df[key_pos], df[value_pos]).toDF(
        "dictionary", *_FILE_COLUMNS
    )


def scan_gazetteer(
    spark: SparkSession, folder: str, dictionaries: Sequence[str] | None = None
) -> DataFrame:
    """Read the requested dictionaries, which must exist, into one gazetteer. Defaults to all in the folder.

    A file without key and value columns raises an error if it was requested or a resolver uses it, and is
    skipped otherwise.
    """
    storage = Storage(spark)
    paths_by_header = defaultdict(list)
    available = (
        [name.removesuffix(".csv") for name in csv_file_names(spark, folder)]
        if dictionaries is None
        else []
    )
    for name in dictionaries or available:
        path = f"{folder}/{name}.csv"
        if not storage.exists(path):
            raise FileNotFoundError(path)
        header = tuple(next(csv.reader([storage.first_line(path)]))) or _FILE_COLUMNS
        if _entry_positions(header):
            paths_by_header[header].append(path)
        elif name in (dictionaries or DICTIONARIES):
            raise ValueError(f"{path} lacks the columns name and mapped_data")
        else:
            log.info("%s holds no dictionary", path)
    dfs = [
        _scan_files_with_header(spark, paths, header)
        for header, paths in paths_by_header.items()
    ]
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else create_small_df(spark, [], GAZETTEER_SCHEMA)
    )


def _file_name(dictionary: str) -> str:
    if "/" in dictionary:
        raise ValueError(f"{dictionary!r} cannot be the name of a file")
    return f"{dictionary}.csv"


def write_gazetteer(
    gazetteer_df: DataFrame,
    folder: str,
    dictionaries: Sequence[str],
    subfolders: Sequence[str] = (".",),
    subfolder_col: Column | None = None,
) -> None:
    """Overwrite the file for each of ``dictionaries``. Empty ones get a header-only file, clearing stale entries.

    To write several gazetteers in one pass, list their ``subfolders`` and route rows to them with ``subfolder_col``.
    """
    target_files = {
        f"{parent}/{_file_name(name)}" for parent in subfolders for name in dictionaries
    }
    parent = lit(".") if subfolder_col is None else subfolder_col
    df = gazetteer_df.select(
        format_string("%s/%s.csv", parent, "dictionary").alias("file"), *_FILE_COLUMNS
    )
    df = (
        df.where(col("file").isin(*target_files))
        .hint("rebalance", "file")
        .sortWithinPartitions("file", "ord")
    )
    writer = build_csv_parts_writer(df, col("file"), drop=["file"])
    headers = dict.fromkeys(target_files, format_csv_line(_FILE_COLUMNS))
    assemble_files(gazetteer_df.sparkSession, folder, [writer], headers)


def scan_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Read the city alias file using its header. Without an ``ord`` column, rows are numbered in file order."""
    df = spark.read.options(**LOSSLESS_READ).csv(path, header=True, multiLine=True)
    row_index = (
        col("ord").cast("long")
        if "ord" in df.columns
        else monotonically_increasing_id()
    )
    return df.select(
        row_index.alias("ord"),
        "city_alias",
        col(CLEAN_ALIAS_HEADER).alias("city_alias_clean"),
        "city",
    )


def write_aliases(aliases_df: DataFrame, folder: str) -> None:
    """Overwrite the city alias file in a dictionary folder."""
    output_df = aliases_df.select(
        "ord", "city_alias", col("city_alias_clean").alias(CLEAN_ALIAS_HEADER), "city"
    )
    write_single_file(output_df, f"{folder}/{ALIAS_FILE}")


def scan_country_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless file with one country per line as a list named after the file."""
    list_name = path.rstrip("/").rpartition("/")[2].rsplit(".", 1)[0]
    return spark.read.text(path).select(
        lit(list_name).alias("list_name"), col("value").alias("country")
    )


def scan_country_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a folder as a country list."""
    dfs = [
        scan_country_list(spark, entry.path) for entry in Storage(spark).entries(folder)
    ]
    if not dfs:
        raise FileNotFoundError(f"No country lists in {folder}")
    return reduce(DataFrame.union, dfs)
