"""Parse CSV lines into records and fields, using multiple tasks per file.

A ``lines`` DataFrame has the columns ``file_path, block, line_no, line_text``. A block is a bounded chunk of
one file, and ``block, line_no`` orders the lines within a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    expr,
    get,
    lit,
    row_number,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from placetag.functions.csv_fields import (
    unquote_field,
    is_well_formed,
    quote_parity,
    split_raw_fields,
)
from placetag.operators.lookup import LookupTable

OK, RAGGED, BROKEN = "ok", "ragged", "broken"


def build_header_lookup(first_lines: DataFrame) -> LookupTable:
    """Build a lookup from ``file_path, header`` rows, splitting each header on commas into ``names``."""
    return LookupTable.of(
        first_lines.withColumn("names", split("header", ",")), "file_path"
    )


def _sum_preceding(column: Column | str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_path").orderBy("block")


def _block_window() -> WindowSpec:
    return Window.partitionBy("file_path", "block").orderBy("line_no")


def join_continued_lines(
    lines: DataFrame, headers: LookupTable | None = None, line_sep: str = "\n"
) -> DataFrame:
    """Return ``file_path, block, line_no, record``, joining the lines of quoted multiline records with ``line_sep``.

    A line with an odd number of quotes opens or closes a multiline record. The running count of such lines
    determines whether a line is inside one, and is computed as a count within the block plus an offset for
    earlier blocks. No task needs more of a file than one block, or one record if that is longer.

    If ``headers`` is given, only its files are read, and each file's first line and its quotes are ignored.
    """
    lines = lines.withColumn("turn", quote_parity("line_text"))
    blocks = lines.groupBy("file_path", "block").agg(F.sum("turn").alias("turns"))
    quote_offset = _sum_preceding("turns", _file_window())
    lines_to_skip = lit(0)
    if headers is not None:
        blocks = headers.join(blocks, "inner", hot_keys=False)
        quote_offset = quote_offset - quote_parity("header")
        lines_to_skip = (row_number().over(_file_window()) == 1).cast("int")
    blocks = blocks.select(
        "file_path",
        "block",
        quote_offset.alias("carried"),
        lines_to_skip.alias("skipped"),
    )

    with_counts = lines.withColumns(
        {
            "in_block": _sum_preceding("turn", _block_window()),
            "nth": row_number().over(_block_window()),
        }
    )
    with_counts = with_counts.join(blocks, ["file_path", "block"]).where(
        "nth > skipped"
    )
    with_counts = with_counts.withColumn("before", expr("carried + in_block"))

    is_single_line = expr("turn = 0 AND before % 2 = 0")
    single_line_df = with_counts.where(is_single_line).selectExpr(
        "file_path", "block", "line_no", "line_text AS record"
    )
    sorted_parts = expr(
        "sort_array(collect_list(struct(block, line_no, line_text))) AS parts"
    )
    multiline_df = (
        with_counts.where(~is_single_line)
        .groupBy("file_path", expr("before DIV 2"))
        .agg(sorted_parts)
    )
    first_line = col("parts")[0]
    record = array_join("parts.line_text", line_sep)
    return single_line_df.union(
        multiline_df.select("file_path", first_line.block, first_line.line_no, record)
    )


def number_records(records: DataFrame) -> DataFrame:
    """Number the output of `join_continued_lines` from zero per file, returning ``file_path, row_no, record``."""
    block_offsets = (
        records.groupBy("file_path", "block")
        .count()
        .withColumn("earlier", _sum_preceding("count", _file_window()))
    )
    numbered = records.withColumn("nth", row_number().over(_block_window())).join(
        block_offsets, ["file_path", "block"]
    )
    return numbered.selectExpr("file_path", "earlier + nth - 1 AS row_no", "record")


def extract_data_records(
    lines: DataFrame, headers: LookupTable, multiline: bool
) -> DataFrame:
    """Join the records of each file in ``headers`` to its header, dropping blank records and repeated headers."""
    records = (
        join_continued_lines(lines, headers)
        if multiline
        else lines.withColumnRenamed("line_text", "record")
    )
    non_blank = records.select("file_path", "record").where("trim(record) <> ''")
    return headers.join(non_blank, "inner", where=expr("record <> header"))


def parse_records(
    lines: DataFrame,
    headers: LookupTable,
    fields: Sequence[str],
    multiline: bool = False,
) -> DataFrame:
    """Parse ``fields`` from each record using its file's header.

    Returns ``file_path, header, status``, the requested fields and ``raw_line``. The status is ``broken``
    if the quoting is invalid, in which case the fields are null and ``raw_line`` holds the record. It is
    ``ragged`` if the field count differs from the header's. Missing or empty fields are null. With
    ``multiline``, quoted fields may contain line breaks and a quoted empty field remains an empty string.
    """
    tokenized = extract_data_records(lines, headers, multiline).withColumn(
        "raw", split_raw_fields("record")
    )
    values = transform(
        "raw", lambda raw_field: unquote_field(raw_field, keep_quoted_empty=multiline)
    )
    validated = tokenized.withColumn(
        "values", when(is_well_formed(col("record"), "raw"), values)
    )
    is_malformed = col("values").isNull()
    return validated.select(
        "file_path",
        "header",
        when(is_malformed, BROKEN)
        .when(size("values") != size("names"), RAGGED)
        .otherwise(OK)
        .alias("status"),
        *(
            get("values", array_position("names", name).cast("int") - 1).alias(name)
            for name in fields
        ),
        when(is_malformed, col("record")).alias("raw_line"),
    )
