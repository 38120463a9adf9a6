"""Filter and normalise folders of dictionary files with arbitrary schemas.

These jobs operate on raw CSV records, preserving each file's header, columns, quoting and row order.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    get,
    isnull,
    lit,
    lower,
    raise_error,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)

from placetag.functions.csv_fields import (
    unquote_field,
    is_well_formed,
    split_raw_fields,
    parse_text_fields,
)
from placetag.operators.gazetteer import (
    ALIAS_MARKER,
    filter_by_exact_countries,
    filter_lines,
)
from placetag.operators.records import number_records
from placetag.session import checkpoint
from placetag.sources.csv_files import read_records
from placetag.sources.dictionary_files import (
    ALIAS_FILE,
    UNNAMED_INDEX,
    csv_file_names,
    decoded_file_name,
    scan_country_list,
    scan_gazetteer,
)
from placetag.sources.named_files import assemble_files, build_ordered_parts_writer
from placetag.sources.storage import Storage


@dataclass(frozen=True)
class DictionaryFolder:
    """A folder of CSV files: header lines keyed by file name, and data records as ``file, row_no, record`` rows."""

    headers: Mapping[str, str]
    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> DictionaryFolder:
        """Read every CSV file in a folder. Rows are numbered from 1, and invalid quoting raises an error."""
        paths = {name: f"{folder}/{name}" for name in csv_file_names(spark, folder)}
        headers = (
            line.rstrip("\r\n") for line in Storage(spark).first_lines(paths.values())
        )
        record = regexp_replace("record", r"\r\z", "")
        quoting_error = raise_error(
            format_string("Invalid quoting in row %d of %s", "row_no", "file_path")
        )
        records = (
            number_records(read_records(spark, list(paths.values())))
            .where("row_no > 0")
            .select(
                decoded_file_name("file_path").alias("file"),
                "row_no",
                when(is_well_formed(record, split_raw_fields(record)), record)
                .otherwise(quoting_error)
                .alias("record"),
            )
        )
        return cls(dict(zip(paths, headers)), checkpoint(records).where("record <> ''"))

    def write(self, folder: str) -> None:
        """Overwrite the files in a folder. Files without records are written header-only to clear stale entries."""
        assemble_files(
            self.records.sparkSession,
            folder,
            [build_ordered_parts_writer(self.records)],
            self.headers,
        )

    def filtered(
        self,
        country_list: DataFrame,
        exact: bool = False,
        keep_city_aliases: bool = False,
    ) -> DictionaryFolder:
        """Keep the records in which any field contains a listed country as a whole word.

        With ``exact``, the place must end in an exact match for a listed country. The place is read from
        ``mapped_data``, falling back to ``country`` and then the last field. City aliases have no country, so
        ``keep_city_aliases`` passes their file through unfiltered.
        """
        if exact:
            position = coalesce(self._position("mapped_data", "country"), lit(-1))
            place = try_element_at(parse_text_fields("record"), position)
            matched = filter_by_exact_countries(
                self.records, country_list, concat(lit(","), place)
            )
        else:
            matched = filter_lines(
                self.records, array_join(parse_text_fields("record"), ","), country_list
            )
        is_exempt = (col("file") == ALIAS_FILE) & lit(keep_city_aliases)
        return DictionaryFolder(
            self.headers,
            matched.drop("list_name")
            .where(~is_exempt)
            .union(self.records.where(is_exempt)),
        )

    def normalized(self) -> DictionaryFolder:
        """Exclude alias tables, lower-case ``name`` and deduplicate each file on it, keeping the first row.

        A blank first header is given a name, as in pandas. Files without a ``name`` column keep all their rows.
        """
        records = self.records.where(~col("file").contains(ALIAS_MARKER)).withColumn(
            "at", self._position("name") - 1
        )
        fields = transform(
            split_raw_fields("record"),
            lambda raw, i: when(i == records.at, lower(raw)).otherwise(raw),
        )
        name = unquote_field(get("fields", "at"), keep_quoted_empty=True)
        by_name = records.withColumn("fields", fields).groupBy(
            "file", name, when(isnull("at"), col("row_no"))
        )
        deduped = by_name.agg(
            F.min(struct("row_no", array_join("fields", ",").alias("record"))).alias(
                "first"
            )
        )
        headers = {
            file: re.sub('^(?:"")?(?=,)', UNNAMED_INDEX, header)
            for file, header in self.headers.items()
            if ALIAS_MARKER not in file
        }
        return DictionaryFolder(headers, deduped.select("file", "first.*"))

    def _position(self, *columns: str) -> Column:
        """Return the 1-based position of the first of ``columns`` present in a record's file, or null if none is."""
        position = when(lit(False), 0)
        for file, header in self.headers.items():
            names = next(csv.reader([header]))
            if positions := [
                names.index(column) + 1 for column in columns if column in names
            ]:
                position = position.when(col("file") == file, positions[0])
        return position


def run_filter_job(
    spark: SparkSession,
    country_file: str,
    source_folder: str,
    target_folder: str,
    exact: bool = False,
) -> None:
    """Filter every dictionary file to the listed countries for the word-span job, keeping all city aliases."""
    countries = scan_country_list(spark, country_file)
    DictionaryFolder.read(spark, source_folder).filtered(
        countries, exact, keep_city_aliases=True
    ).write(target_folder)


def run_normalize_job(
    spark: SparkSession, source_folder: str, target_folder: str
) -> DataFrame:
    """Lower-case and deduplicate the keys of every dictionary file for the comma-based job, and return the entries."""
    DictionaryFolder.read(spark, source_folder).normalized().write(target_folder)
    return scan_gazetteer(spark, target_folder)


def run_prepare_job(
    spark: SparkSession,
    country_file: str,
    source_folder: str,
    target_folder: str,
    exact: bool = False,
    filtered_folder: str | None = None,
) -> DataFrame:
    """Filter and normalise the dictionary files, and return the entries.

    Filtering runs first, so a name shared by several countries resolves to a listed one. The intermediate
    result is written to ``filtered_folder`` if given.
    """
    filtered = DictionaryFolder.read(spark, source_folder).filtered(
        scan_country_list(spark, country_file), exact
    )
    if filtered_folder:
        filtered.write(filtered_folder)
    filtered.normalized().write(target_folder)
    return scan_gazetteer(spark, target_folder)
