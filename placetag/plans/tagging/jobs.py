"""Delimited and span tagging jobs, which read messages and dictionary files and write tagged CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetag.functions.periods import EXPORT_PREFIX, period_of_name
from placetag.model import DICTIONARIES
from placetag.operators.delimited import DelimitedResolver, DelimitedRules
from placetag.operators.resolver import Resolver
from placetag.operators.spans import SpanResolver
from placetag.plans.study import Study
from placetag.session import new_work_folder
from placetag.sources.csv_files import append_csv, scan_messages
from placetag.sources.dictionary_files import (
    ALIAS_FILE,
    scan_aliases,
    scan_gazetteer,
    write_aliases,
    write_gazetteer,
)
from placetag.sources.tables import table_path


def load_delimited_resolver(
    spark: SparkSession, folder: str, rules: DelimitedRules | None = None
) -> DelimitedResolver:
    """Load the delimited resolver from a folder of prepared dictionary files."""
    rules = rules or DelimitedRules()
    return DelimitedResolver(scan_gazetteer(spark, folder, rules.order), rules)


def load_span_resolver(
    spark: SparkSession, folder: str, alias_cities: bool = False
) -> SpanResolver:
    """Load the span resolver from a folder of filtered dictionary files and city aliases."""
    aliases = scan_aliases(spark, f"{folder}/{ALIAS_FILE}")
    return SpanResolver(
        scan_gazetteer(spark, folder, DICTIONARIES), aliases, alias_cities=alias_cities
    )


def run_tagging_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    resolver: Resolver,
    input_format: str | None = None,
    lossless: bool = False,
) -> DataFrame:
    """Tag the messages at ``input_path``, append them to ``output_folder`` as headerless CSV, and return them.

    The input needs a ``user_location`` column; all its columns pass through, followed by the five place columns.
    ``lossless`` selects the lossless CSV dialect for input and output. Rows without a ``period`` can be exported
    if the output is named ``mapped_msgs_<period>.csv`` or, as a fallback, the input is named ``msgs_<period>.csv``.
    """
    messages = scan_messages(spark, input_path, input_format, lossless)
    period = period_of_name(output_folder, EXPORT_PREFIX) or period_of_name(input_path)
    if (
        not period
        and len(file_periods := set(map(period_of_name, messages.inputFiles()))) == 1
    ):
        [period] = file_periods
    tagged = resolver.tag(messages)
    append_csv(tagged, output_folder, lossless, period=period)
    return tagged


def tag_delimited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job: publish the study's dictionaries and tag messages by their comma-separated location."""
    work_folder = new_work_folder(spark, "tag-delimited")
    write_gazetteer(
        Study(spark, sf_dir).prepared, f"{work_folder}/dictionaries", DICTIONARIES
    )
    resolver = load_delimited_resolver(spark, f"{work_folder}/dictionaries")
    return run_tagging_job(
        spark,
        table_path(sf_dir, "messages"),
        f"{work_folder}/tagged",
        resolver,
        lossless=True,
    )


def tag_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the filtered dictionaries and aliases, and tag messages by place names anywhere in their location."""
    study = Study(spark, sf_dir)
    work_folder = new_work_folder(spark, "tag-spans")
    write_gazetteer(study.filtered, f"{work_folder}/dictionaries", DICTIONARIES)
    write_aliases(study.table("city_aliases"), f"{work_folder}/dictionaries")
    resolver = load_span_resolver(spark, f"{work_folder}/dictionaries")
    return run_tagging_job(
        spark,
        table_path(sf_dir, "messages"),
        f"{work_folder}/tagged",
        resolver,
        lossless=True,
    )
