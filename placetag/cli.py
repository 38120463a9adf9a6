"""Command-line interface: ``python -m placetag <command> ...``.

Each command is a function below. Parameters without a default become positional arguments; the rest become options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from placetag.catalog import find_queries
from placetag.model import COARSEST_FIRST, MESSAGES_SCHEMA, NULL_TEXT, TAGGED_SCHEMA
from placetag.operators.bayes import NaiveBayes
from placetag.operators.delimited import DelimitedRules
from placetag.operators.edits import VersionedResolver
from placetag.operators.nearest import NearestCityIndex
from placetag.plans.gazetteer.build import run_build_job
from placetag.plans.gazetteer.edits import run_edit_job
from placetag.plans.gazetteer.folders import (
    run_filter_job,
    run_normalize_job,
    run_prepare_job,
)
from placetag.plans.learning.locations import guess_countries, score_places
from placetag.plans.learning.users import predict_user_countries, extract_user_features
from placetag.plans.maintenance.cache import LocationCache
from placetag.plans.maintenance.dedupe import run_dedupe_job
from placetag.plans.maintenance.retag import run_retag_job
from placetag.plans.maintenance.upsert import CurrentMessages
from placetag.plans.runbook.backfill import run_backfill_job
from placetag.plans.runbook.countries import run_publish_job
from placetag.plans.runbook.dumps import DUMP_FIELDS, audit_dumps, run_scan_job
from placetag.plans.runbook.export import run_export_job
from placetag.plans.runbook.ingest import land_monthly_tables, land_queries
from placetag.plans.runbook.load import TARGET_TABLE, run_load_job
from placetag.plans.runbook.stages import Runbook
from placetag.plans.tagging.coordinates import run_coordinates_job
from placetag.plans.tagging.jobs import (
    load_delimited_resolver,
    load_span_resolver,
    run_tagging_job,
)
from placetag.plans.tagging.variants import run_all_lists_job
from placetag.session import build_session
from placetag.sources.csv_files import scan_messages
from placetag.sources.database import Database
from placetag.sources.dictionary_files import (
    scan_country_list,
    scan_country_lists,
    scan_gazetteer,
)
from placetag.sources.lines import DumpFolder
from placetag.sources.storage import Storage
from placetag.sources.stored_tables import MonthlyTable
from placetag.streaming.daily_counts import start_daily_counts
from placetag.streaming.latest_place import start_latest_places
from placetag.streaming.stream import MessageStream
from placetag.streaming.tagging import (
    start_routing,
    start_tagging,
    start_versioned_tagging,
)
from placetag.streaming.watchlist import start_watchlist

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.rstrip("_").replace("_", "-")] = function
    return function


def _show_report(report_df: DataFrame) -> None:
    report_df.show(200, truncate=False)


def _create_database(
    spark: SparkSession, url: str, properties_file: str | None
) -> Database:
    """Create a JDBC client. Put passwords in the JSON properties file, since other users can see the URL."""
    return Database(
        spark,
        url,
        (
            json.loads(Storage(spark).read_text(properties_file))
            if properties_file
            else {}
        ),
    )


@command
def filter_(spark, country_file, source_folder, target_folder, exact=False):
    """Filter the dictionary files by a list of countries."""
    run_filter_job(spark, country_file, source_folder, target_folder, exact)


@command
def normalize(spark, source_folder, target_folder):
    """Lowercase and deduplicate the keys of the dictionary files."""
    run_normalize_job(spark, source_folder, target_folder)


@command
def prepare(
    spark, country_file, source_folder, target_folder, exact=False, filtered_folder=None
):
    """Filter and normalize the dictionary files in one pass."""
    run_prepare_job(
        spark, country_file, source_folder, target_folder, exact, filtered_folder
    )


@command
def build_dictionaries(spark, register_table, target_folder):
    """Build the dictionary files from a Parquet city register."""
    run_build_job(spark.read.parquet(register_table), target_folder)


@command
def apply_edits(spark, dictionaries, edits_table, target_folder):
    """Apply a Parquet edit log to prepared dictionaries and publish the result."""
    run_edit_job(
        scan_gazetteer(spark, dictionaries),
        spark.read.parquet(edits_table),
        target_folder,
    )


@command
def tag(
    spark,
    messages,
    output_folder,
    dictionaries,
    input_format=None,
    lossless=False,
    order=",".join(COARSEST_FIRST),
    keep_commas=False,
    fold=False,
    skip_missing=False,
):
    """Tag messages by their comma-separated location and append them to a folder as CSV."""
    null_text = None if skip_missing else NULL_TEXT
    rules = DelimitedRules(
        order=order.split(","), null_text=null_text, keep_commas=keep_commas, fold=fold
    )
    resolver = load_delimited_resolver(spark, dictionaries, rules)
    run_tagging_job(spark, messages, output_folder, resolver, input_format, lossless)


@command
def tag_spans(
    spark,
    messages,
    output_folder,
    dictionaries,
    input_format=None,
    lossless=False,
    alias_cities=False,
):
    """Tag messages by place names anywhere in their location and append them to a folder as CSV."""
    resolver = load_span_resolver(spark, dictionaries, alias_cities)
    run_tagging_job(spark, messages, output_folder, resolver, input_format, lossless)


@command
def tag_coordinates(
    spark,
    messages,
    output_folder,
    dictionaries,
    register_table,
    coordinates_only=False,
    profile_only=False,
):
    """Tag messages by their geotag if it is near a city, falling back to their profile location."""
    city_index = (
        None if profile_only else NearestCityIndex(spark.read.parquet(register_table))
    )
    resolver = (
        None if coordinates_only else load_delimited_resolver(spark, dictionaries)
    )
    run_coordinates_job(
        spark.read.parquet(messages), output_folder, city_index, resolver
    )


@command
def tag_all_lists(
    spark, messages, output_folder, raw_dictionaries, lists_folder, input_format=None
):
    """Tag messages once per country list in a folder and once worldwide, writing a separate output for each."""
    gazetteer = scan_gazetteer(spark, raw_dictionaries)
    country_lists = scan_country_lists(spark, lists_folder)
    run_all_lists_job(
        scan_messages(spark, messages, input_format),
        gazetteer,
        country_lists,
        output_folder,
    )


@command
def ingest(
    spark,
    url,
    output_folder,
    properties_file=None,
    query=None,
    file_name="messages.csv",
    split_on="message_id",
):
    """Extract all monthly tables of a database, or the result of one query, to CSV."""
    database = _create_database(spark, url, properties_file)
    if query:
        print(land_queries(database, {file_name: query}, output_folder, split_on))
    else:
        print(land_monthly_tables(database, output_folder, split_on=split_on))


@command
def audit_files(spark, input_folder):
    """Show an audit report for each CSV dump in a folder."""
    _show_report(audit_dumps(DumpFolder(spark, input_folder)).orderBy("file_path"))


@command
def scan(
    spark, input_folder, output_folder, multiline=False, fields=",".join(DUMP_FIELDS)
):
    """Parse CSV dumps with differing headers into Parquet, quarantining malformed records."""
    run_scan_job(
        DumpFolder(spark, input_folder), output_folder, multiline, fields.split(",")
    )


@command
def backfill(
    spark,
    input_folder,
    output_folder,
    dictionaries,
    first_month,
    last_month,
    months_per_commit=1,
    redo=False,
):
    """Tag a range of monthly dumps, skipping completed months."""
    dumps = DumpFolder(spark, input_folder)
    resolver = load_delimited_resolver(spark, dictionaries)
    reports = run_backfill_job(
        dumps, output_folder, first_month, last_month, resolver, months_per_commit, redo
    )
    print(*reports, sep="\n")
    if any(report.error for report in reports):
        raise SystemExit("Some months failed")


@command
def export(spark, tagged_folder, export_folder, first_month, last_month):
    """Merge each tagged month into a single CSV file."""
    _show_report(
        run_export_job(
            spark, tagged_folder, export_folder, first_month, last_month
        ).orderBy("period")
    )


@command
def publish_countries(spark, tagged_folder, country_file, target_folder):
    """Split tagged messages (a monthly table or plain Parquet) into one table per listed country and a remainder."""
    monthly_table = MonthlyTable(spark, tagged_folder)
    tagged_df = (
        monthly_table.read()
        if monthly_table.exists
        else spark.read.parquet(tagged_folder)
    )
    run_publish_job(tagged_df, scan_country_list(spark, country_file), target_folder)


@command
def load(
    spark,
    export_folder,
    url,
    properties_file=None,
    table=TARGET_TABLE,
    schema=TAGGED_SCHEMA,
):
    """Load the exported months into a database, overwriting any that already exist."""
    print(
        run_load_job(
            _create_database(spark, url, properties_file),
            export_folder,
            table=table,
            schema=schema,
        )
    )


@command
def run(
    spark,
    source,
    raw_dictionaries,
    country_file,
    first_month,
    last_month,
    work_folder,
    target_url=None,
    properties_file=None,
):
    """Run the full pipeline: ingest, prepare, tag, export and load. The source is a JDBC URL or a Parquet table."""
    messages = (
        _create_database(spark, source, properties_file)
        if source.startswith("jdbc:")
        else spark.read.parquet(source)
    )
    gazetteer = scan_gazetteer(spark, raw_dictionaries)
    countries = scan_country_list(spark, country_file)
    target = (
        _create_database(spark, target_url, properties_file) if target_url else None
    )
    _show_report(
        Runbook(
            messages, gazetteer, countries, first_month, last_month, work_folder, target
        ).run()
    )


@command
def upsert(spark, messages, table_folder, dictionaries):
    """Upsert the new months of a Parquet table into a tagged table with one current row per message."""
    resolver = load_delimited_resolver(spark, dictionaries)
    CurrentMessages(spark, table_folder).catch_up(
        spark.read.parquet(messages), resolver
    )


@command
def refresh_cache(spark, messages, cache_folder, dictionaries):
    """Add the new months of a Parquet table to the cache of resolved locations."""
    resolver = load_delimited_resolver(spark, dictionaries)
    LocationCache(spark, cache_folder).refresh(spark.read.parquet(messages), resolver)


@command
def dedupe(spark, tagged_folder):
    """Rewrite stored tagged months to remove exact duplicates."""
    run_dedupe_job(MonthlyTable(spark, tagged_folder))


@command
def retag(
    spark, messages, tagged_folder, old_dictionaries, new_dictionaries, report_folder
):
    """Retag stored months after a dictionary change and write the changed rows to a new folder."""
    old_resolver, new_resolver = (
        load_delimited_resolver(spark, folder)
        for folder in (old_dictionaries, new_dictionaries)
    )
    changes_df = run_retag_job(
        MonthlyTable(spark, tagged_folder),
        spark.read.parquet(messages),
        old_resolver,
        new_resolver,
    )
    changes_df.write.parquet(report_folder)


@command
def predict(spark, kind, model_folder, messages, output_folder):
    """Apply a saved model to a Parquet table of new messages. The model kind is country, place or user."""
    predictors = {
        "country": guess_countries,
        "place": score_places,
        "user": lambda model, df: predict_user_countries(
            model, extract_user_features(df)
        ),
    }
    if kind not in predictors:
        raise SystemExit(f"Unknown kind of model: {kind}")
    predictors[kind](
        NaiveBayes.load(spark, model_folder), spark.read.parquet(messages)
    ).write.parquet(output_folder)


@command
def stream(
    spark,
    job,
    input_folder,
    output_folder,
    progress_folder,
    dictionaries,
    interval=None,
    schema=MESSAGES_SCHEMA,
    file_format="parquet",
    edits_table=None,
):
    """Run a streaming job: tag (optionally with timestamped edits), spans, daily-counts, latest-place or watchlist."""
    message_stream = MessageStream(
        spark,
        input_folder,
        output_folder,
        progress_folder,
        schema,
        file_format,
        interval,
    )
    delimited_jobs = {
        "tag": start_tagging,
        "daily-counts": start_daily_counts,
        "latest-place": start_latest_places,
        "watchlist": start_watchlist,
    }
    if job == "tag" and edits_table:
        resolver = VersionedResolver(
            scan_gazetteer(spark, dictionaries), spark.read.parquet(edits_table)
        )
        streaming_query = start_versioned_tagging(message_stream, resolver)
    elif job == "spans":
        streaming_query = start_routing(
            message_stream, load_span_resolver(spark, dictionaries)
        )
    elif job in delimited_jobs:
        streaming_query = delimited_jobs[job](
            message_stream, load_delimited_resolver(spark, dictionaries)
        )
    else:
        raise SystemExit(f"Unknown streaming job: {job}")
    streaming_query.awaitTermination()


@command
def query(spark, name, tables_folder, output_folder=None):
    """Run a named query on a folder of study tables, and show its result or write it to a new Parquet folder."""
    result_df = find_queries()[name](spark, tables_folder)
    if output_folder:
        result_df.write.parquet(output_folder)
    else:
        _show_report(result_df)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="placetag", description="Tag message tables with places, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if (function, parameter.name) == (query, "name"):
                subparser.add_argument(
                    "name",
                    choices=find_queries(),
                    metavar="name",
                    help="one of %(choices)s",
                )
            elif default is inspect.Parameter.empty:
                subparser.add_argument(parameter.name)
            elif default is False:
                subparser.add_argument(option, action="store_true")
            else:
                arg_type = str if default is None else type(default)
                subparser.add_argument(
                    option, type=arg_type, default=default, help="default: %(default)s"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("placetag").setLevel(logging.INFO)
    COMMANDS[args.pop("command")](build_session(), **args)
