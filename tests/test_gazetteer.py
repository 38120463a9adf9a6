"""Tests for dictionary filtering and the jobs that read and write dictionary files."""

import csv

import pytest

from placetag.model import COUNTRY_LISTS_SCHEMA, DICTIONARIES, GAZETTEER_SCHEMA
from placetag.operators.gazetteer import (
    filter_by_countries,
    filter_by_exact_countries,
    keep_last_per_key,
)
from placetag.plans.gazetteer.build import run_build_job
from placetag.plans.gazetteer.edits import QUARANTINE_FILE, run_edit_job
from placetag.plans.gazetteer.folders import (
    run_filter_job,
    run_normalize_job,
    run_prepare_job,
)
from placetag.plans.gazetteer.prepare import publish_per_country_list
from placetag.plans.study import Study
from placetag.plans.tagging.jobs import load_delimited_resolver
from placetag.sources.dictionary_files import (
    ALIAS_FILE,
    scan_aliases,
    scan_gazetteer,
    write_gazetteer,
)
from tests import small_gazetteer
from tests.helpers import collect_row_counts, run_sql

COUNTRIES = [
    "Niger",
    "Nigeria",
    "Guinea",
    "Guinea-Bissau",
    "Papua New Guinea",
    "Guinéa",
    "Korea, Rep. (S)",
    "𝐀Niger",
]


@pytest.fixture
def countries(frame):
    return frame(
        [
            ("country_mapping", index, None, f",,,{name}")
            for index, name in enumerate(COUNTRIES)
        ],
        GAZETTEER_SCHEMA,
    )


@pytest.fixture
def raw_folder(tmp_path):
    return small_gazetteer.write_files(tmp_path / "raw files")


def write_country_file(folder, *names):
    (folder / "countries.txt").write_text("\n".join(names))
    return str(folder / "countries.txt")


@pytest.mark.parametrize("max_pattern_terms", [500, 0])
def test_countries_match_literally_as_whole_words(frame, countries, max_pattern_terms):
    expected = {
        "Niger": [0],
        "NIGER": [],
        "Guinea": [2, 3, 4],
        "Guin": [],
        "Rep. (S)": [6],
        "N.ger": [],
        "": [],
        "3": [3],
        "(": [],
    }
    country_lists_df = frame(
        [(term, term) for term in expected] * 2, COUNTRY_LISTS_SCHEMA
    )
    filtered_df = filter_by_countries(
        countries, country_lists_df, max_pattern_terms
    ).select("list_name", "ord")
    assert collect_row_counts(filtered_df) == {
        (term, index): 1 for term, indexes in expected.items() for index in indexes
    }


def test_exact_country_filter_excludes_substring_matches(frame, countries):
    country_lists_df = frame(
        [("list", "Guinea"), ("list", "Korea, Rep. (S)"), ("list", " Rep. (S)")],
        COUNTRY_LISTS_SCHEMA,
    )
    assert collect_row_counts(
        filter_by_exact_countries(countries, country_lists_df).select("ord")
    ) == {(2,): 1, (6,): 1}


def test_reads_files_written_by_external_tool(spark, raw_folder, gazetteer, aliases):
    assert collect_row_counts(scan_gazetteer(spark, raw_folder)) == collect_row_counts(
        gazetteer
    )
    assert collect_row_counts(
        scan_aliases(spark, f"{raw_folder}/{ALIAS_FILE}")
    ) == collect_row_counts(aliases)


def test_reads_dictionary_files_with_different_schemas(spark, tmp_path):
    (tmp_path / "indexed.csv").write_text("Unnamed: 0,note,name,mapped_data\n7,x,a,A\n")
    (tmp_path / "bare.csv").write_text("mapped_data,name\nfirst,b\nlast,b\n")
    (tmp_path / "stateAlias2state.csv").write_text(",alias,state\n0,TX,Texas\n")
    (tmp_path / "empty.csv").write_text("")
    assert set(
        collect_row_counts(
            keep_last_per_key(scan_gazetteer(spark, str(tmp_path))).drop("ord")
        )
    ) == {
        ("indexed", "a", "A"),
        ("bare", "b", "last"),
        ("stateAlias2state", "TX", "Texas"),
    }


def test_edge_case_keys_round_trip(spark, frame, tmp_path):
    keys = [None, "", " ", " padded ", "NA", "nan", 'a "b", c', "two\r\nlines"]
    entries_df = frame(
        [("a+b 100%", index, key, key) for index, key in enumerate(keys)],
        GAZETTEER_SCHEMA,
    )
    write_gazetteer(entries_df, str(tmp_path), ["a+b 100%"])
    assert collect_row_counts(
        scan_gazetteer(spark, str(tmp_path))
    ) == collect_row_counts(entries_df)


def test_missing_dictionary_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="country_mapping.csv"):
        load_delimited_resolver(spark, str(tmp_path))


def test_prepare_filters_before_deduplicating_and_rerun_overwrites_all_files(
    spark, raw_folder, tmp_path
):
    output_path = tmp_path / "prepared"
    first_run_df = run_prepare_job(
        spark,
        write_country_file(tmp_path, "United States", "France"),
        raw_folder,
        str(output_path),
    )
    assert (
        first_run_df.where("name = 'paris'").first().mapped_data
        == "Paris,Lamar,Texas,United States"
    )

    run_prepare_job(
        spark, write_country_file(tmp_path, "France"), raw_folder, str(output_path)
    )
    assert collect_row_counts(scan_gazetteer(spark, str(output_path))) == {
        ("city_mapping_overall", 24, "paris", "Paris,Paris,Ile-de-France,France"): 1
    }
    assert sorted(path.name for path in output_path.glob("[!.]*")) == sorted(
        f"{name}.csv" for name in DICTIONARIES
    )
    assert (
        output_path / "state_mapping.csv"
    ).read_text() == "Unnamed: 0,name,mapped_data\n"


def test_filter_then_normalize_matches_prepare_and_is_idempotent(
    spark, raw_folder, tmp_path, aliases
):
    country_file = write_country_file(tmp_path, "India", "Guinea")
    run_filter_job(spark, country_file, raw_folder, f"{tmp_path}/filtered")
    normalized_counts = collect_row_counts(
        run_normalize_job(spark, f"{tmp_path}/filtered", f"{tmp_path}/normalized")
    )
    assert normalized_counts == collect_row_counts(
        run_prepare_job(spark, country_file, raw_folder, f"{tmp_path}/prepared")
    )
    assert normalized_counts == collect_row_counts(
        run_normalize_job(spark, f"{tmp_path}/normalized", f"{tmp_path}/normalized")
    )
    assert collect_row_counts(
        scan_aliases(spark, f"{tmp_path}/filtered/{ALIAS_FILE}")
    ) == collect_row_counts(aliases)


def test_jobs_preserve_per_file_columns_and_row_order(spark, tmp_path):
    source_files = {
        "stateAlias2state.csv": ",alias,state,country\n7,MH,Maharashtra,India\n8,TX,Texas,United States\n",
        "marked.csv": (
            '﻿,name,mapped_data,population\r\n92,Goa,",,Goa,India",5\r\n\r\n12,"GOA","x\r\ny,India",6\r\n'
        ),
        "notes.csv": "topic,remark\nIndia,same\nIndia,same\n",
    }
    for name, content in source_files.items():
        (tmp_path / name).write_bytes(content.encode())
    run_filter_job(
        spark,
        write_country_file(tmp_path, "India"),
        str(tmp_path),
        f"{tmp_path}/filtered",
    )
    run_normalize_job(spark, f"{tmp_path}/filtered", f"{tmp_path}/normalized")
    assert {
        str(path.relative_to(tmp_path)): path.read_bytes().decode()
        for path in tmp_path.glob("*/*.csv")
    } == {
        "filtered/stateAlias2state.csv": ",alias,state,country\n7,MH,Maharashtra,India\n",
        "filtered/marked.csv": ',name,mapped_data,population\n92,Goa,",,Goa,India",5\n12,"GOA","x\r\ny,India",6\n',
        "filtered/notes.csv": source_files["notes.csv"],
        "normalized/marked.csv": 'Unnamed: 0,name,mapped_data,population\n92,goa,",,Goa,India",5\n',
        "normalized/notes.csv": source_files["notes.csv"],
    }
    assert collect_row_counts(
        scan_gazetteer(spark, str(tmp_path)).select("ord", "name")
    ) == {(92, "Goa"): 1, (12, "GOA"): 1}
    with pytest.raises(ValueError, match="lacks the columns"):
        scan_gazetteer(spark, str(tmp_path), ["stateAlias2state"])


def test_publishes_all_dictionaries_to_one_folder_per_country_list(
    spark, frame, gazetteer, tmp_path
):
    published_df = publish_per_country_list(
        gazetteer,
        frame([("../asia", "India"), ("none", "")], COUNTRY_LISTS_SCHEMA),
        str(tmp_path),
    )
    assert {
        path.name: len(list(path.glob("[!.]*.csv"))) for path in tmp_path.iterdir()
    } == {
        "list_..%2Fasia": 11,
        "list_none": 11,
    }
    assert collect_row_counts(
        scan_gazetteer(spark, f"{tmp_path}/list_..%2Fasia")
    ) == collect_row_counts(published_df.drop("list_name"))


def test_built_dictionaries_can_be_used_for_tagging(
    spark, frame, awkward_tables, tmp_path
):
    run_build_job(Study(spark, awkward_tables).table("city_register"), str(tmp_path))
    resolved_df = load_delimited_resolver(spark, str(tmp_path)).attach_place(
        frame([("Austin, US",)], "user_location string")
    )
    assert resolved_df.first().state_abbreviation == small_gazetteer.AUSTIN


def test_edit_job_publishes_valid_edits_and_quarantines_invalid_edits(
    spark, awkward_tables, tmp_path
):
    study = Study(spark, awkward_tables)
    edits_df = study.table("gazetteer_edits")
    columns = ("dictionary", "name", "mapped_data")
    merged_counts = collect_row_counts(
        run_edit_job(study.prepared, edits_df, f"{tmp_path}/once").select(*columns)
    )
    published_df = scan_gazetteer(spark, f"{tmp_path}/once")
    assert collect_row_counts(published_df.select(*columns)) == merged_counts
    assert (
        collect_row_counts(
            run_edit_job(published_df, edits_df, f"{tmp_path}/twice").select(*columns)
        )
        == merged_counts
    )

    invalid_condition = "name IS NULL OR coalesce(edit_kind, '') NOT IN ('put', 'drop')"
    _, expected = run_sql(
        awkward_tables, f"SELECT edit_id FROM gazetteer_edits WHERE {invalid_condition}"
    )
    with open(tmp_path / "once" / QUARANTINE_FILE, newline="") as file:
        assert sorted((int(row["edit_id"]),) for row in csv.DictReader(file)) == sorted(
            expected
        )
