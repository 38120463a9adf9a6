"""Build all dictionaries from a city register."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    inline,
    max_by,
    monotonically_increasing_id,
)

from placetag.functions.places import place_of_levels
from placetag.model import DICTIONARIES, KEY_LEVELS, LEVELS
from placetag.session import checkpoint, new_work_folder
from placetag.sources.dictionary_files import write_gazetteer
from placetag.sources.tables import read_table


def _candidate_entries() -> Iterator[Column]:
    """Yield a struct column for each candidate entry of a register row. The key is null if any key level is missing."""
    for dictionary, levels in KEY_LEVELS.items():
        key_variants = [levels]
        if len(levels) > 1 and levels[-1] == "country":
            key_variants.append((*levels[:-1], "country_code"))
        for columns in key_variants:
            key_expr = " || ' ' || ".join(f"nullif({column}, '')" for column in columns)
            place_col = f"{levels[0]}_place"
            yield expr(
                f"struct('{dictionary}' AS dictionary, lower({key_expr}) AS name, {place_col} AS mapped_data)"
            )


def derive_dictionaries(register: DataFrame) -> DataFrame:
    """Derive one entry per dictionary and key, resolving key conflicts by highest population, then lowest city ID."""
    with_places = register.withColumns(
        {f"{level}_place": place_of_levels(level) for level in LEVELS}
    )
    candidates = with_places.select(
        expr("struct(population, ~city_id) AS claim"),
        inline(array(*_candidate_entries())),
    )
    grouped_candidates = candidates.where("name IS NOT NULL").groupBy(
        "dictionary", "name", "mapped_data"
    )
    return (
        grouped_candidates.agg(F.max("claim").alias("claim"))
        .groupBy("dictionary", "name")
        .agg(
            max_by("mapped_data", "claim").alias("mapped_data"),
            count("*").alias("candidate_count"),
        )
    )


def run_build_job(register: DataFrame, target_folder: str) -> DataFrame:
    """Derive dictionaries from a city register and write them as input files for the tagging jobs."""
    entries = checkpoint(
        derive_dictionaries(register).withColumn("ord", monotonically_increasing_id())
    )
    write_gazetteer(entries, target_folder, DICTIONARIES)
    return entries.drop("ord")


def build_dictionaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and publish all eleven dictionaries from the city register."""
    return run_build_job(
        read_table(spark, sf_dir, "city_register"), new_work_folder(spark, "built")
    )
