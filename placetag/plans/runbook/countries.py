"""Publish tagged messages as one table per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, length, max_by

from placetag.functions.places import comma_suffixes
from placetag.model import LOCATION, PLACE, PLACE_COLUMNS
from placetag.operators.lookup import LookupTable
from placetag.operators.resolver import apply_per_distinct_value
from placetag.plans.study import Study
from placetag.session import new_work_folder
from placetag.sources.storage import Storage

COUNTRY = "table_country"
REMAINDER = "remainder"

# Spark's directory name for a null partition value.
_NULL_PARTITION = f"{COUNTRY}=__HIVE_DEFAULT_PARTITION__"


def assign_countries(tagged: DataFrame, country_list: DataFrame) -> DataFrame:
    """Add ``table_country``: the longest listed ``country`` that is a suffix of the place following a comma, or null.

    The split place columns are unreliable here, because a comma inside a state or country name shifts them.
    """
    countries = LookupTable.of(
        country_list.select("country").where("country <> ''").distinct(), "country"
    )

    def match_longest_country(places: DataFrame) -> DataFrame:
        matched_suffixes = countries.join(
            places.withColumn("country", explode(comma_suffixes(PLACE))), "semi"
        )
        return matched_suffixes.groupBy(PLACE).agg(
            max_by("country", length("country")).alias(COUNTRY)
        )

    return apply_per_distinct_value(
        tagged.drop(COUNTRY), [PLACE], match_longest_country
    )


def run_publish_job(
    tagged: DataFrame, country_list: DataFrame, target_folder: str
) -> DataFrame:
    """Write a Parquet table ``table_country=<name>`` per non-empty country, plus ``remainder``, and return all rows.

    Rows are not shuffled, so a large country is written by many tasks. Tables from a previous run are removed only
    after the new ones are fully written.
    """
    spark = tagged.sparkSession
    storage = Storage(tagged.sparkSession)
    assigned = assign_countries(tagged, country_list)

    def list_country_tables(folder: str) -> dict[str, str]:
        return {
            entry.name: entry.path
            for entry in storage.entries(folder)
            if entry.name.startswith(f"{COUNTRY}=")
        }

    remainder_path = f"{target_folder}/{REMAINDER}"
    with storage.staging(target_folder) as staging:
        assigned.write.partitionBy(COUNTRY).parquet(f"{staging}/tables")
        staged_tables = list_country_tables(f"{staging}/tables")
        if _NULL_PARTITION not in staged_tables:
            assigned.drop(COUNTRY).limit(0).write.parquet(f"{staging}/empty")
        staged_tables[REMAINDER] = staged_tables.pop(
            _NULL_PARTITION, f"{staging}/empty"
        )
        for old_path in filter(
            storage.exists,
            [*list_country_tables(target_folder).values(), remainder_path],
        ):
            storage.withdraw(old_path)
        for name, path in staged_tables.items():
            storage.move(path, f"{target_folder}/{name}")

    country_reader = spark.read.schema(assigned.schema).option(
        "basePath", target_folder
    )
    remainder = spark.read.schema(assigned.schema).parquet(remainder_path)
    return country_reader.parquet(
        *list_country_tables(target_folder).values()
    ).unionByName(remainder)


def publish_country_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the tagged messages as one table per study country and return the published rows."""
    study = Study(spark, sf_dir)
    published = run_publish_job(
        study.tagged, study.countries, new_work_folder(spark, "countries")
    )
    return published.select(
        COUNTRY, "message_id", "user_id", "period", "message", LOCATION, *PLACE_COLUMNS
    )
