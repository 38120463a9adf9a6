"""A study's tables, and the dictionaries and resolvers derived from them."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placetag.operators.delimited import DelimitedResolver
from placetag.operators.gazetteer import (
    normalize_keys_for_resolver,
    filter_by_countries,
    normalize_keys,
    project_entries,
)
from placetag.operators.resolver import count_locations
from placetag.operators.spans import SpanResolver
from placetag.sources.tables import read_table

# The study's country list and its inclusive month and date ranges.
STUDY_LIST = "study"
STUDY_MONTHS = ("2020_12", "2022_11")
STUDY_DAYS = (date(2020, 12, 1), date(2022, 11, 30))


class Study:
    """Provides access to the tables in a study folder. Derived values are built lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str, list_name: str = STUDY_LIST):
        self.spark = spark
        self.folder = folder
        self.list_name = list_name

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def messages(self) -> DataFrame:
        return self.table("messages")

    @cached_property
    def locations(self) -> DataFrame:
        """The distinct profile locations, each with its ``row_count``."""
        return count_locations(self.messages)

    @cached_property
    def gazetteer(self) -> DataFrame:
        """The raw, worldwide dictionaries."""
        return self.table("gazetteer")

    @cached_property
    def countries(self) -> DataFrame:
        return self.table("country_lists").where(col("list_name") == self.list_name)

    @cached_property
    def filtered(self) -> DataFrame:
        """The dictionaries filtered to the study's countries, preserving case and duplicate keys."""
        return project_entries(filter_by_countries(self.gazetteer, self.countries))

    @cached_property
    def prepared(self) -> DataFrame:
        """The filtered dictionaries with lowercased, deduplicated keys."""
        return normalize_keys(self.filtered)

    @cached_property
    def delimited(self) -> DelimitedResolver:
        return DelimitedResolver(normalize_keys_for_resolver(self.filtered))

    @cached_property
    def spans(self) -> SpanResolver:
        return SpanResolver(self.filtered, self.table("city_aliases"))

    @cached_property
    def tagged(self) -> DataFrame:
        """The messages resolved by the delimited resolver, with their place columns."""
        return self.delimited.tag(self.messages)
