"""Apply an edit log to the dictionaries, either to get their latest state or as of each row's timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, array_min, col, expr, last, lead, struct

from placetag.operators.delimited import (
    DelimitedRules,
    entry_join_key,
    select_longest_match,
    join_suffix_matches,
)
from placetag.operators.gazetteer import rank_dictionaries
from placetag.operators.lookup import LookupTable
from placetag.operators.resolver import Resolver
from placetag.session import content_digest


def is_valid_edit() -> Column:
    """Return true for a ``put`` (upsert) or ``drop`` (delete) with a non-null key, otherwise false."""
    return expr("name IS NOT NULL AND (edit_kind IN ('put', 'drop')) IS TRUE")


def _build_change_log(dictionaries: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the existing entries as initial puts with no timestamp or id, followed by the valid edits."""
    existing = dictionaries.where("name IS NOT NULL").selectExpr(
        "dictionary", "name", "mapped_data", "'put' AS edit_kind", "ord"
    )
    valid_edits = edits.where(is_valid_edit()).selectExpr(
        "dictionary",
        "lower(name) AS name",
        "mapped_data",
        "edit_kind",
        "edited_at",
        "edit_id",
    )
    return existing.unionByName(valid_edits, allowMissingColumns=True)


def _latest_change() -> Column:
    return expr(
        "max_by(struct(edit_kind, mapped_data, edit_id), struct(edited_at, edit_id, ord)) AS change"
    )


def get_latest_changes(dictionaries: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the final ``edit_kind``, ``mapped_data`` and ``edit_id`` for each ``dictionary, name``.

    The latest edit per key wins, with ties broken by highest id. Unedited entries have a null id.
    """
    latest = (
        _build_change_log(dictionaries, edits)
        .groupBy("name", "dictionary")
        .agg(_latest_change())
    )
    return latest.select("dictionary", "name", "change.*")


def apply_edits(dictionaries: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the entries that remain after all edits: ``dictionary, name, mapped_data, edit_id``."""
    return (
        get_latest_changes(dictionaries, edits)
        .where("edit_kind = 'put'")
        .drop("edit_kind")
    )


def build_entry_versions(
    dictionaries: DataFrame, edits: DataFrame, rules: DelimitedRules
) -> DataFrame:
    """Return the best ``hit`` per ``probe`` key and ``[valid_from, valid_to)`` interval; null bounds are open-ended."""
    changes = rank_dictionaries(_build_change_log(dictionaries, edits), rules.order)
    deduplicated = changes.groupBy(
        entry_join_key(), "rank", "dictionary", "name", "edited_at"
    ).agg(_latest_change())
    state_expr = (
        "struct(change.edit_kind = 'drop' AS dropped, rank, dictionary, name AS matched_key, "
        "change.mapped_data AS place, change.edit_id)"
    )
    ranks = range(1, len(rules.order) + 1)
    change_points = deduplicated.groupBy("probe", "edited_at").agg(
        *(
            expr(f"max(if(rank = {rank}, {state_expr}, NULL)) AS state{rank}")
            for rank in ranks
        )
    )
    history_window = Window.partitionBy("probe").orderBy("edited_at")
    current_states = [
        last(f"state{rank}", ignorenulls=True).over(history_window) for rank in ranks
    ]
    versions = change_points.select(
        "probe",
        array_min(array(*current_states)).alias("best"),
        col("edited_at").alias("valid_from"),
        lead("edited_at").over(history_window).alias("valid_to"),
    )
    hit = struct(
        "best.dictionary",
        "best.matched_key",
        "best.place",
        "best.edit_id",
        "valid_from",
        "valid_to",
    )
    return versions.where("NOT best.dropped").select("probe", hit.alias("hit"))


class VersionedResolver(Resolver):
    """A comma-based resolver that uses the dictionaries as of each row's ``as_of_col`` timestamp.

    Each match also includes the ``edit_id`` that produced that version of the entry.
    """

    def __init__(
        self, dictionaries: DataFrame, edits: DataFrame, as_of_col: str = "collected_at"
    ):
        self.at, self.rules = as_of_col, DelimitedRules()
        self.entries = LookupTable.of(
            build_entry_versions(dictionaries, edits, self.rules), "probe"
        )

    def version(self) -> str:
        return repr((content_digest(self.entries.table), self.rules))

    def _match(self, df: DataFrame, output_col: str) -> DataFrame:
        return select_longest_match(
            join_suffix_matches(df, self.entries, self.rules, self.at), output_col
        )
