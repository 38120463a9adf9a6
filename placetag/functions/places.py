"""Expressions for parsing and building comma-separated place strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    split,
)

from placetag.model import LEVELS, PLACE_FIELDS


def place_field(place: Column | str, field: str) -> Column:
    """Extract one field of a place string, untrimmed. An empty field stays empty and a missing one is null.

    A comma inside a name shifts the later fields. Such a string is ambiguous, so no correction is attempted.
    """
    return get(split(place, ","), PLACE_FIELDS.index(field))


def place_of_levels(finest: str = LEVELS[0]) -> Column:
    """Build the place string for a city register row, leaving levels finer than ``finest`` empty."""
    num_skipped = LEVELS.index(finest)
    level_cols = [coalesce(level, lit("")) for level in LEVELS[num_skipped:]]
    return concat(lit("," * num_skipped), concat_ws(",", *level_cols))


def comma_suffixes(place: Column | str) -> Column:
    """Return every suffix of a place string that follows a comma.

    Using these as join keys turns an "ends with" match into an equi-join, even for names that contain commas.
    """
    return regexp_extract_all(place, lit("(?s),(?=(.*))"), 1)
