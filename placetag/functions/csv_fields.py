"""Strict parsing of CSV records.

Spark's CSV parser silently repairs stray quotes. These expressions distinguish malformed records from valid ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    contains,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Matches a comma and the next field: either quoted with inner quotes doubled, or containing no quotes or commas.
# The possessive quantifier avoids a stack overflow on fields with many quotes.
_FIELD = r',((?:"[^"]*")++|[^",]*)'


def split_raw_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    regex_fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD), 1)
    return when(contains(record, lit('"')), regex_fields).otherwise(split(record, ","))


def is_well_formed(record: Column, fields: Column | str) -> Column:
    """Return true if joining the fields from `split_raw_fields` reproduces the record exactly."""
    return array_join(fields, ",") == record


def unquote_field(field: Column, keep_quoted_empty: bool) -> Column:
    """Unquote a raw field. Empty fields become null, unless they are quoted and ``keep_quoted_empty`` is set."""
    is_quoted = (
        field.startswith('"')
        if keep_quoted_empty
        else field.startswith('"') & (field != '""')
    )
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).when(~field.isin("", '""'), field)


def parse_text_fields(record: Column | str) -> Column:
    """Parse a well-formed record into its values, replacing nulls with empty strings."""
    return transform(
        split_raw_fields(record),
        lambda field: coalesce(unquote_field(field, keep_quoted_empty=True), lit("")),
    )


def quote_parity(line: Column | str) -> Column:
    """Return 1 if the line has an odd number of quotes (it opens or closes a multiline field), otherwise 0."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2
