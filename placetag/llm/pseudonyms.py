"""Format-preserving pseudonymisation of PII in text.

Each validated number, date, address or secret is replaced using a keyed permutation of its format: a card number
maps to another that passes the Luhn check, a date to another valid date. Equal values get equal pseudonyms in
every document and every run with the same key, and different values never collide. No mapping table is built,
so there is no shuffle and very frequent values cause no skew.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Collection, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, make_valid_utf8, pandas_udf, size, when

from placetag.llm.documents import read_documents, unique_column_name
from placetag.llm.feistel import Feistel
from placetag.llm.personal_data import PII_FORMATS, PII_PREFILTER_PATTERN

# Spark redacts config values from its logs when the key contains "secret".
KEY_SETTING = "spark.placetag.pseudonymSecret"
DEMO_KEY = "a public key, for trial runs only"
MIN_KEY_BYTES = 16

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_START_BOUNDARY = r"(?<![A-Za-z\d])"


class Pseudonymiser:
    """Replaces the PII in individual strings with pseudonyms."""

    def __init__(self, cipher: Feistel, kinds: Collection[str] = tuple(PII_FORMATS)):
        if not kinds or set(kinds) - set(PII_FORMATS):
            raise ValueError(
                f"Choose kinds of personal data from {', '.join(PII_FORMATS)}"
            )
        self._cipher = cipher
        self._patterns = {
            kind: re.compile(PII_FORMATS[kind].pattern, re.ASCII)
            for kind in PII_FORMATS
            if kind in kinds
        }
        alternatives = "|".join(pattern.pattern for pattern in self._patterns.values())
        self._any = re.compile(f"{_START_BOUNDARY}(?:{alternatives})", re.ASCII)

    def rewrite(self, text: str) -> tuple[str, list[dict]]:
        """Return the pseudonymised text and the spans of the pseudonyms in it."""
        parts, spans, last_end, offset = [], [], 0, 0
        for kind, start, end, pseudonym in self._replacements(text):
            parts += [text[last_end:start], pseudonym]
            spans.append(
                {
                    "kind": kind,
                    "start": start + offset,
                    "end": start + offset + len(pseudonym),
                }
            )
            last_end = end
            offset = offset + len(pseudonym) - (end - start)
        return "".join(parts) + text[last_end:], spans

    def _replacements(self, text: str) -> Iterator[tuple[str, int, int, str]]:
        position = 0
        while candidate := self._any.search(text, position):
            # Advance by one character so that a false positive cannot hide a valid value starting inside it.
            position = candidate.start() + 1
            for kind, pattern in self._patterns.items():
                match = pattern.match(text, candidate.start())
                if match and (
                    pseudonym := PII_FORMATS[kind].pseudonym(self._cipher, match[0])
                ):
                    yield kind, match.start(), match.end(), pseudonym
                    position = match.end()
                    break


def pseudonymise(
    documents: DataFrame,
    key: bytes,
    kinds: Collection[str] = tuple(PII_FORMATS),
    reverse: bool = False,
) -> DataFrame:
    """Replace the PII in ``text`` and add ``pseudonyms``, the ``kind, start, end`` spans in the new text.

    Positions are zero-based character offsets, and ``end`` is exclusive. Matches that fail validation are left
    unchanged. Null and empty texts pass through with no pseudonyms. Each row is processed independently, whatever
    its length, and keeps its other columns. With ``reverse`` and the same key, the original values are restored,
    though a date's format may differ, such as "March" for "Mar" if its pseudonym fell in May.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key needs at least {MIN_KEY_BYTES} bytes")
    pseudonymiser = Pseudonymiser(Feistel(key, reverse), kinds)

    @pandas_udf(f"text string, spans {_SPANS_TYPE}")
    def rewrite(texts: pd.Series) -> pd.DataFrame:
        rows = [
            pseudonymiser.rewrite(text) if isinstance(text, str) else (None, [])
            for text in texts
        ]
        return pd.DataFrame(rows, columns=["text", "spans"])

    # Prefilter in the JVM so that texts that cannot match any format are not sent to Python.
    temp_col = unique_column_name(documents, "rewritten")
    rewritten = documents.withColumn(
        temp_col,
        rewrite(
            when(col("text").rlike(PII_PREFILTER_PATTERN), make_valid_utf8("text"))
        ),
    )
    output_cols = {
        "text": coalesce(f"{temp_col}.text", "text"),
        "pseudonyms": col(temp_col).spans,
    }
    return rewritten.withColumns(output_cols).drop(temp_col)


def pseudonymise_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymised text with the count, kinds and spans of its pseudonyms.

    The key is read from ``spark.placetag.pseudonymSecret``. If it is unset, the public demo key is used and anyone
    can reverse the output.
    """
    key = spark.conf.get(KEY_SETTING, DEMO_KEY)
    if key == DEMO_KEY:
        warnings.warn(
            f"Set {KEY_SETTING}: pseudonyms under the trial key protect nothing",
            stacklevel=2,
        )
    rewritten = pseudonymise(read_documents(spark, sf_dir), key.encode())
    return rewritten.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_pseudonyms"),
        "pseudonyms",
    )
