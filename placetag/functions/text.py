"""Cleaning, tokenization and case normalization of free text.

The character classes are explicit because Java's ``\\w`` and Spark's ``trim`` only handle ASCII.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    arrays_overlap,
    btrim,
    coalesce,
    contains,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

from placetag.model import NULL_TEXT

WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"

# Unicode whitespace plus the separators U+001C to U+001F. The highest such code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Location parts that are expanded to a full country name.
ABBREVIATIONS = {"usa": "united states", "uk": "united kingdom"}

# Country names whose original case is restored after lowercasing.
CAPITALISED_NAMES = ("South Africa", "Nigeria", "Kenya", "Ghana", "Uganda")


def is_non_empty(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty, otherwise false."""
    return coalesce(text, lit("")) != ""


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def normalize_term(location: Column | str) -> Column:
    """Lowercase and strip a location, producing the form shown to dictionary editors."""
    return strip(lower(location))


def location_text(location: Column, null_text: str | None = NULL_TEXT) -> Column:
    """Cast the location to a string, replacing nulls with ``null_text``."""
    text = location.cast("string")
    return text if null_text is None else coalesce(text, lit(null_text))


def clean_delimiters(text: Column | str, keep_commas: bool = False) -> Column:
    """Replace a run of non-word characters and the following comma with a space, or a comma if ``keep_commas``."""
    # Anchoring at the character before the run keeps the search linear in the length of the run.
    return regexp_replace(
        text, f"(^|{WORD_CHAR}){NON_WORD}+,", "$1," if keep_commas else "$1 "
    )


def split_on_commas(text: Column, keep_commas: bool = False) -> Column:
    """Apply `clean_delimiters`, lowercase and split on commas. Empty segments are preserved.

    Only plain spaces remain around a segment, so ``trim`` is enough to turn it into a location *part*.
    """
    # Fast path: most texts are printable ASCII with a letter before each comma, so cleaning is a no-op.
    # Skipping it for them nearly halves the cost of resolving a row.
    needs_cleaning = text.rlike(r"[^ -+\--~](?<![a-zA-Z],)")
    cleaned = regexp_replace(
        strip(clean_delimiters(text, keep_commas)), f",[{WHITESPACE}]+", ","
    )
    return split(lower(when(needs_cleaning, cleaned).otherwise(text)), ",")


def expand_abbreviation(
    part: Column, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """Expand a location part that exactly matches an abbreviation."""
    expanded = part
    for abbreviation, full_name in abbreviations.items():
        expanded = when(part == abbreviation, full_name).otherwise(expanded)
    return expanded


def words(text: Column | str) -> Column:
    """Tokenize text into maximal runs of letters, numbers and underscores, preserving case."""
    return regexp_extract_all(text, lit(f"{WORD_CHAR}+"), 0)


def normalize_case(
    tokens: Column | str, capitalised: Sequence[str] = CAPITALISED_NAMES
) -> Column:
    """Lowercase an array of words, then restore the case of the ``capitalised`` names, even inside words."""
    text = lower(array_join(tokens, " "))
    for name in capitalised:
        text = replace(text, lit(name.lower()), lit(name))
    return array_remove(split(text, " "), "")


def lowercase_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words."""
    # Lowercasing before tokenizing is cheaper and equivalent except for two capitals: dotted I gains a combining
    # mark that would split the word, and sigma's lowercase form depends on what follows, even beyond the word.
    has_special_casing = contains(text, lit("İ")) | contains(text, lit("Σ"))
    return when(
        has_special_casing, normalize_case(words(text), capitalised=())
    ).otherwise(words(lower(text)))


def contains_any_word(text: Column | str, keywords: Sequence[str]) -> Column:
    """Return true if any of the text's `lowercase_words` is in ``keywords``, ignoring case."""
    keywords = [word.lower() for word in keywords]
    has_word_match = arrays_overlap(lowercase_words(text), lit(keywords))
    if any("σ" in word or "ς" in word for word in keywords):
        return has_word_match
    # A substring prefilter rules out most texts without tokenizing them.
    return (
        array_max(array(*(lower(text).contains(word) for word in keywords)))
        & has_word_match
    )


def _strip_accents_and_lowercase(text: Column | str) -> Column:
    # Spark has no built-in for Unicode decomposition, so call the ICU library that it bundles.
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    has_non_ascii = octet_length(text) > length(text)
    return lower(
        coalesce(when(has_non_ascii, regexp_replace(decomposed, r"\p{M}+", "")), text)
    )


def normalize_text(text: Column | str) -> Column:
    """Strip accents, lowercase, collapse each run of non-word characters to one space, and trim."""
    return trim(regexp_replace(_strip_accents_and_lowercase(text), f"{NON_WORD}+", " "))


def split_and_normalize(text: Column | str) -> Column:
    """Split on commas, normalize each segment as in `normalize_text` and drop empty segments."""
    normalized = regexp_replace(
        _strip_accents_and_lowercase(text), r"[^\p{L}\p{N}_,]+", " "
    )
    return array_remove(split(regexp_replace(trim(normalized), " ?, ?", ","), ","), "")


def character_ngrams(text: Column | str, size: int) -> Column:
    """Return all overlapping character n-grams of length ``size``."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)
