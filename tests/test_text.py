"""Test that the text functions match Python's Unicode handling on randomly generated strings."""

import random
import re
import unicodedata

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, size

from placetag import DelimitedRules
from placetag.functions import text
from placetag.functions.places import comma_suffixes

ALPHABET = [
    *"aZ_9,,,  .-'\t\n\r\x1c\x85 \u3000 \u200béİΣςß²\u0301한𝐀🙂K",
    "usa",
    "Dose",
    "kenya",
]


@pytest.fixture(scope="module")
def evaluate(frame):
    rng = random.Random(0)
    samples = {
        "".join(rng.choices(ALPHABET, k=rng.randint(0, 9))) for _ in range(20_000)
    }
    df = frame([(sample,) for sample in samples], "user_location string")
    return lambda column: dict(df.select("user_location", column).collect())


def fold(sample):
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", sample)
        if not unicodedata.category(c).startswith("M")
    )
    return " ".join(re.findall(r"\w+", unaccented.lower()))


@pytest.mark.parametrize("keep_commas", [False, True])
def test_location_parts_are_cleaned_lowercased_and_trimmed(evaluate, keep_commas):
    for sample, parts in evaluate(
        DelimitedRules(keep_commas=keep_commas).pieces()
    ).items():
        cleaned = re.sub(r"\W+,", "," if keep_commas else " ", sample)
        assert [part.strip(" ") for part in parts] == [
            expected.strip() for expected in cleaned.lower().split(",")
        ], sample


def test_words_are_runs_of_letters_numbers_and_underscores(evaluate):
    for sample, words in evaluate(text.words("user_location")).items():
        assert words == re.findall(r"\w+", sample)


def test_words_are_lowercased_individually(evaluate):
    for sample, words in evaluate(text.lowercase_words("user_location")).items():
        assert words == [word.lower() for word in re.findall(r"\w+", sample)]


@pytest.mark.parametrize("wanted", [["dose", "k"], ["aς"]])
def test_keywords_match_whole_words_case_insensitively(evaluate, wanted):
    for sample, has_match in evaluate(
        text.contains_any_word("user_location", wanted)
    ).items():
        assert has_match == any(
            word.lower() in wanted for word in re.findall(r"\w+", sample)
        ), sample


def test_terms_are_lowercased_and_trimmed(evaluate):
    for sample, term in evaluate(text.normalize_term("user_location")).items():
        assert term == sample.lower().strip()


def test_normalization_lowercases_and_removes_accents_and_punctuation(evaluate):
    for sample, normalized in evaluate(text.normalize_text("user_location")).items():
        assert normalized == fold(sample)
    for sample, parts in evaluate(text.split_and_normalize("user_location")).items():
        assert parts == [part for part in map(fold, sample.split(",")) if part], sample


def test_normalize_case_capitalizes_country_names_even_inside_words(frame):
    df = frame([(["SOUTH", "AFRICAN", "Anti_KENYA"],), ([],)], "words array<string>")
    assert [row[0] for row in df.select(text.normalize_case("words")).collect()] == [
        ["South", "African", "anti_Kenya"],
        [],
    ]


def test_long_punctuation_run_is_cleaned_in_linear_time(spark):
    df = spark.range(1).select(
        concat(repeat(lit("! "), 500_000), col("id")).alias("user_location")
    )
    assert df.select(size(DelimitedRules().pieces())).first()[0] == 1


def test_comma_suffixes_returns_suffix_after_each_comma(frame):
    row = (
        frame([("a,,Korea, Rep.",)], "place string")
        .select(comma_suffixes("place"))
        .first()
    )
    assert row[0] == [",Korea, Rep.", "Korea, Rep.", " Rep."]
