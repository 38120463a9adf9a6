"""Example-based tests and query plan checks for the delimited and span resolvers."""

import re

import pytest

from placetag import DelimitedResolver, DelimitedRules, SpanResolver
from placetag.model import FINEST_FIRST, PLACE_COLUMNS
from placetag.operators.spans import SpanIndex
from placetag.plans.study import Study
from tests.helpers import get_physical_plan, collect_row_counts
from tests.small_gazetteer import AUSTIN, INDIA, MUMBAI, TEXAS

SAME = object()

# (input location, expected DelimitedResolver result, expected SpanResolver result)
CASES = [
    ("India", INDIA, SAME),
    ("USA", ",,,United States", None),
    ("England, UK", ",,England,United Kingdom", None),
    ("Florida", None, SAME),
    ("Florida, US", ",,Florida,United States", SAME),
    ("Georgia", ",,,Georgia", ",,Georgia,United States"),
    ("Pune, Maharashtra", ",Pune,Maharashtra,India", "Pune,Pune,Maharashtra,India"),
    ("Nashik, India", "Nashik,Nashik,Maharashtra,India", SAME),
    ("Konkan, India", ",Konkan,Maharashtra,India", SAME),
    ("Paris, Lamar", "Paris,Lamar,Texas,United States", SAME),
    ("Paris", "Paris,Paris,Ile-de-France,France", SAME),
    ("Austin, Texas, USA", AUSTIN, TEXAS),
    ("Austin, Texas, United States", AUSTIN, SAME),
    ("Travis, Texas, United States", ",Travis,Texas,United States", SAME),
    ("Nowhere, Texas, USA", TEXAS, SAME),
    ("x, y, India", INDIA, SAME),
    ("w, x, y, India", None, INDIA),
    ("Mumbai, Earth", None, MUMBAI),
    ("Texas , USA", None, TEXAS),
    ("West ,Virginia", ",,West Virginia,United States", SAME),
    ("West, Virginia", ",,Virginia,United States", ",,West Virginia,United States"),
    ("India,", None, INDIA),
    (",India", INDIA, SAME),
    ("Texas to Ohio", None, ",,Ohio,United States"),
    ("texas to Ohio", None, TEXAS),
    ("MUMBAI to ohio", None, MUMBAI),
    ("Papua New Guinea", None, ",,,Papua New Guinea"),
    ("Guinea-Bissau", None, ",,,Guinea"),
    ("KwaZulu-Natal", ",,KwaZulu-Natal,South Africa", None),
    ("Washington, D.C.", None, ",,Washington,United States"),
    ("KENYA", None, ",,,Kenya"),
    ("SOUTH AFRICA", ",,,South Africa", None),
    ("MONTRÉAL", "Montréal,,Quebec,Canada", SAME),
    ("Mahé, India", INDIA, SAME),
    ("\tIndia\u00a0", INDIA, SAME),
    ("", None, SAME),
    ("!!!", None, SAME),
    (None, "None,Turin,Piedmont,Italy", SAME),
    ("Void, India", None, SAME),
    ("Georgetown", "Georgetown,,Washington, D.C.,United States", SAME),
    ("Bombay", None, "Mumbai"),
    ("Ville-Marie", None, "Montréal"),
    ("Bombay, India", INDIA, SAME),
    ("word " * 5000 + "Mumbai", None, MUMBAI),
]


@pytest.fixture(scope="module")
def places(frame):
    def resolve(resolver, locations):
        return dict(
            resolver.attach_place(
                frame([(location,) for location in locations], "user_location string")
            ).collect()
        )

    return resolve


def test_delimited_resolver_cases(places, delimited):
    expected = {location: place for location, place, _ in CASES}
    assert places(delimited, expected) == expected


def test_span_resolver_cases(places, spans):
    expected = {
        location: delimited_place if span_place is SAME else span_place
        for location, delimited_place, span_place in CASES
    }
    assert places(spans, expected) == expected


@pytest.mark.parametrize(
    "rules, expected",
    [
        (
            DelimitedRules(keep_commas=True),
            {"Texas , USA": TEXAS, "Texas,, USA": TEXAS, "India,": None},
        ),
        (
            DelimitedRules(null_text=None),
            {None: None, "None": "None,Turin,Piedmont,Italy"},
        ),
        (DelimitedRules(order=FINEST_FIRST), {"Georgia": ",,Georgia,United States"}),
        (DelimitedRules(abbreviations={"tx": "texas"}), {"TX": TEXAS, "USA": None}),
        (
            DelimitedRules(fold=True),
            {
                "MONTREAL!": "Montréal,,Quebec,Canada",
                "v, w, x, Índia 🙂,": INDIA,
                ",": None,
            },
        ),
    ],
)
def test_delimited_resolver_options(places, gazetteer, rules, expected):
    assert places(DelimitedResolver(gazetteer, rules), expected) == expected


def test_alias_cities_resolves_aliases_case_sensitively(places, gazetteer, aliases):
    expected = {
        "Bombay": MUMBAI,
        "bombay": MUMBAI,
        "BOMBAY": None,
        "Ville-Marie": None,
        "Bombay, India": INDIA,
    }
    assert (
        places(SpanResolver(gazetteer, aliases, alias_cities=True), expected)
        == expected
    )


def test_places_are_split_without_trimming_or_inference(frame, spans):
    tagged_df = spans.tag(
        frame(
            [("India",), ("Bombay",), ("Georgetown",), ("the moon",)],
            "user_location string",
        )
    )
    assert set(collect_row_counts(tagged_df.select(*PLACE_COLUMNS[1:]))) == {
        ("", "", "", "India"),
        ("Mumbai", None, None, None),
        ("Georgetown", "", "Washington", " D.C."),
    }


@pytest.mark.parametrize("resolver", ["delimited", "spans"])
def test_tagging_preserves_extra_columns_and_duplicate_rows(request, frame, resolver):
    schema = (
        "place string, `a.b` string, user_location string, name string, words string"
    )
    tagged_df = request.getfixturevalue(resolver).tag(
        frame([("p", "d", "India", "n", "w")] * 3, schema)
    )
    assert tagged_df.columns == [
        "place",
        "a.b",
        "user_location",
        "name",
        "words",
        *PLACE_COLUMNS,
    ]
    assert collect_row_counts(tagged_df) == {
        ("p", "d", "India", "n", "w", INDIA, "", "", "", "India"): 3
    }


@pytest.mark.parametrize("resolver", ["delimited", "spans"])
def test_resolves_custom_input_column(request, frame, resolver):
    df = frame([("India", "Texas")], "home string, user_location string")
    resolved_df = request.getfixturevalue(resolver).attach_place(
        df, "place", column="home"
    )
    assert resolved_df.first().asDict() == {
        "home": "India",
        "user_location": "Texas",
        "place": INDIA,
    }


def test_rejects_input_without_location_column(frame, delimited):
    with pytest.raises(ValueError, match="no user_location"):
        delimited.tag(frame([("India",)], "profile_place string"))


def test_rejects_unknown_dictionary_in_lookup_order(gazetteer):
    with pytest.raises(ValueError, match="known dictionaries"):
        DelimitedResolver(gazetteer, DelimitedRules(order=["planet_mapping"]))


def test_mentions_keep_overlaps_and_duplicates_but_drop_nested_spans(frame):
    entries = [
        ("state_mapping", index, name, name.upper())
        for index, name in enumerate(["a", "a b", "b", "b c", "a b c d"])
    ]
    index = SpanIndex(
        frame(
            entries, "dictionary string, ord bigint, name string, mapped_data string"
        ),
        FINEST_FIRST,
    )
    texts_df = frame(
        [(1, "a b c, b"), (1, "a b c, b"), (1, "a b c d"), (2, None)],
        "id int, text string",
    )
    mentions_df = index.mentions(texts_df, "text", keep=["id"]).select(
        "id", "first_word", "last_word", "place"
    )
    assert collect_row_counts(mentions_df) == {
        (1, 1, 2, "A B"): 2,
        (1, 2, 3, "B C"): 2,
        (1, 4, 4, "B"): 2,
        (1, 1, 4, "A B C D"): 1,
    }


def test_long_text_is_searched_without_truncation(frame, gazetteer):
    mentions_df = SpanIndex(gazetteer, FINEST_FIRST).mentions(
        frame([("in ohio " * 100_000,)], "text string"), "text", []
    )
    assert tuple(mentions_df.selectExpr("count(*)", "max(last_word)").first()) == (
        100_000,
        200_000,
    )


def test_delimited_tagging_avoids_shuffles_and_python_udfs(spark, small_tables):
    plan = get_physical_plan(Study(spark, small_tables).tagged)
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\bExchange\b|Python|Cartesian|NestedLoop", plan)


def test_tagging_supports_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = get_physical_plan(
        Study(spark, small_tables)
        .tagged.where("period = '2021_01'")
        .select("user_country")
    )
    assert "EqualTo(period,2021_01)" in plan
    assert "ReadSchema: struct<period:string,user_location:string>" in plan


def test_nested_spans_are_dropped_regardless_of_join_strategy(
    spark, gazetteer, tiny_budget
):
    # Only the nested span's key is hot enough to be broadcast, so it and the enclosing span match in different joins.
    texts_df = (
        spark.range(3000)
        .selectExpr("if(id % 100 = 0, 'Papua New Guinea ', 'Guinea ') || id AS text")
        .distinct()
    )
    mentions_df = SpanIndex(gazetteer, FINEST_FIRST).mentions(texts_df, "text", keep=[])
    assert collect_row_counts(mentions_df.select("matched_key")) == {
        ("Papua New Guinea",): 30,
        ("Guinea",): 2970,
    }
