"""A small synthetic study for edge-case tests. All texts and malformed lines are fictional.

Values are sampled from short lists to produce many ties, duplicates and hot keys.
"""

import random
from datetime import datetime, timedelta

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placetag.sources.tables import SCHEMAS, table_path
from tests.small_gazetteer import ALIASES, ENTRIES, INDIA, MUMBAI, TEXAS

NON_PLACES = [None, "", " ", ",", "!!!", "NULL", "\\N", "🌍", "None"]
NON_PLACES += ["the moon", "The Moon ", "the mood", "the wood", "thewood"]

LOCATIONS = NON_PLACES + [
    "India",
    "\tIndia\u00a0",
    "India,",
    ",India",
    "Indai",
    "x, y, India",
    "w, x, y, India",
]
LOCATIONS += [
    "Void, India",
    "USA",
    "Texas , USA",
    "Texas., USA",
    "Texas,\u3000USA",
    "Texs, USA",
    "Austin, Texas, USA",
]
LOCATIONS += [
    "England, UK",
    "Florida",
    "Georgia",
    "Paris",
    "Paris, Lamar",
    "Pune, Maharashtra",
    "Mumbai",
    "Mumbay",
]
LOCATIONS += [
    "MONTRÉAL",
    "Montre\u0301al",
    "Georgetown",
    "Bombay",
    "Old Bombay",
    "Ville-Marie",
    "Kenya to Mumbai",
]
LOCATIONS += [
    "texas\nGuinea",
    "Papua New Guinea",
    "West, Virginia",
    "Nashik",
    "Stub",
    "KENYA",
    "𝐀 , India",
]
LOCATIONS += ["far " * 40 + "ohio"]

TEXTS = [
    None,
    "",
    " padded ",
    "NULL",
    "\\N",
    'say "hi", ok\\',
    "two\nlines",
    "two\r\nlines\r",
    "#Vaccine!",
]
TEXTS += [
    "antivaccine",
    "second-DOSE in Mumbai",
    "Papua New Guinea and Guinea",
    "west virginia texas united states",
]
TEXTS += ["жираф 🙂 m²"]

POINTS = [
    (None, None),
    (None, 3.0),
    (0.0, 0.0),
    (91.0, 10.0),
    (float("nan"), 1.0),
    (19.0, float("inf")),
]
POINTS += [
    (19.1, 72.9),
    (19.0, 72.8),
    (30.3, -97.7),
    (90.0, 0.0),
    (-90.0, 180.0),
    (-17.0, 179.99),
    (-17.0, -180.0),
]
POINTS += [(0.0, 5.0)]

_START = datetime(2020, 11, 30, 23)
_OFFSETS = [
    timedelta(days=days, minutes=minutes)
    for days in (0, 1, 40, 400, 730)
    for minutes in (0, 20, 59, 60, 61)
]
_DELAYS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(days=7),
    timedelta(days=7, microseconds=1),
    timedelta(days=-300),
]


def messages(count=600, seed=1):
    choice, rows = random.Random(seed).choice, []
    for _ in range(count):
        collected_at = _START + choice(_OFFSETS)
        user_id = choice([1, 1, 1, None, *range(2, 14)])
        period = choice([collected_at.strftime("%Y_%m")] * 9 + ["2021_06"])
        created_at = choice([None, *(collected_at - delay for delay in _DELAYS)])
        content = (
            choice(TEXTS),
            choice(["qaa", "qab", "", None]),
            choice(LOCATIONS[:14] if user_id in (9, 10, 11) else LOCATIONS),
        )
        reply = (
            choice([None, 5]),
            choice([None, None, None, 1, (user_id or 0) + 1, (user_id or 0) + 20]),
        )
        rows.append(
            (
                choice(range(300)),
                user_id,
                period,
                created_at,
                collected_at,
                *content,
                *choice(POINTS),
                *reply,
            )
        )
    return rows + rows[:40] + rows[:1] * 100


def dump_lines(seed=2):
    choice = random.Random(seed).choice
    default_header = "message_id,user_id,created_at,message,user_location"
    headers = {
        "a/msgs_2022_01.csv": default_header,
        "b/msgs_2022_01.csv": "user_location,message_id,user_location",
        "msgs_2022_02.csv": default_header,
        "a/msgs_2022_03.csv": "message_id,place",
        "a/msgs_2022_04.csv.tmp": default_header,
        "a/msgs_2022_13.csv": 'message_id,"user_location',
    }
    lines = [
        "",
        "  ",
        "\t",
        default_header,
        "1,2,3,text,India",
        '1,,"","a ""b"", c","Austin, Texas, USA"',
        "India,7",
    ]
    lines += [
        "1,2,3,4,USA,6",
        '1,2,3,"opens',
        'closes",Texas',
        '1,2,3,stray " quote,India',
        '1,2,3,"a"b,India',
    ]
    lines += ["1,2,3,back\\,", '""', '"']
    rows = [("a/msgs_2022_05.csv", 9, default_header)]
    for path, header in headers.items():
        rows += [
            (path, -3, header),
            *((path, 5000 * index, choice(lines)) for index in range(40)),
        ]
    return rows


def build_tables():
    choice = random.Random(3).choice
    extra_entries = [
        ("city_mapping_overall", 90, "Stub", "Stub,India"),
        ("city_mapping_overall", 91, "NA", "NA,,,India"),
        ("city_country_mapping", 92, "Void India", None),
        ("state_mapping", 93, " two  spaces", INDIA),
        ("state_mapping", 94, "", None),
        ("stateAlias2state", 0, "TX", TEXAS),
        ("landmark_mapping", 0, "Gateway", MUMBAI),
    ]
    extra_aliases = [
        ("Old Bombay", "old bombay", "Bombay"),
        ("Old", None, "Nowhere"),
        ("Ring", "ring", "Loop"),
    ]
    extra_aliases += [
        ("Loop", "", "Ring"),
        ("Way", None, "Ring"),
        ("Self", "self", None),
        ("Self", "self", "Self"),
    ]
    extra_aliases += [
        (None, "Old Bombay", "Greater Mumbai"),
        ("Ohio", "ohio", "Mumbai"),
    ]
    countries = [
        "India",
        "India",
        "",
        "United States",
        "United Kingdom",
        "Guinea",
        "Kenya",
        "Canada",
        "Italy",
        "FRANCE",
    ]
    edit_keys = [
        ("country_mapping", "INDIA"),
        ("state_mapping", "india"),
        ("city_mapping_overall", "the moon"),
    ]
    edit_keys += [
        ("city_state_country_mapping", "Austin Texas United States"),
        ("new_mapping", "x"),
        ("state_mapping", None),
    ]
    return {
        "messages": messages(),
        "dump_lines": dump_lines(),
        "gazetteer": ENTRIES + extra_entries,
        "city_aliases": ALIASES
        + [(index, *alias) for index, alias in enumerate(extra_aliases, start=10)],
        "country_lists": [("study", name) for name in countries]
        + [
            ("odd/name", "D.C."),
            ("odd/name", "Georgia"),
            ("blank", ""),
        ],
        "location_labels": [
            (
                index,
                choice(LOCATIONS),
                "rater",
                choice([True, True, False, None]),
                choice(["India", "United States", "", None]),
            )
            for index in range(200)
        ],
        "city_register": [
            (7, "Mumbai", "Konkan", "Maharashtra", "India", "IN", 19.0, 72.8, 900),
            (3, "Twin", None, "Maharashtra", "India", None, 19.0, 72.8, None),
            (8, "Mumbai", "Konkan", "Maharashtra", "India", "IN", 19.5, 72.0, 1000),
            (4, "Austin", "Travis", "Texas", "United States", "US", 30.27, -97.74, 0),
            (
                5,
                "Georgetown",
                "",
                "Washington, D.C.",
                "United States",
                "US",
                None,
                None,
                50,
            ),
            (6, "Georgetown", None, None, "Guyana", "", 0.0, 0.0, 50),
            (9, "Edge", None, "", "Fiji", "FJ", -17.0, -179.95, 5),
            (2, "North", None, None, "Ghana", "GH", 1.0, 5.0, 5),
            (1, "South", None, None, "Ghana", "GH", -1.0, 5.0, 5),
        ],
        "gazetteer_edits": [
            (
                index,
                _START + choice(_OFFSETS),
                *choice(edit_keys),
                choice(["put", "put", "drop", "PUT", None]),
                choice([TEXAS, "A,B,C,D", None]),
            )
            for index in range(60)
        ],
    }


def write(data_dir, tables):
    """Write tables, given as lists of tuples, to Parquet files in ``data_dir``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        rows = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pyarrow.parquet.write_table(
            pyarrow.Table.from_pylist(rows, arrow_schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
