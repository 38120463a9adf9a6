"""A synthetic test gazetteer with one entry for each resolver rule and edge case."""

import csv

from placetag.model import DICTIONARIES

INDIA, TEXAS = ",,,India", ",,Texas,United States"
MUMBAI = "Mumbai,Konkan,Maharashtra,India"
AUSTIN = "Austin,Travis,Texas,United States"

_ROWS = [
    ("country_mapping", "india", INDIA),
    ("country_mapping", "united states", ",,,United States"),
    ("country_mapping", "south africa", ",,,South Africa"),
    ("country_mapping", "georgia", ",,,Georgia"),
    ("country_mapping", "Kenya", ",,,Kenya"),
    ("country_mapping", "Guinea", ",,,Guinea"),
    ("country_mapping", "Guinea-Bissau", ",,,Guinea-Bissau"),
    ("country_mapping", "Papua New Guinea", ",,,Papua New Guinea"),
    ("country_mapping", " ", ",,, "),
    ("state_mapping", "texas", TEXAS),
    ("state_mapping", "ohio", ",,Ohio,United States"),
    ("state_mapping", "georgia", ",,Georgia,United States"),
    ("state_mapping", "virginia", ",,Virginia,United States"),
    ("state_mapping", "west virginia", ",,West Virginia,United States"),
    ("state_mapping", "washington", ",,Washington,United States"),
    ("state_mapping", "washington, d.c.", ",,Washington, D.C.,United States"),
    ("state_mapping", "kwazulu-natal", ",,KwaZulu-Natal,South Africa"),
    ("state_mapping", None, ",,Indiana,United States"),
    ("state_country_mapping", "texas united states", TEXAS),
    ("state_country_mapping", "florida us", ",,Florida,United States"),
    ("state_country_mapping", "england united kingdom", ",,England,United Kingdom"),
    ("city_mapping_overall", "Mumbai", MUMBAI),
    ("city_mapping_overall", "mumbai", MUMBAI),
    ("city_mapping_overall", "paris", "Paris,Lamar,Texas,United States"),
    ("city_mapping_overall", "paris", "Paris,Paris,Ile-de-France,France"),
    (
        "city_mapping_overall",
        "georgetown",
        "Georgetown,,Washington, D.C.,United States",
    ),
    ("city_mapping_overall", "montréal", "Montréal,,Quebec,Canada"),
    ("city_mapping_overall", "none", "None,Turin,Piedmont,Italy"),
    ("city_admin2_mapping", "paris lamar", "Paris,Lamar,Texas,United States"),
    ("city_state_mapping", "pune maharashtra", "Pune,Pune,Maharashtra,India"),
    ("city_country_mapping", "nashik india", "Nashik,Nashik,Maharashtra,India"),
    ("city_country_mapping", "void india", None),
    ("city_state_country_mapping", "austin texas united states", AUSTIN),
    ("district_state_mapping", "pune maharashtra", ",Pune,Maharashtra,India"),
    ("district_country_mapping", "konkan india", ",Konkan,Maharashtra,India"),
    (
        "district_state_country_mapping",
        "travis texas united states",
        ",Travis,Texas,United States",
    ),
]
ENTRIES = [
    (dictionary, index, name, place)
    for index, (dictionary, name, place) in enumerate(_ROWS)
]

ALIASES = [
    (0, "Bombay", "bombay", "Mumbai"),
    (1, "Ville-Marie", "Ville Marie", "Montréal"),
]


def write_files(folder):
    """Write the dictionary and alias CSVs with an unnamed index column, mimicking an external tool."""
    folder.mkdir(parents=True)
    for dictionary in DICTIONARIES:
        with open(
            folder / f"{dictionary}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            rows = [entry[1:] for entry in ENTRIES if entry[0] == dictionary]
            csv.writer(file).writerows([("", "name", "mapped_data"), *rows])
    with open(folder / "cityAlias2city.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [("", "city_alias", "city alias clean", "city"), *ALIASES]
        )
    return str(folder)
