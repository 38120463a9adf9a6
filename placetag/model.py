"""Column names, constants and schemas shared across the library.

A *place* is the string ``city,admin2,admin1,country``; admin2 is a district, admin1 a state, and unknown
levels are empty. A *dictionary* maps keys to places, and the *gazetteer* is all dictionaries in one table.
A *period* is a month formatted as ``yyyy_MM``.
"""

LOCATION = "user_location"

# Tagged tables end in these five columns. Despite its name, the first holds the full place string.
PLACE = "state_abbreviation"
PLACE_FIELDS = ("user_city", "user_admin2", "user_admin1", "user_country")
PLACE_COLUMNS = (PLACE, *PLACE_FIELDS)

# Composite key for a state, since state names are not unique across countries.
STATE_COLUMNS = ("user_country", "user_admin1")

# The message columns included in row-level reports.
MESSAGE_KEY_COLUMNS = ("message_id", "period", LOCATION)

LEVELS = ("city", "admin2", "admin1", "country")

# The levels that make up the keys of each dictionary, from the coarsest dictionary to the finest.
KEY_LEVELS = {
    "country_mapping": ("country",),
    "state_mapping": ("admin1",),
    "city_mapping_overall": ("city",),
    "state_country_mapping": ("admin1", "country"),
    "district_country_mapping": ("admin2", "country"),
    "district_state_mapping": ("admin2", "admin1"),
    "city_country_mapping": ("city", "country"),
    "city_state_mapping": ("city", "admin1"),
    "city_admin2_mapping": ("city", "admin2"),
    "district_state_country_mapping": ("admin2", "admin1", "country"),
    "city_state_country_mapping": ("city", "admin1", "country"),
}
DICTIONARIES = tuple(KEY_LEVELS)
CITY_DICTIONARY = "city_mapping_overall"

# Dictionary priorities: the comma-based resolver uses the first order, the word-span resolver the second.
COARSEST_FIRST = DICTIONARIES
FINEST_FIRST = (
    "city_admin2_mapping",
    "city_state_mapping",
    "city_state_country_mapping",
    "city_country_mapping",
    "city_mapping_overall",
    "district_state_mapping",
    "district_state_country_mapping",
    "district_country_mapping",
    "state_mapping",
    "state_country_mapping",
    "country_mapping",
)

# Lookup key columns of the alias table, in priority order.
ALIAS_LOOKUPS = ("city_alias", "city_alias_clean")

# The placeholder that the resolvers look up when the location is null.
NULL_TEXT = "None"

MESSAGES_SCHEMA = (
    "message_id bigint, user_id bigint, period string, created_at timestamp_ntz, collected_at timestamp_ntz, "
    "message string, lang string, user_location string, latitude double, longitude double, "
    "reply_to_id bigint, reply_to_user_id bigint"
)
PLACE_SCHEMA = ", ".join(f"{name} string" for name in PLACE_COLUMNS)
TAGGED_SCHEMA = f"{MESSAGES_SCHEMA}, {PLACE_SCHEMA}"
GAZETTEER_SCHEMA = "dictionary string, ord bigint, name string, mapped_data string"
ALIASES_SCHEMA = "ord bigint, city_alias string, city_alias_clean string, city string"
COUNTRY_LISTS_SCHEMA = "list_name string, country string"
DUMP_LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
LABELS_SCHEMA = "label_id bigint, user_location string, annotator string, is_place boolean, country string"
REGISTER_SCHEMA = (
    "city_id bigint, city string, admin2 string, admin1 string, country string, country_code string, "
    "latitude double, longitude double, population bigint"
)
EDITS_SCHEMA = "edit_id bigint, edited_at timestamp_ntz, dictionary string, name string, edit_kind string, mapped_data string"
