"""The character, episode and location model: fields, defaults and limits.

The operators are generic over column names; this module is the one configuration
of them that the refresh jobs use. The literal values below are output data and
must stay exactly as written, including the misspelling ``unkown``.
"""

from __future__ import annotations

ENTITIES = ("character", "episode", "location")

# Raw record table of each entity.
RECORD_TABLES = {
    "character": "character_records",
    "episode": "episode_records",
    "location": "location_records",
}

# Fields kept from a raw record, in bronze column order.
KEPT_FIELDS = {
    "character": ("id", "name", "status", "type", "gender", "image"),
    "episode": ("id", "name", "air_date", "episode", "characters"),
    "location": ("id", "name", "type", "dimension", "residents"),
}

# The list field holding character URLs, per entity that has one.
LIST_FIELD = {"episode": "characters", "location": "residents"}

# Bronze text length limits in characters (VARCHAR(n) columns of bronze).
BRONZE_LIMITS = {
    "character": {"name": 40, "gender": 10, "image": 100},
    "episode": {"name": 50, "air_date": 20, "episode": 20},
    "location": {},
}

# Silver text length limits in characters (VARCHAR(n) columns of silver).
SILVER_LIMITS = {
    "dim_character": {"character_name": 100, "status": 100, "type": 250, "gender": 10},
    "dim_episode": {"episode_name": 100, "episode": 100},
    "dim_location": {"location_name": 300, "type": 300, "dimension": 300},
}

# Value that replaces a null text in each silver column; None keeps the null.
# (source field, silver column, default)
CHARACTER_TEXT = (
    ("name", "character_name", "unknown"),
    ("status", "status", "unknown"),
    ("type", "type", "unkown"),
)
EPISODE_TEXT = (
    ("name", "episode_name", "unkown"),
    ("episode", "episode", "unknown"),
)
LOCATION_TEXT = (
    ("name", "location_name", None),
    ("type", "type", "unknown"),
    ("dimension", "dimension", "unkown"),
)

# Gender recode: upper-cased raw spellings per output value, and the fallback.
GENDER_CODES = {"male": ("MALE", "M"), "female": ("FEMALE", "F")}
GENDER_FALLBACK = "unkown"

# Position of the id in a character URL split on '/':
# https://host/api/character/<id> -> ['https:', '', host, 'api', 'character', id]
URL_ID_SEGMENT = 5
