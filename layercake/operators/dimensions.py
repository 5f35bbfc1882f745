"""Bronze tables and silver dimensions of characters, episodes and locations.

Bronze is the loosely typed landing copy: text as fetched, '' read as NULL,
length limits of the declared VARCHAR columns enforced. Silver dimensions are
typed and cleaned, one row per id. Every function is one ``select``: no shuffle,
fused into the scan's whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.functions.dates import parse_long_date
from layercake.functions.ids import id_list_encode, strict_int, strict_url_segment
from layercake.functions.text import clean_text, empty_to_null, fit_varchar, recode
from layercake.model import (
    BRONZE_LIMITS,
    CHARACTER_TEXT,
    EPISODE_TEXT,
    GENDER_CODES,
    GENDER_FALLBACK,
    LIST_FIELD,
    LOCATION_TEXT,
)


def _bronze_text(name: str, entity: str) -> F.Column:
    col = empty_to_null(name)
    limit = BRONZE_LIMITS[entity].get(name)
    return (fit_varchar(col, limit, f"bronze {entity}.{name}") if limit else col).alias(name)


def _bronze_id_list(entity: str) -> F.Column:
    urls = F.col(LIST_FIELD[entity])
    segs = F.transform(urls, lambda u: strict_url_segment(u, f"{entity} {LIST_FIELD[entity]}"))
    return id_list_encode(segs).alias("char_ids")


def bronze_character(current: DataFrame) -> DataFrame:
    """Bronze character rows: id as decimal text, text as fetched with '' as NULL."""
    return current.select(
        F.col("id").cast("string").alias("id"),
        *[_bronze_text(c, "character") for c in ("name", "status", "type", "gender", "image")],
    )


def bronze_episode(current: DataFrame) -> DataFrame:
    """Bronze episode rows: INT id, text with '' as NULL, character ids as list text."""
    return current.select(
        strict_int("id", "bronze episode.id").alias("id"),
        *[_bronze_text(c, "episode") for c in ("name", "air_date", "episode")],
        _bronze_id_list("episode"),
    )


def bronze_location(current: DataFrame) -> DataFrame:
    """Bronze location rows: INT id, text with '' as NULL, resident ids as list text."""
    return current.select(
        strict_int("id", "bronze location.id").alias("id"),
        *[_bronze_text(c, "location") for c in ("name", "type", "dimension")],
        _bronze_id_list("location"),
    )


def dim_character(rows: DataFrame) -> DataFrame:
    """Silver character dimension from current or bronze rows (id, name, status, type, gender)."""
    return rows.select(
        strict_int("id", "dim_character.id").alias("id"),
        *[clean_text(src, default).alias(out) for src, out, default in CHARACTER_TEXT],
        recode("gender", GENDER_CODES, GENDER_FALLBACK).alias("gender"),
    )


def dim_episode(rows: DataFrame) -> DataFrame:
    """Silver episode dimension from current or bronze rows (id, name, air_date, episode)."""
    name, code = EPISODE_TEXT
    return rows.select(
        strict_int("id", "dim_episode.id").alias("id"),
        clean_text(name[0], name[2]).alias(name[1]),
        parse_long_date(empty_to_null("air_date")).alias("air_date"),
        clean_text(code[0], code[2]).alias(code[1]),
    )


def dim_location(rows: DataFrame) -> DataFrame:
    """Silver location dimension from current or bronze rows (id, name, type, dimension)."""
    return rows.select(
        strict_int("id", "dim_location.id").alias("id"),
        *[clean_text(src, default).alias(out) for src, out, default in LOCATION_TEXT],
    )


# SQL (DuckDB dialect) giving the same results for the silver dimensions, over the raw record tables.
# The tests compare each query with it.
CURRENT_CHARACTER_ROWS = """
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
                 FROM character_records) WHERE rn = 1"""
CURRENT_EPISODE_ROWS = """
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
                 FROM episode_records) WHERE rn = 1"""
CURRENT_LOCATION_ROWS = """
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
                 FROM location_records) WHERE rn = 1"""

DIM_CHARACTER_SQL = f"""
SELECT CAST(id AS INTEGER) AS id,
       trim(coalesce(nullif(name, ''), 'unknown'), ' ') AS character_name,
       trim(coalesce(nullif(status, ''), 'unknown'), ' ') AS status,
       trim(coalesce(nullif(type, ''), 'unkown'), ' ') AS type,
       CASE WHEN upper(gender) IN ('MALE', 'M') THEN 'male'
            WHEN upper(gender) IN ('FEMALE', 'F') THEN 'female'
            ELSE 'unkown' END AS gender
FROM ({CURRENT_CHARACTER_ROWS})
"""

DIM_EPISODE_SQL = f"""
SELECT CAST(id AS INTEGER) AS id,
       trim(coalesce(nullif(name, ''), 'unkown'), ' ') AS episode_name,
       CAST(strptime(regexp_replace(trim(nullif(air_date, ''), ' '), ' +', ' ', 'g'), '%B %d, %Y') AS DATE) AS air_date,
       trim(coalesce(nullif(episode, ''), 'unknown'), ' ') AS episode
FROM ({CURRENT_EPISODE_ROWS})
"""

DIM_LOCATION_SQL = f"""
SELECT CAST(id AS INTEGER) AS id,
       trim(nullif(name, ''), ' ') AS location_name,
       trim(coalesce(nullif(type, ''), 'unknown'), ' ') AS type,
       trim(coalesce(nullif(dimension, ''), 'unkown'), ' ') AS dimension
FROM ({CURRENT_LOCATION_ROWS})
"""

BRONZE_CHARACTER_SQL = f"""
SELECT CAST(id AS VARCHAR) AS id, nullif(name, '') AS name, nullif(status, '') AS status,
       nullif(type, '') AS type, nullif(gender, '') AS gender, nullif(image, '') AS image
FROM ({CURRENT_CHARACTER_ROWS})
"""

BRONZE_LOCATION_SQL = f"""
SELECT CAST(id AS INTEGER) AS id, nullif(name, '') AS name, nullif(type, '') AS type,
       nullif(dimension, '') AS dimension,
       '[' || array_to_string(list_transform(residents, lambda u: '''' || string_split(u, '/')[6] || ''''), ', ') || ']'
         AS char_ids
FROM ({CURRENT_LOCATION_ROWS})
"""
