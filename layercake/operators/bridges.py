"""Silver bridges: one (entity id, character id) row per element of an id list.

The bridge key (entity id, character id) must be unique and non-null. Given
input with one row per entity id (current rows or gated bronze), a repeated
pair can only come from a list naming a character twice, so the key is checked
row by row inside the generator, before ``explode``: no shuffle or second pass
is needed and the check cannot be pruned away, because every output row depends
on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.functions.ids import id_list_decode, strict_int, strict_url_segment


def checked_id_array(ids: Column, what: str) -> Column:
    """Array of 32-bit character ids from id texts; a bad id or a repeat fails the job."""
    as_int = F.transform(ids, lambda x: strict_int(x, f"{what} character id"))
    repeated = F.size(F.array_distinct(as_int)) != F.size(as_int)
    return F.when(repeated, F.raise_error(F.lit(f"{what}: a list names the same character twice"))) \
        .otherwise(as_int)


def bridge(rows: DataFrame, id_col: str, ids: Column, entity_key: str, what: str) -> DataFrame:
    """Explode an id-text array column into (entity_key, character_id) rows.

    Empty or NULL lists give no rows; ids without a character record are kept.
    """
    return rows.select(
        strict_int(id_col, f"{what}.{entity_key}").alias(entity_key),
        F.explode(checked_id_array(ids, what)).alias("character_id"),
    )


def listed_links(rows: DataFrame, id_col: str, ids: Column, entity_key: str) -> DataFrame:
    """All (entity_key, character_id) pairs as listed, repeats included: what a key check looks at."""
    return rows.select(F.col(id_col).alias(entity_key), F.explode(ids).alias("character_id"))


def url_list_ids(urls: str, what: str) -> Column:
    return F.transform(F.col(urls), lambda u: strict_url_segment(u, what))


def bridge_episode_character(current_episodes: DataFrame) -> DataFrame:
    """Bridge from current episode records (URL lists in ``characters``)."""
    return bridge(current_episodes, "id", url_list_ids("characters", "episode characters"),
                  "episode_id", "bridge_episode_character")


def bridge_location_character(current_locations: DataFrame) -> DataFrame:
    """Bridge from current location records (URL lists in ``residents``)."""
    return bridge(current_locations, "id", url_list_ids("residents", "location residents"),
                  "location_id", "bridge_location_character")


def bridge_from_bronze(bronze: DataFrame, entity_key: str, what: str) -> DataFrame:
    """Bridge from a bronze table whose ``char_ids`` holds list text like ``['1', '2']``."""
    return bridge(bronze, "id", id_list_decode("char_ids"), entity_key, what)


# SQL (DuckDB dialect) giving the same results for the bridges, over the raw record tables.
# The tests compare each query with it.
BRIDGE_EPISODE_CHARACTER_SQL = """
SELECT CAST(id AS INTEGER) AS episode_id, CAST(string_split(u, '/')[6] AS INTEGER) AS character_id
FROM (SELECT id, unnest(characters) AS u
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
            FROM episode_records) WHERE rn = 1)
"""

BRIDGE_LOCATION_CHARACTER_SQL = """
SELECT CAST(id AS INTEGER) AS location_id, CAST(string_split(u, '/')[6] AS INTEGER) AS character_id
FROM (SELECT id, unnest(residents) AS u
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
            FROM location_records) WHERE rn = 1)
"""
