"""Gold views: inner equi-joins of the silver dimensions through the bridges.

Joins are declared and left to Catalyst and adaptive execution: a side is
broadcast only when its measured size at run time is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, otherwise the join is a
sort-merge join whose skewed partitions (hot characters listed by most
episodes) adaptive execution splits. Nothing forces a broadcast of data whose
size grows with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _characters(dim_character: DataFrame, key: str = "character_id") -> DataFrame:
    return dim_character.select(
        F.col("id").alias(key), "character_name", "status",
        F.col("type").alias("character_type"), "gender",
    )


def _episodes(dim_episode: DataFrame) -> DataFrame:
    return dim_episode.select(F.col("id").alias("episode_id"), "episode_name", "air_date", "episode")


def _locations(dim_location: DataFrame) -> DataFrame:
    return dim_location.select(
        F.col("id").alias("location_id"), "location_name",
        F.col("type").alias("location_type"), F.col("dimension").alias("location_dimension"),
    )


def character_episode_view(dim_character: DataFrame, bridge_ec: DataFrame, dim_episode: DataFrame) -> DataFrame:
    """One row per appearance whose character and episode both exist."""
    joined = bridge_ec.join(_characters(dim_character), "character_id").join(_episodes(dim_episode), "episode_id")
    return joined.select(
        "character_id", "episode_id", "character_name", "episode_name", "status",
        "character_type", "gender", "air_date", "episode",
    )


LOCATION_VIEW_COLUMNS = (
    "location_id", "character_name", "location_name", "gender", "location_type",
    "location_dimension", "status", "character_type",
)


def character_location_view(dim_character: DataFrame, bridge_lc: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Residency view, intended form: the resident character joined by its own id."""
    joined = bridge_lc.join(_characters(dim_character), "character_id").join(_locations(dim_location), "location_id")
    return joined.select(*LOCATION_VIEW_COLUMNS)


def character_location_view_as_written(
    dim_character: DataFrame, bridge_lc: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Residency view as originally defined: the character whose id equals the location id.

    A matching location shows that one character repeated once per resident.
    """
    chars = _characters(dim_character, key="location_id")
    joined = bridge_lc.select("location_id").join(chars, "location_id").join(_locations(dim_location), "location_id")
    return joined.select(*LOCATION_VIEW_COLUMNS)


def character_episode_location_view(
    dim_character: DataFrame,
    bridge_ec: DataFrame,
    dim_episode: DataFrame,
    bridge_lc: DataFrame,
    dim_location: DataFrame,
    spread: int = 16,
) -> DataFrame:
    """Per character, every episode it appears in paired with every location it resides at.

    The residency side (few rows per character) is joined to its dimensions first
    and repeated ``spread`` times, so that the episodes of a character that appears
    almost everywhere are paired in that many tasks, not in one.
    """
    chars = _characters(dim_character)
    residency = bridge_lc.join(_locations(dim_location), "location_id")
    appearances = bridge_ec.join(_episodes(dim_episode), "episode_id")
    residents = residency.join(chars, "character_id").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    appearances = appearances.withColumn("part", F.pmod(F.hash("episode_id"), F.lit(spread)))
    joined = appearances.join(residents, ["character_id", "part"])
    return joined.select(
        "character_id", "episode_id", "location_id", "character_name", "episode_name", "location_name",
        F.col("status").alias("character_status"), "character_type", "gender", "air_date", "episode",
        "location_type", "location_dimension",
    )


def episode_documents(dim_episode: DataFrame, bridge_ec: DataFrame, dim_character: DataFrame) -> DataFrame:
    """One row per episode with its cast as a list in order of character_id; characters without a record stay in it."""
    known = dim_character.select(F.col("id").alias("character_id"), "character_name", "status")
    cast = bridge_ec.join(known, "character_id", "left").groupBy("episode_id").agg(
        F.array_sort(F.collect_list(F.struct("character_id", "character_name", "status"))).alias("characters"))
    return _episodes(dim_episode).join(cast, "episode_id", "left").select(
        "episode_id", "episode_name", "air_date", "episode",
        F.coalesce("characters", F.array().cast(cast.schema["characters"].dataType)).alias("characters"))


# SQL (DuckDB dialect) giving the same results for the views, over the raw record tables.
# The tests compare each query with it.
def _silver_cte() -> str:
    from layercake.operators.bridges import BRIDGE_EPISODE_CHARACTER_SQL, BRIDGE_LOCATION_CHARACTER_SQL
    from layercake.operators.dimensions import DIM_CHARACTER_SQL, DIM_EPISODE_SQL, DIM_LOCATION_SQL
    return (f"WITH dc AS ({DIM_CHARACTER_SQL}), de AS ({DIM_EPISODE_SQL}), dl AS ({DIM_LOCATION_SQL}),"
            f" bec AS ({BRIDGE_EPISODE_CHARACTER_SQL}), blc AS ({BRIDGE_LOCATION_CHARACTER_SQL})")


SILVER_CTE = _silver_cte()

CHARACTER_EPISODE_VIEW_SQL = SILVER_CTE + """
SELECT dc.id AS character_id, de.id AS episode_id, dc.character_name, de.episode_name, dc.status,
       dc.type AS character_type, dc.gender, de.air_date, de.episode
FROM dc JOIN bec ON dc.id = bec.character_id JOIN de ON bec.episode_id = de.id
"""

CHARACTER_LOCATION_VIEW_SQL = SILVER_CTE + """
SELECT dl.id AS location_id, dc.character_name, dl.location_name, dc.gender, dl.type AS location_type,
       dl.dimension AS location_dimension, dc.status, dc.type AS character_type
FROM dc JOIN blc ON dc.id = blc.character_id JOIN dl ON blc.location_id = dl.id
"""

CHARACTER_LOCATION_VIEW_AS_WRITTEN_SQL = SILVER_CTE + """
SELECT dl.id AS location_id, dc.character_name, dl.location_name, dc.gender, dl.type AS location_type,
       dl.dimension AS location_dimension, dc.status, dc.type AS character_type
FROM dc JOIN blc ON dc.id = blc.location_id JOIN dl ON blc.location_id = dl.id
"""

CHARACTER_EPISODE_LOCATION_VIEW_SQL = SILVER_CTE + """
SELECT dc.id AS character_id, de.id AS episode_id, dl.id AS location_id, dc.character_name, de.episode_name,
       dl.location_name, dc.status AS character_status, dc.type AS character_type, dc.gender, de.air_date,
       de.episode, dl.type AS location_type, dl.dimension AS location_dimension
FROM dc JOIN bec ON dc.id = bec.character_id JOIN de ON bec.episode_id = de.id
        JOIN blc ON blc.character_id = dc.id JOIN dl ON blc.location_id = dl.id
"""
