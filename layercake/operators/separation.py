"""How many steps through shared episodes lie between characters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.storage import Warehouse


def degrees_of_separation(links: DataFrame, chosen: int = 1) -> DataFrame:
    """Per character of ``links`` (episode_id, character_id): steps to ``chosen``, NULL if out of reach.

    Each round goes from the characters reached last to their episodes and from there to
    characters not reached before, so no pair of characters is ever formed. Rounds are
    stored, one partition per degree; there are as many as the farthest character is away.
    """
    spark = links.sparkSession
    wh = Warehouse.for_run(spark, "degrees_of_separation")
    links, path = wh.write(links, "walk", "links"), wh.path("walk", "reached")
    newest, degree = links.filter(F.col("character_id") == chosen).select("character_id").distinct(), 0
    while True:
        newest.write.parquet(f"{path}/degree={degree}")
        reached = spark.read.schema("character_id int, degree int").parquet(path)
        last = reached.filter(F.col("degree") == degree)
        if last.isEmpty():
            return links.select("character_id").distinct().join(reached, "character_id", "left")
        episodes = links.join(last, "character_id", "left_semi").select("episode_id").distinct()
        newest = links.join(episodes, "episode_id", "left_semi").select("character_id").distinct() \
            .join(reached, "character_id", "left_anti")
        degree += 1
