"""Characters whose names are equal or one typing error apart.

Names are never compared in pairs. Each distinct name is written once as it is and once
without each of its letters, and equal texts meet. Two names that differ by one replaced
letter lack it at the same place of the same text; two swapped letters are one letter
missing at neighbouring places; and one letter too many leaves the other name. Only the
text, the letter, its place and an id travel, and at most one alphabet of names can share
a text and place, so no group grows with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def comparable(name: Column) -> Column:
    """Lower case, white space trimmed and each run of it one space; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " ")), F.lit(""))


def probable_duplicates(characters: DataFrame) -> DataFrame:
    """Per id of ``characters`` (id, name) with a match: the closest other id, ties by the smaller one, and its distance."""
    named = characters.select("id", "name", comparable(F.col("name")).alias("key")).filter("key IS NOT NULL")
    keys = named.groupBy("key").agg(F.min(F.struct("id", "name")).alias("first"), F.count("*").alias("n"))

    shared = named.join(keys.filter("n > 1"), "key")
    others = shared.filter(F.col("id") != F.col("first.id"))
    second = others.groupBy("key").agg(F.min(F.struct("id", "name")).alias("match"), F.first("first").alias("first"))
    equal = others.select("id", "name", F.col("first").alias("match")).unionByName(second.select("first.*", "match"))

    # Place 0 is the name as it is.
    place = F.col("place")
    places = keys.select("first.id", "key", F.explode(F.sequence(F.lit(0), F.char_length("key"))).alias("place"))
    texts = places.select(
        "id", "place", F.when(place > 0, F.substr("key", place, F.lit(1))).alias("letter"),
        F.concat(F.substr("key", F.lit(1), place - 1), F.substr("key", place + 1, F.char_length("key"))).alias("text"))
    group = Window.partitionBy("text")
    shared_texts = texts.withColumn("names", F.count("*").over(group)).filter("names > 1")

    def smallest(where: Column) -> Column:
        return F.min(F.when(where, F.col("id"))).over(group)

    same_place = Window.partitionBy("text", "place")
    same_letter = Window.partitionBy("text", "letter").orderBy("place")

    def neighbour(beside: Column) -> Column:
        return F.when((F.abs(beside["place"] - place) == 1) & (beside["id"] != F.col("id")), beside["id"])

    at = F.struct("place", "id")
    near = shared_texts.select("id", F.least(
        F.when(place == 0, smallest(place > 0)).otherwise(smallest(place == 0)),
        F.when(F.col("id") == F.min("id").over(same_place), F.lead("id").over(same_place.orderBy("id")))
        .otherwise(F.min("id").over(same_place)),
        neighbour(F.lag(at).over(same_letter)), neighbour(F.lead(at).over(same_letter))).alias("match_id"))
    closest = near.filter("match_id IS NOT NULL").groupBy("id").agg(F.min("match_id").alias("match_id"))
    firsts = keys.select("first.id", "first", "n")
    one_off = closest.join(firsts.filter("n = 1").select("id", F.col("first.name").alias("name")), "id").join(
        firsts.select(F.col("id").alias("match_id"), F.col("first").alias("match")), "match_id").select("id", "name", "match")

    return equal.withColumn("distance", F.lit(0)).unionByName(one_off.withColumn("distance", F.lit(1))).select(
        "id", "name", F.col("match.id").alias("match_id"), F.col("match.name").alias("match_name"), "distance")
