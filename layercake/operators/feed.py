"""Which rows of the silver tables changed between two points in time.

One aggregation per record table finds each id's record at both times; only ids whose
record differs are cleaned, compared and, for the bridges, unfolded into links.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.functions.dates import utc_instant


def changed_records(records: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Per id whose record differs: the record known at ``t1`` (NULL if none) and at ``t2``."""
    content = [c for c in records.columns if c not in ("id", "fetched_at")]
    state = F.struct("fetched_at", *content)
    both = records.filter(F.col("fetched_at") <= utc_instant(t2)).groupBy("id").agg(
        F.max(F.when(F.col("fetched_at") <= utc_instant(t1), state)).alias("before"), F.max(state).alias("after"))
    before, after = (F.struct(*(F.col(f"{side}.{c}") for c in content)) for side in ("before", "after"))
    return both.filter(F.col("before").isNull() | ~before.eqNullSafe(after))


def _sides(changed: DataFrame, build: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    return (build(changed.filter(F.col("before").isNotNull()).select("id", "before.*")),
            build(changed.select("id", "after.*")))


def dimension_changes(changed: DataFrame, build: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """Inserted and updated rows of a dimension, with their new values as a JSON object."""
    before, after = _sides(changed, build)
    values = F.struct(*(c for c in after.columns if c != "id"))
    joined = after.select("id", values.alias("new")).join(before.select("id", values.alias("old")), "id", "left")
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.lit(name).alias("table_name"), "id", F.lit(None).cast("int").alias("character_id"),
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        F.to_json("new", {"ignoreNullFields": "false"}).alias("new_values"))


def bridge_changes(changed: DataFrame, build: Callable[[DataFrame], DataFrame], key: str, name: str) -> DataFrame:
    """Links that appeared or went. A link counts +1 after and -1 before, so those that stay cancel out."""
    before, after = _sides(changed, build)
    links = after.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
    return links.groupBy(key, "character_id").agg(F.sum("n").alias("n")).filter("n <> 0").select(
        F.lit(name).alias("table_name"), F.col(key).alias("id"), "character_id",
        F.when(F.col("n") > 0, "insert").otherwise("delete").alias("change"),
        F.lit(None).cast("string").alias("new_values"))
