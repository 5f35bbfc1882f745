"""What was known at a time: events joined to the latest fact of the same key not after them.

No event meets all facts of its key. Time is cut into spans; a span's last fact is carried
over to later spans in one summary row each, and only events and facts of the same key and
span are put in order together. So a key with a large share of all rows is spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def latest_before(events: DataFrame, facts: DataFrame, key: str, at: str = "fetched_at", span_micros: int = HOUR_MICROS) -> DataFrame:
    """``events`` (key, at, ...) with ``fact``: the row of ``facts`` (key, at, ...) as known then, NULL if none was.

    A fact of the same time counts. Facts that share key and time are copies.
    """
    def placed(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key).alias("k"), F.col(at).alias("t"), F.floor(F.unix_micros(F.col(at)) / span_micros).alias("span"),
                         F.struct(*df.columns).alias(name))

    asked, known = placed(events, "event"), placed(facts, "fact")
    last = known.groupBy("k", "span").agg(F.max_by("fact", "t").alias("last"))
    spans = asked.select("k", "span").distinct().join(last, ["k", "span"], "full")
    earlier = Window.partitionBy("k").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("k", "span", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # At equal times the fact comes first.
    rows = asked.select("k", "span", "t", F.lit(1).alias("turn"), "event", F.lit(None).cast(known.schema["fact"].dataType).alias("fact")) \
        .unionByName(known.select("k", "span", "t", F.lit(0).alias("turn"), F.lit(None).cast(asked.schema["event"].dataType).alias("event"), "fact"))
    so_far = Window.partitionBy("k", "span").orderBy("t", "turn").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("fact", F.last("fact", ignorenulls=True).over(so_far)).filter("turn = 1")
    return found.join(carried, ["k", "span"]).select("event.*", F.coalesce("fact", "carried").alias("fact"))
