"""Connected components of a large graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.tables import stored


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the smallest of a and all its partners as ``m``.

    The smallest are stored first, so that Spark can split an id with very many links.
    """
    smallest = stored(links.groupBy("a").agg(F.min("b").alias("m"))
                      .select("a", F.least("a", "m").alias("m")), "smallest_partner")
    return links.join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as (id, component).

    ``links`` holds pairs (a, b) of ids in either order; repeats and nulls do no harm.
    Each round hangs larger partners of an id on its smallest partner, then smaller
    ones, until every component is a star. That takes about as many rounds as the
    longest path has binary digits; each ends with a stored table.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = stored(_with_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .distinct(), "links")
        down = _with_smallest(larger)
        links = stored(down.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a"), F.col("m").alias("b")))).alias("l")).select("l.*").filter("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:  # roots are smallest by now, and every link ends in one
            return links.union(links.select("b", "b").distinct()).toDF("id", "component")
        seen = now
