"""Watching the crawl: how far it has got, and whether its daily figures jump."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.functions.dates import utc_day, utc_instant
from layercake.functions.text import empty_to_null
from layercake.storage import read_log


def kept_ids_per_day(records: DataFrame, path: str) -> DataFrame:
    """The distinct ids of each UTC day, (day, id): all that ``coverage`` needs of the records.

    They are kept at ``path``, a folder per day. Only days that have another number of rows
    than when they were stored are read from the records again.
    """
    spark, day = records.sparkSession, utc_day("fetched_at")
    stored = read_log(spark, f"{path}/days", "day date, n long, nth int")
    last = stored.groupBy("day").agg(F.max_by("n", "nth").alias("n")).withColumnRenamed("day", "known")
    now = records.groupBy(day.alias("day")).agg(F.count("*").alias("n"))
    changed = now.join(last, (now["day"] == last["known"]) & (now["n"] == last["n"]), "left_anti").collect()  # one row per day
    if changed:
        days = [r.day for r in changed]
        rows = records.filter((F.col("fetched_at") >= utc_instant(_start(min(days)))) & (F.col("fetched_at") < utc_instant(_start(max(days), 1)))) \
            .select(day.alias("day"), "id").filter(F.col("day").isin(days)).distinct()
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{path}/ids")
        nth = (stored.agg(F.max("nth")).first()[0] or 0) + 1
        spark.createDataFrame([(r.day, r.n, nth) for r in changed], "day date, n long, nth int").coalesce(1) \
            .write.mode("append").parquet(f"{path}/days")
    return read_log(spark, f"{path}/ids", "id long, day date")


def _start(day: dt.date, later: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=later)


def coverage(ids: DataFrame, days_back: int = 28) -> DataFrame:
    """Per day from the first to the last: distinct ids that day, new ones, those of ``days_back`` days, and all so far.

    An id that was seen on a day counts for that day and the ``days_back`` - 1 after it, or until
    it is seen again. So each row of ``ids`` adds one where its stretch begins and takes one away
    where it ends, and running sums of these changes are exact distinct counts.
    """
    of_id = Window.partitionBy("id").orderBy("day")
    stretches = ids.select("day", F.lag("day").over(of_id).isNull().cast("int").alias("is_new"), F.least(
        F.date_add("day", days_back), F.coalesce(F.lead("day").over(of_id), F.date_add("day", days_back))).alias("end"))
    begins = stretches.groupBy("day").agg(F.count("*").alias("ids"), F.sum("is_new").alias("new_ids"))
    ends = stretches.groupBy(F.col("end").alias("day")).agg(F.count("*").alias("ended"))
    days = begins.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    return days.join(begins, "day", "left").join(ends, "day", "left").fillna(0).select(
        "day", "ids", "new_ids", F.sum(F.col("ids") - F.col("ended")).over(so_far).alias(f"ids_{days_back}_days"),
        F.sum("new_ids").over(so_far).alias("ids_to_date"))


def daily_figures(records: DataFrame, text_columns: list[str]) -> DataFrame:
    """Per UTC day from the first to the last: ``rows``, and missing texts per million rows of that day for each column."""
    missing = [F.count_if(empty_to_null(c).isNull()).alias(f"missing {c}") for c in text_columns]
    counted = records.groupBy(utc_day("fetched_at").alias("day")).agg(F.count("*").alias("n"), *missing)
    days = counted.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    figures = [F.struct(F.lit("rows").alias("figure"), F.coalesce("n", F.lit(0)).cast("long").alias("value"))]
    figures += [F.struct(F.lit(c).alias("figure"), F.expr(f"`missing {c}` * 1000000 div n").alias("value")) for c in text_columns]
    return days.join(counted, "day", "left").select("day", F.inline(F.array(*figures))).filter("value IS NOT NULL")


def _median(values: Column) -> Column:
    """Median of a non-empty array; the mean of the middle two if their number is even."""
    ordered = F.array_sort(values)
    lower, upper = F.floor((F.size(values) - 1) / 2).cast("int"), F.floor(F.size(values) / 2).cast("int")
    return (F.get(ordered, lower) + F.get(ordered, upper)) / 2


def jumps(figures: DataFrame, earlier: int = 28, times: int = 6) -> DataFrame:
    """``figures`` (day, figure, value) with what was usual, the usual spread, and whether a value is out of line.

    Usual is the median of a figure's latest ``earlier`` values, the spread the median of their
    distances from it. A value raises an alarm if it is further away than ``times`` the spread.
    """
    before = Window.partitionBy("figure").orderBy("day").rowsBetween(-earlier, -1)
    past = figures.withColumn("past", F.collect_list(F.col("value").cast("double")).over(before)) \
        .withColumn("usual", F.when(F.size("past") == earlier, _median(F.col("past"))))
    past = past.withColumn("spread", _median(F.transform("past", lambda v: F.abs(v - F.col("usual")))))
    return past.select("day", "figure", "value", "usual", "spread", F.coalesce(
        F.abs(F.col("value") - F.col("usual")) > times * F.col("spread"), F.lit(False)).alias("alarm"))
