"""A warehouse that outlives its runs, where new content replaces old only once it has passed its checks.

Each run writes its tables to a folder of its own. When all are checked, the run log gets
one entry per table in a single write. A table's content is that of its newest entry
saying 'published': a table that fails keeps what it held, and readers never see a run
that stopped half way. Views hold no rows; they join the silver tables as they are now.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.dates import utc_day, utc_instant
from layercake.operators import views
from layercake.operators.current import current_rows
from layercake.parallel import run_concurrently
from layercake.plans.medallion import PUBLISHED, RAW_COLUMNS, VIEW_INPUTS, WITHHELD, MedallionRefresh
from layercake.storage import Warehouse, read_log

LOG_SCHEMA = "run int, month string, layer string, table_name string, status string, path string"
MONTH_SCHEMA = "run int, month string, entity string, row_count bigint, content string, path string"
REPORT_SCHEMA = "layer string, table_name string, status string, published_month string, row_count bigint"


class LastingWarehouse:
    """The tables and views under ``root``. Folders of replaced content stay until someone deletes them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame:
        return read_log(self.spark, f"{self.root}/_runs", LOG_SCHEMA)

    def refresh(self, records: dict[str, DataFrame], month: str | None = None, current: bool = False) -> MedallionRefresh:
        """Rebuild all tables from ``records`` and replace those that pass their checks.

        ``current`` says that the records already are the current row of each id.
        """
        number = (self.log().agg(F.max("run")).first()[0] or 0) + 1
        wh = Warehouse(f"{self.root}/runs/{number:06d}-{uuid.uuid4().hex}")
        run = MedallionRefresh(self.spark, records, wh, current)
        run.run_silver()
        entries = [(number, month, r.layer, r.table_name, r.status, wh.path(r.layer, r.table_name))
                   for r in run.results.values()]
        entries += [(number, month, "gold", view, PUBLISHED if all(run.results[n].ok for n in needs) else WITHHELD, None)
                    for view, needs in VIEW_INPUTS.items()]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_runs")
        return run

    def open(self) -> dict[str, DataFrame]:
        """Every table and view published so far, also registered in the session under its name."""
        newest = self.log().filter(F.col("status") == PUBLISHED).groupBy("table_name").agg(
            F.max_by("path", "run").alias("path")).collect()  # one row per table
        found = {r.table_name: self.spark.read.parquet(r.path) for r in newest if r.path}
        found |= {r.table_name: getattr(views, r.table_name)(*(found[n] for n in VIEW_INPUTS[r.table_name]))
                  for r in newest if not r.path}
        for name, df in found.items():
            df.createOrReplaceTempView(name)
        return found

    def publish_views(self) -> DataFrame:
        """Replace the gold views over the silver tables as they are now; one row per view."""
        published = {r.table_name for r in self.log().filter(F.col("status") == PUBLISHED).select("table_name").distinct().collect()}
        tables = self.open()
        rows = []
        for view, needs in VIEW_INPUTS.items():
            ready = published.issuperset(needs)
            if ready:
                tables[view] = getattr(views, view)(*(tables[n] for n in needs))
                tables[view].createOrReplaceTempView(view)
            rows.append((view, tables[view].count() if ready else None, PUBLISHED if ready else WITHHELD))
        return self.spark.createDataFrame(rows, "view_name string, row_count bigint, status string")

    def report(self) -> DataFrame:
        """Per table: its status in the last run, the month that published it last, and its rows now."""
        log = self.log()
        published = F.when(F.col("status") == PUBLISHED, F.col("run"))
        rows = log.groupBy("layer", "table_name").agg(
            F.max_by("status", "run").alias("status"), F.max_by("month", published).alias("month")).collect()
        content = self.open()
        counts = dict(zip(content, run_concurrently(lambda df: df.count(), list(content.values()))))
        return self.spark.createDataFrame(
            [(r.layer, r.table_name, r.status, r.month, counts.get(r.table_name)) for r in rows], REPORT_SCHEMA)


def _month_span(month: str) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc)
    return start, (start + dt.timedelta(days=31)).replace(day=1)


def backfill(spark: SparkSession, records: dict[str, DataFrame], root: str) -> DataFrame:
    """Replay the refresh month by month (UTC, by ``fetched_at``) into the warehouse at ``root``.

    Each month's run starts from the current rows that the month before left, so every
    record is read into the tables once. A later call compares each month's rows with those
    that its last run had, by number and checksum, and goes on from the earliest month that
    is new, has changed or was not finished. Without any rows there is one run.
    """
    wh = LastingWarehouse(spark, root)
    month_of = F.date_format(utc_day("fetched_at"), "yyyy-MM").alias("month")

    def content(entity: str) -> dict[tuple[str, str], tuple[int, str]]:
        checksum = F.sum(F.xxhash64(*RAW_COLUMNS[entity]).cast("decimal(38,0)")).cast("string")
        return {(r.month, entity): (r.row_count, r.content) for r in records[entity].groupBy(month_of).agg(
            F.count("*").alias("row_count"), checksum.alias("content")).collect()}

    found = {k: v for part in run_concurrently(content, list(records)) for k, v in part.items()}
    months = sorted({month for month, _ in found})
    log = read_log(spark, f"{wh.root}/_months", MONTH_SCHEMA).orderBy("run").collect()  # a row per run and entity
    done = {(r.month, r.entity): r for r in log}
    if not months:
        wh.refresh(records)
    settled, last = 0, 0
    for month in months:
        past = [done.get((month, e)) for e in records]
        # A run that is older than that of an earlier month lacks what came in late for that month.
        if any(r is None or r.run <= last or (r.row_count, r.content) != found.get((month, e), (0, None))
               for e, r in zip(records, past)):
            break
        settled, last = settled + 1, past[0].run
    paths = {k: r.path for k, r in done.items()}
    for i, month in enumerate(months[settled:], settled):
        start, end = _month_span(month)
        # The month before, and a later one whose own records are no longer there.
        earlier = {*months[max(i - 1, 0):i], *sorted({m for m, _ in paths if m < month})[-1:]}
        state = Warehouse(f"{wh.root}/current/{month}-{uuid.uuid4().hex}")

        def current(entity: str) -> DataFrame:
            rows = records[entity].select(*RAW_COLUMNS[entity]).filter(
                (F.col("fetched_at") >= utc_instant(start)) & (F.col("fetched_at") < utc_instant(end)))
            for m in earlier:
                rows = rows.unionByName(spark.read.parquet(paths[m, entity]))
            return state.write(current_rows(rows), "raw", entity)

        wh.refresh(dict(zip(records, run_concurrently(current, list(records)))), month, current=True)
        number = wh.log().agg(F.max("run")).first()[0]
        paths |= {(month, e): state.path("raw", e) for e in records}
        spark.createDataFrame([(number, month, e, *found.get((month, e), (0, None)), paths[month, e]) for e in records],
                              MONTH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{wh.root}/_months")
    return wh.report()
