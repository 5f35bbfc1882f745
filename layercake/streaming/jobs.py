"""Streaming versions of the incremental jobs.

All of them read a table as a stream of files and maintain a merge-on-read
table (see ``layercake.streaming.tables``); ``run`` processes what is available
and stops, and a later ``run`` with the same checkpoint resumes after the last
committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions.json import is_usable_json
from layercake.operators.bridges import bridge_episode_character
from layercake.streaming.tables import MergeOnReadTable, run_to_end, table_stream

CHARACTER_COLUMNS = ["id", "name", "status", "type", "gender", "image", "fetched_at"]


class CharacterCurrentStream:
    """Current record of every character, kept up to date from streamed fetches."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergeOnReadTable(spark, f"{root}/current_characters", ["id"], ["fetched_at"],
                                      CHARACTER_COLUMNS, newest_wins=True)
        self.checkpoint = f"{root}/_checkpoints/current_characters"

    def run(self, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = table_stream(self.table.spark, source_dir, "character_records", max_files_per_trigger)
        run_to_end(stream.select(*CHARACTER_COLUMNS), self.table.write_batch, self.checkpoint)
        return self.table.read()


class EpisodeLinksStream:
    """The episode-character bridge, replaced per episode when a newer record arrives."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergeOnReadTable(spark, f"{root}/episode_lists", ["id"], ["fetched_at"],
                                      ["id", "fetched_at", "characters"], newest_wins=True)
        self.checkpoint = f"{root}/_checkpoints/episode_lists"

    def run(self, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = table_stream(self.table.spark, source_dir, "episode_records", max_files_per_trigger)
        run_to_end(stream.select("id", "fetched_at", "characters"), self.table.write_batch, self.checkpoint)
        return bridge_episode_character(self.table.read())


class LandingRefreshStream:
    """First usable response per request_url, from responses arriving in any order."""

    COLUMNS = ["endpoint", "page", "request_url", "response_id", "fetched_at", "body"]

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergeOnReadTable(spark, f"{root}/landing", ["request_url"], ["fetched_at", "response_id"],
                                      self.COLUMNS, newest_wins=False)
        self.checkpoint = f"{root}/_checkpoints/landing"

    def run(self, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = table_stream(self.table.spark, source_dir, "api_responses", max_files_per_trigger)
        usable = stream.filter((F.col("status_code") == 200) & is_usable_json("body")).select(*self.COLUMNS)
        run_to_end(usable, self.table.write_batch, self.checkpoint)
        return self.table.read()


class FetchOutcomeWindows:
    """Hourly fetch outcomes per endpoint from the response stream.

    Counts add up, so each micro-batch stores its own counts per window and reading
    the table sums them. No state is kept and no response is too late to count.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/fetch_outcome_windows"
        self.checkpoint = f"{root}/_checkpoints/fetch_outcome_windows"

    def _sink(self, batch: DataFrame, epoch_id: int) -> None:
        ok = F.col("status_code") == 200
        counts = batch.groupBy(F.window("fetched_at", "1 hour").alias("window"), "endpoint").agg(
            F.count(F.lit(1)).alias("responses"), F.count_if(ok).alias("ok"),
            F.count_if(ok & is_usable_json("body")).alias("usable"))
        counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "endpoint", "responses", "ok", "usable") \
            .write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")

    def run(self, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = table_stream(self.spark, source_dir, "api_responses", max_files_per_trigger)
        run_to_end(stream.select("fetched_at", "endpoint", "status_code", "body"), self._sink, self.checkpoint)
        return self.windows()

    def windows(self) -> DataFrame:
        return self._summed(self.spark.read.parquet(self.path))

    def ended(self, by: F.Column) -> DataFrame:
        """Windows that ended by the time ``by``."""
        return self._summed(self.spark.read.parquet(self.path).filter(F.col("window_end") <= by))

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        sums = counts.groupBy("window_start", "endpoint").agg(
            *(F.sum(c).alias(c) for c in ("responses", "ok", "usable")))
        return sums.withColumn("failed", F.col("responses") - F.col("usable"))


class CrawlSessions:
    """Crawl sessions per endpoint from the response stream: a silence of ``silence_micros`` ends one.

    Each micro-batch stores its counts per span of that length. Within a span there can be no
    such silence, so spans are pieces of sessions, and reading joins those that lie close
    enough. A late response fills its span, which may join two sessions. No state is kept.
    """

    def __init__(self, spark: SparkSession, root: str, silence_micros: int = 6 * 3_600_000_000):
        self.spark, self.path, self.silence = spark, f"{root}/crawl_spans", silence_micros
        self.checkpoint = f"{root}/_checkpoints/crawl_spans"

    def _sink(self, batch: DataFrame, epoch_id: int) -> None:
        usable = (F.col("status_code") == 200) & is_usable_json("body")
        span = F.floor(F.unix_micros("fetched_at") / self.silence).alias("span")
        batch.groupBy("endpoint", span).agg(
            F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"),
            F.count(F.lit(1)).alias("responses"), F.count_if(usable).alias("usable")) \
            .write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")

    def run(self, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = table_stream(self.spark, source_dir, "api_responses", max_files_per_trigger)
        run_to_end(stream.select("fetched_at", "endpoint", "status_code", "body"), self._sink, self.checkpoint)
        return self.sessions()

    def sessions(self) -> DataFrame:
        """endpoint, session_start, session_end, responses, usable and previous_end, the end of the session before."""
        spans = self.spark.read.parquet(self.path).groupBy("endpoint", "span").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("responses").alias("responses"), F.sum("usable").alias("usable"))
        in_order = Window.partitionBy("endpoint").orderBy("span")  # one row per span with responses
        quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
        numbered = spans.withColumn("starts", F.coalesce(quiet >= self.silence, F.lit(True)).cast("int")) \
            .withColumn("session", F.sum("starts").over(in_order))
        sessions = numbered.groupBy("endpoint", "session").agg(
            F.min("first").alias("session_start"), F.max("last").alias("session_end"),
            F.sum("responses").alias("responses"), F.sum("usable").alias("usable"))
        before = Window.partitionBy("endpoint").orderBy("session")
        return sessions.withColumn("previous_end", F.lag("session_end").over(before)).drop("session")
