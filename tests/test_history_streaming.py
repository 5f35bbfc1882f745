"""Status history (any bucket width gives the same periods) and streaming jobs
(any batching and arrival order gives the batch answer; a restart repeats nothing)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from layercake import jobs
from layercake.operators import bridges, current, history
from layercake.sources import landing
from layercake.sources.records import read_records, read_responses
from layercake.streaming import jobs as streaming
from tests.conftest import assert_same, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_history_matches_reference(spark, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    assert_same(jobs.character_status_history(spark, source), source, history.CHARACTER_STATUS_HISTORY_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attribute_history_matches_reference(spark, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    assert_same(jobs.character_attribute_history(spark, source), source, history.CHARACTER_ATTRIBUTE_HISTORY_SQL)


@pytest.mark.parametrize("bucket", [60_000_000, 86_400_000_000, 30 * 86_400_000_000])
def test_status_history_independent_of_bucket_width(spark, odd, bucket):
    df = history.status_history(read_records(spark, odd, "character"), bucket_micros=bucket)
    assert rows_of(df) == sql_rows(odd, history.CHARACTER_STATUS_HISTORY_SQL)


def _split_table(spark, source, name, target, parts):
    """Copy a table as ``parts`` part files in shuffled order, so a stream sees many batches."""
    df = spark.read.parquet(f"{source}/{name}.parquet")
    df.withColumn("_r", F.rand(7)).orderBy("_r").drop("_r").repartition(parts) \
        .write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_current_stream_in_shuffled_batches_with_restart(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    _split_table(spark, odd, "character_records", src, 6)
    job = streaming.CharacterCurrentStream(spark, str(tmp_path / "out"))
    first = job.run(src, max_files_per_trigger=2)
    again = streaming.CharacterCurrentStream(spark, str(tmp_path / "out")).run(src, max_files_per_trigger=2)
    want = sql_rows(odd, current.CURRENT_CHARACTERS_SQL)
    assert rows_of(first) == want
    assert rows_of(again) == want


def test_links_stream_in_shuffled_batches(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    _split_table(spark, odd, "episode_records", src, 5)
    got = streaming.EpisodeLinksStream(spark, str(tmp_path / "out")).run(src, max_files_per_trigger=1)
    assert rows_of(got) == sql_rows(odd, bridges.BRIDGE_EPISODE_CHARACTER_SQL)


def test_landing_stream_in_shuffled_batches(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    _split_table(spark, odd, "api_responses", src, 4)
    got = streaming.LandingRefreshStream(spark, str(tmp_path / "out")).run(src, max_files_per_trigger=1)
    assert rows_of(got) == sql_rows(odd, landing.LANDING_REFRESH_SQL)


def test_fetch_windows_match_batch_counts(spark, sf001, tmp_path):
    from layercake.functions.json import is_usable_json

    src = str(tmp_path / "src")
    _split_table(spark, sf001, "api_responses", src, 4)  # in no order of time
    got = streaming.FetchOutcomeWindows(spark, str(tmp_path / "out")).run(src, max_files_per_trigger=1)
    responses = read_responses(spark, sf001)
    ok = F.col("status_code") == 200
    want = (responses.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "endpoint")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if(ok).alias("ok"),
                 F.count_if(ok & is_usable_json("body")).alias("usable"))
            .withColumn("failed", F.col("responses") - F.col("usable")))
    assert rows_of(got) == rows_of(want)
    assert os.path.isdir(str(tmp_path / "out" / "_checkpoints"))


def test_ended_windows(spark, sf001, tmp_path):
    job = streaming.FetchOutcomeWindows(spark, str(tmp_path / "out"))
    everything = job.run(sf001)
    cutoff = F.timestamp_micros(F.lit(1_772_323_200_000_000))  # 2026-03-01 00:00 UTC
    closed = job.ended(cutoff)
    n_closed = closed.count()
    assert 0 < n_closed < everything.count()
    assert closed.filter(F.col("window_start") >= F.lit("2026-03-01").cast("timestamp")).count() == 0


def test_folder_table_given_as_uri(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    _split_table(spark, odd, "character_records", src, 2)
    got = streaming.CharacterCurrentStream(spark, str(tmp_path / "out")).run(f"file://{src}")
    assert rows_of(got) == sql_rows(odd, current.CURRENT_CHARACTERS_SQL)
