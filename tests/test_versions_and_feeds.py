"""Compacted record tables, the residence history and merged feeds. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from layercake import jobs
from layercake.operators import feeds, history
from layercake.sources.records import read_records
from tests.conftest import assert_same
from tests.golden import CHARACTERS, T0, urls, write_tables

HOUR = dt.timedelta(hours=1)
WEEK = dt.timedelta(weeks=1)


@pytest.mark.parametrize("job,sql", [
    (jobs.record_history_compaction, history.RECORD_HISTORY_COMPACTION_SQL),
    (jobs.character_location_history, history.CHARACTER_LOCATION_HISTORY_SQL),
    (jobs.merged_feeds, feeds.MERGED_FEEDS_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_rows_match_sql(spark, sf001, odd, job, sql):
    for source in (sf001, odd):
        assert_same(job(spark, source), source, sql)


def test_compacting_again_changes_nothing(spark, odd):
    for entity in ("character", "episode", "location"):
        once = history.compact(read_records(spark, odd, entity)).cache()
        again = history.compact(once)
        assert again.columns == once.columns
        assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


@pytest.mark.parametrize("bucket", [1, 3_600_000_000, 10**15])
def test_content_that_returns_is_a_new_version(spark, bucket):
    names = ["a", "a", None, None, "a", "A", "A "]
    rows = [(1, n, T0 + i * HOUR) for i, n in enumerate(names)]
    found = history.compact(spark.createDataFrame(rows + rows[:1], "id long, name string, fetched_at timestamp"), bucket)
    assert [(r.name, r.fetches) for r in found.orderBy("first_fetched_at").collect()] == [
        ("a", 2), (None, 2), ("a", 1), ("A", 1), ("A ", 1)]
    hours = (F.unix_seconds("last_fetched_at") - F.unix_seconds("first_fetched_at")) / 3600
    assert [r[0] for r in found.orderBy("first_fetched_at").select(hours).collect()] == [1, 1, 0, 0, 0]


def test_residents_leave_and_return(spark, tmp_path):
    lists = [urls(1, 1), urls(2, 1), urls(2), urls(1, 9)]
    locations = [(5, "Port", None, None, who, T0 + i * WEEK) for i, who in enumerate(lists)]
    characters = [(1, "Ada", status, "", "", "", T0 + i * 2 * HOUR - HOUR) for i, status in enumerate(["Alive", " Alive", "Dead"])]
    characters.append((2, "Bo", None, "", "", "", T0 + 5 * WEEK))
    folder = write_tables(spark, str(tmp_path), characters, locations=locations)
    rows = jobs.character_location_history(spark, folder).select(
        "character_id", "status", *((F.unix_seconds(c) - int(T0.timestamp())).alias(c) for c in ("valid_from", "valid_to"))).collect()
    week = 7 * 24 * 3600
    # The second character was fetched only after it had left.
    assert sorted(map(tuple, rows), key=lambda r: r[2]) == [
        (1, "Alive", 0, 3 * 3600), (1, "Dead", 3 * 3600, 2 * week), (1, "Dead", 3 * week, None)]


def test_only_periods_of_busy_characters_are_cut_into_weeks(spark):
    periods = spark.createDataFrame([(1, T0, None), (2, T0, None)], "character_id int, valid_from timestamp, valid_to timestamp")
    end = int((T0 + 10 * WEEK).timestamp()) * 1_000_000
    found = {r.character_id: r["count"] for r in history.in_bins(periods, [2], end).groupBy("character_id").count().collect()}
    assert found == {1: 1, 2: 11}


@pytest.mark.parametrize("share", [history.BUSY_SHARE, 0.5])
def test_busy_and_quiet_characters_have_the_same_history(spark, tmp_path, monkeypatch, share):
    monkeypatch.setattr(history, "BUSY_SHARE", share)
    # The first character has nine of ten fetches.
    characters = [(1, "Ada", ["Alive", "Dead", "unknown"][i % 3], "", "", "", T0 + i * WEEK / 2) for i in range(40)]
    characters += [(i, "Bo", status, "", "", "", T0 + i * WEEK + late) for i in (2, 3) for status, late in (("Alive", HOUR), ("Dead", 3 * WEEK))]
    locations = [(i, "Here", "", "", urls(*listed), T0 + late * WEEK) for i, listed, late in [
        (1, [1, 2, 3], 0), (1, [2], 4), (1, [1, 3], 9), (2, [3, 1], 1), (2, [], 12)]]
    folder = write_tables(spark, str(tmp_path), characters, locations=locations)
    assert_same(jobs.character_location_history(spark, folder), folder, history.CHARACTER_LOCATION_HISTORY_SQL)


def test_the_newer_feed_wins(spark, tmp_path):
    def page(i, at, *records, status=200):
        return i, "character", 1, f"u{i}", at, status, json.dumps({"results": records})

    def record(i, name, **changed):
        return {"id": i, "name": name, "status": "", "type": "", "gender": "", "image": ""} | changed

    no_name = record(6, None)
    del no_name["name"]
    responses = [page(1, T0, record(1, "same time"), record("0002", "older page"), record("x", "no id"), record(5, "long", gender="x" * 11)),
                 page(2, T0 + HOUR, record(2, "first of two"), record(2, None), record(7, "only here"), no_name),
                 page(3, T0 + 2 * HOUR, record(3, "never came"), status=500), page(4, T0 - HOUR, record(3, "older than the record"))]
    folder = write_tables(spark, str(tmp_path), CHARACTERS[:3], responses=responses + responses[:1])
    found = {r.id: (r.source, r.name, r.in_both) for r in jobs.merged_feeds(spark, folder).filter("entity = 'character'").collect()}
    assert found == {1: ("records", " Ada ", True), 2: ("pages", None, True), 3: ("records", None, True), 7: ("pages", "only here", False)}
