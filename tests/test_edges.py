"""Odd inputs that once slipped through: trailing text in bodies, loops of pages, repeated links."""

from __future__ import annotations

import json

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from layercake import jobs
from layercake.functions.ids import digits_only
from layercake.functions.json import body_class
from layercake.operators import reports
from layercake.operators.chains import page_chain_walk
from layercake.operators.reports import approx_distinct_characters_per_season
from layercake.sources.rest import rest_fetch

URL = "https://api.example.test/api/character"


@pytest.mark.parametrize("body,expected", [
    ('{"a": 1}', "ready"), ('{"a": 1, "a": 2}', "ready"), (' [1, {"b": null}] ', "ready"), ('"text"', "ready"),
    ("429 Too Many Requests", "corrupt"), ('{"a":1} xyz', "corrupt"), ("[1,2] <html>", "corrupt"), ("1, 2", "corrupt"),
    ('{"a": 1', "corrupt"), ("{'a': 1}", "corrupt"), ("{}", "empty"), ("0", "empty"), ("", "missing"), (None, "missing"),
])
def test_body_class_judges_the_whole_body(spark, body, expected):
    row = spark.createDataFrame([(body,)], "body string").select(body_class("body")).first()
    assert row[0] == expected


def _pages(spark, links):
    """Made-up landed pages: (page, next page or None, has a page before it)."""
    rows = [("character", f"{URL}?page={p}", p, json.dumps({"info": {
        "next": nxt and f"{URL}?page={nxt}", "prev": f"{URL}?page=0" if prev else None}, "results": []}))
        for p, nxt, prev in links]
    return spark.createDataFrame(rows, "endpoint string, request_url string, page int, body string")


def test_loop_of_pages_counts_each_page_once(spark):
    rows = page_chain_walk(_pages(spark, [(1, 2, False), (2, 3, True), (3, 2, True)])).collect()
    assert [(r.start_page, r.pages_reached, r.last_page, r.outcome) for r in rows] == [(1, 3, 3, "loop")]


def test_chain_ends_and_gaps(spark):
    rows = page_chain_walk(_pages(spark, [(1, 2, False), (2, None, True), (5, 6, False)])).collect()
    assert sorted((r.start_page, r.pages_reached, r.last_page, r.outcome) for r in rows) == [
        (1, 2, 2, "end"), (5, 1, 5, "gap")]


def test_digits_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "s string").select(digits_only("s")).collect()
    assert [r[0] for r in rows] == [True, False]


def test_season_without_cast_is_reported(spark):
    episodes = spark.createDataFrame(
        [(1, "Pilot", "March 4, 2019", "S01E01", [])], "id long, name string, air_date string, episode string, characters array<string>")
    assert [(r.season, r.approx_characters) for r in approx_distinct_characters_per_season(episodes).collect()] == [("S01", 0.0)]


def test_key_check_sees_a_character_listed_twice(spark, tmp_path, odd):
    for table in ("character_records", "location_records"):
        spark.read.parquet(f"{odd}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    one = spark.read.parquet(f"{odd}/episode_records.parquet").limit(1)
    one.withColumn("characters", F.array(F.lit(f"{URL}/7"), F.lit(f"{URL}/7"))).write.parquet(
        f"{tmp_path}/episode_records.parquet")
    found = {r.table_name: r for r in jobs.primary_key_check(spark, str(tmp_path)).collect()}
    assert found["bridge_episode_character"].violating_keys == 1 and not found["bridge_episode_character"].passed
    assert found["dim_character"].passed


class TaskNamingTransport:
    """Made-up answers that tell which task made the call."""

    def get(self, request, timeout):
        return 200, str(TaskContext.get().partitionId())


def test_fetch_is_spread_over_tasks(spark):
    requests = spark.range(40).coalesce(1).select(F.lit("character").alias("endpoint"),
                                                  F.concat(F.lit(URL), F.col("id")).alias("request_url"))
    rows = rest_fetch(requests, TaskNamingTransport(), tasks=4).collect()
    assert len({r.request_url for r in rows}) == len(rows) == 40 and len({r.body for r in rows}) == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_season_cast_turnover(spark, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    episodes = reports.season_rows(jobs._current(spark, source, "episode", jobs._SEASON_COLS)).collect()
    casts: dict[str, set] = {}
    for r in episodes:
        casts.setdefault(r.season, set()).update(r.character_ids or [])
    want, seen, last = set(), set(), set()
    for season in sorted(casts):
        cast = casts[season]
        want.add((season, len(cast), len(cast - seen), len(cast & last), len(cast & seen - last), len(last - cast)))
        seen, last = seen | cast, cast
    assert {tuple(r) for r in jobs.season_cast_turnover(spark, source).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_frontier(spark, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    asked: dict[str, list] = {}
    for r in spark.read.parquet(f"{source}/api_responses.parquet").collect():
        asked.setdefault(r.request_url, []).append((r.fetched_at, r.response_id, r.status_code))
    landed = {r.request_url: json.loads(r.body) for r in jobs._landed_pages(spark, source).collect()}
    linked: dict[str, int] = {}
    for page in landed.values():
        info = (page.get("info") if isinstance(page, dict) else None) or {}
        for url in {info.get("next"), info.get("prev")} - {None, ""}:
            linked[url] = linked.get(url, 0) + 1
    want = {(u, len(asked.get(u, [])), max(asked[u])[2] if u in asked else None, linked.get(u, 0))
            for u in (asked.keys() | linked.keys()) - landed.keys()}
    assert {tuple(r) for r in jobs.crawl_frontier(spark, source).collect()} == want
