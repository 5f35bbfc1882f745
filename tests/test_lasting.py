"""Tables that outlive a run, the feed of changes between two times, repairs and separation."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from layercake import jobs
from layercake.functions.dates import utc_instant
from layercake.operators import bridges, dimensions
from layercake.operators.current import current_rows
from layercake.operators.separation import degrees_of_separation
from layercake.plans import medallion
from layercake.plans.lasting import LastingWarehouse, backfill
from layercake.sources.records import read_records
from tests.conftest import rows_of

UTC = dt.timezone.utc


def _records(spark, source):
    return {e: read_records(spark, source, e) for e in ("character", "episode", "location")}


def test_backfill_ends_where_a_full_refresh_does(spark, odd, tmp_path):
    records = _records(spark, odd)
    last = backfill(spark, records, str(tmp_path)).collect()
    want = {r.table_name: r for r in jobs.medallion_refresh(spark, odd).collect()}
    assert {r.table_name: r.status for r in last} == {n: r.status for n, r in want.items()}
    assert all(r.row_count == want[r.table_name].row_count for r in last if r.status == "published")
    assert rows_of(backfill(spark, records, str(tmp_path))) == rows_of(spark.createDataFrame(last))


def test_backfill_reduces_each_month_to_current_rows_once(spark, odd, tmp_path, monkeypatch):
    # Locations made up for the test; the first one is fetched again a month later.
    rows = [(i, name, "Planet", "d", [], dt.datetime(2026, month, 5, tzinfo=UTC)) for i, name, month in
            [(1, "old", 1), (2, "two", 1), (1, "new", 2)]]
    locations = spark.createDataFrame(
        rows, "id long, name string, type string, dimension string, residents array<string>, fetched_at timestamp")
    monkeypatch.setattr(medallion, "current_rows", lambda *_: pytest.fail("current rows were reduced again"))
    others = {e: df.limit(0) for e, df in _records(spark, odd).items()}
    backfill(spark, others | {"location": locations}, str(tmp_path))
    wh = LastingWarehouse(spark, str(tmp_path))
    newest = wh.log().filter("table_name = 'dim_location'").orderBy(F.desc("run")).first().path
    assert {r.id: r[1] for r in spark.read.parquet(newest).select("id", "location_name").collect()} == {1: "new", 2: "two"}


def test_backfill_takes_in_rows_that_arrive_late(spark, odd, tmp_path):
    records = {e: df.filter(F.col("fetched_at") < utc_instant(dt.datetime(2026, 3, 1, tzinfo=UTC)))
               for e, df in _records(spark, odd).items()}
    months = records["location"].select(F.date_format("fetched_at", "yyyy-MM")).distinct().count()
    before = {r.table_name: r.row_count for r in backfill(spark, records, str(tmp_path)).collect()}
    # A location made up for the test, fetched in the first month but seen only now.
    late = records["location"].orderBy("fetched_at").limit(1) \
        .withColumn("id", F.lit(987654).cast(records["location"].schema["id"].dataType))
    after = {r.table_name: r.row_count for r in backfill(
        spark, records | {"location": records["location"].unionByName(late)}, str(tmp_path)).collect()}
    assert months > 1 and after["dim_location"] == before["dim_location"] + 1
    assert LastingWarehouse(spark, str(tmp_path)).open()["dim_location"].filter("id = 987654").count() == 1


def test_failed_table_keeps_its_content(spark, odd, tmp_path):
    records = {e: df.filter(F.col("fetched_at") < utc_instant(dt.datetime(2026, 3, 1, tzinfo=UTC)))
               for e, df in _records(spark, odd).items()}
    good = backfill(spark, records, str(tmp_path)).collect()
    # A record made up for the test, one month later, whose name is too long for bronze.
    bad = records["character"].limit(1).withColumns({
        "name": F.lit("x" * 41), "fetched_at": utc_instant(dt.datetime(2026, 3, 5, tzinfo=UTC))})
    after = backfill(spark, records | {"character": records["character"].unionByName(bad)}, str(tmp_path)).collect()
    before = {r.table_name: r for r in good}
    for r in after:
        assert r.row_count == before[r.table_name].row_count
        assert r.published_month == ("2026-03" if r.status == "published" else "2026-02")
    status = {r.table_name: r.status for r in after}
    assert status["bronze_character"] == "failed" and status["character_episode_view"] == "withheld"
    assert status["dim_episode"] == "published"
    assert LastingWarehouse(spark, str(tmp_path)).open()["dim_character"].count() == before["dim_character"].row_count


def test_change_feed_leads_from_one_state_to_the_next(spark, odd):
    t1, t2 = dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2026, 6, 1, tzinfo=UTC)

    def state(t):
        now = {e: current_rows(df.filter(F.col("fetched_at") <= utc_instant(t))) for e, df in _records(spark, odd).items()}
        out = {}
        for name, df in {"dim_character": dimensions.dim_character(now["character"]),
                         "dim_episode": dimensions.dim_episode(now["episode"]),
                         "dim_location": dimensions.dim_location(now["location"])}.items():
            for r in df.collect():
                out[name, r.id, None] = {k: str(v) if isinstance(v, dt.date) else v
                                         for k, v in r.asDict().items() if k != "id"}
        for name, df in {"bridge_episode_character": bridges.bridge_episode_character(now["episode"]),
                         "bridge_location_character": bridges.bridge_location_character(now["location"])}.items():
            out |= {(name, *r): None for r in df.collect()}
        return out

    old, new = state(t1), state(t2)
    want = {k: ("insert" if k not in old else "update", v) for k, v in new.items() if k not in old or old[k] != v}
    want |= {k: ("delete", None) for k in old if k not in new}
    rows = jobs.silver_change_feed(spark, odd).collect()
    got = {(r.table_name, r.id, r.character_id): (r.change, r.new_values and json.loads(r.new_values)) for r in rows}
    assert got == want and len(rows) == len(got) and {c for c, _ in got.values()} >= {"insert", "update"}


@pytest.mark.parametrize("chosen, want", [
    (1, {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 8: None, 9: None}), (7, dict.fromkeys([1, 2, 3, 4, 5, 8, 9]))])
def test_degrees_of_separation(spark, chosen, want):
    episodes = {10: [1, 2, 3], 11: [2, 3, 4], 12: [4, 5], 13: [8, 9]}
    links = spark.createDataFrame([(e, c) for e, cast in episodes.items() for c in cast], "episode_id int, character_id int")
    assert {r.character_id: r.degree for r in degrees_of_separation(links, chosen).collect()} == want


def test_jobs_go_on_from_their_root(spark, odd, tmp_path):
    first = rows_of(jobs.dim_character_upsert(spark, odd, str(tmp_path / "upsert")))
    assert rows_of(jobs.dim_character_upsert(spark, odd, str(tmp_path / "upsert"))) == first
    assert not (tmp_path / "upsert/character/v000002").exists()
    stream = str(tmp_path / "stream")
    assert rows_of(jobs.fetch_outcome_windows(spark, odd, stream)) == rows_of(jobs.fetch_outcome_windows(spark, odd, stream))
