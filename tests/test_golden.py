"""Golden rows and rejection paths on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest

from layercake import jobs
from layercake.operators import quality
from tests import golden


@pytest.fixture(scope="module")
def gold_dir(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_dim_character_defaults_and_recode(spark, gold_dir):
    assert _rows(jobs.dim_character(spark, gold_dir), "*") == [
        (1, "Ada", "Alive", "unkown", "female"),
        (2, 'Bo, "Jr"', "unknown", "Robot", "male"),
        (3, "unknown", "Dead", "", "unkown"),
        (4, "Di", "unknown", "unkown", "unkown"),
    ]


def test_dim_episode_and_location(spark, gold_dir):
    assert _rows(jobs.dim_episode(spark, gold_dir), "*") == [
        (10, "First", dt.date(2019, 3, 4), "S01E01"),
        (11, "unkown", dt.date(2020, 12, 25), "unknown"),
        (12, "Empty", None, "S01E03"),
    ]
    assert _rows(jobs.dim_location(spark, gold_dir), "*") == [
        (1, "Port", "Planet", "D-1"), (2, None, "unknown", "unkown"), (7, "Rim", "Station", "unknown")]


def test_bridges_and_views(spark, gold_dir):
    assert _rows(jobs.bridge_episode_character(spark, gold_dir), "*") == [
        (10, 1), (10, 2), (10, 99), (11, 2), (11, 3)]
    assert _rows(jobs.bridge_location_character(spark, gold_dir), "*") == [(1, 2), (1, 4), (7, 2), (7, 99)]
    assert _rows(jobs.character_episode_view(spark, gold_dir), "character_id", "episode_id") == [
        (1, 10), (2, 10), (2, 11), (3, 11)]
    assert _rows(jobs.character_location_view(spark, gold_dir), "location_id", "character_name") == [
        (1, 'Bo, "Jr"'), (1, "Di"), (7, 'Bo, "Jr"')]
    assert _rows(jobs.character_location_view_as_written(spark, gold_dir), "location_id", "character_name") == [
        (1, "Ada"), (1, "Ada")]
    assert _rows(jobs.character_episode_location_view(spark, gold_dir),
                 "character_id", "episode_id", "location_id") == [(2, 10, 1), (2, 10, 7), (2, 11, 1), (2, 11, 7)]


def test_dangling_and_population(spark, gold_dir):
    assert _rows(jobs.dangling_references(spark, gold_dir), "*") == [("episode", 99, 1), ("location", 99, 1)]
    assert _rows(jobs.location_population(spark, gold_dir), "*") == [
        (1, "Port", 2, 2, 0), (2, None, 0, 0, 0), (7, "Rim", 2, 1, 0)]


@pytest.mark.parametrize("ids,verdict", [
    ([], "no rows"), ([1, 2], "passed"), ([1, 1, 1, 2], "duplicate ids"),
    ([1, None], "null values"), ([None, None], "duplicate ids")])
def test_gate_verdict_order(spark, ids, verdict):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    row = quality.gate_report(df, "t").collect()[0]
    assert row.verdict == verdict
    if verdict != "passed":
        with pytest.raises(ValueError):
            quality.enforce(quality.gate_report(df, "t"))


def _fails(job, folder, spark):
    with pytest.raises(Exception):
        job(spark, folder).collect()


def test_rejections(spark, tmp_path):
    t = golden.T0
    bad_date = golden.write_tables(spark, str(tmp_path / "d"), episodes=[
        (10, "x", "February 30, 2019", "S01E01", [], t)])
    _fails(jobs.dim_episode, bad_date, spark)
    repeated = golden.write_tables(spark, str(tmp_path / "r"), episodes=[
        (10, "x", None, "S01E01", golden.urls(1, 1), t)])
    _fails(jobs.bridge_episode_character, repeated, spark)
    short = golden.write_tables(spark, str(tmp_path / "s"), episodes=[
        (10, "x", None, "S01E01", ["https://api.example.test/5"], t)])
    _fails(jobs.bridge_episode_character, short, spark)
    long_name = golden.write_tables(spark, str(tmp_path / "l"), characters=[
        (1, "x" * 41, "Alive", "", "Male", "i", t)])
    _fails(jobs.bronze_character, long_name, spark)
    padded = golden.write_tables(spark, str(tmp_path / "p"), characters=[
        (1, "x" * 40 + "  ", "Alive", "", "Male", "i", t)])
    assert jobs.bronze_character(spark, padded).collect()[0].name == "x" * 40


def test_latest_fetch_wins_and_copies_collapse(spark, tmp_path):
    t = golden.T0
    later = t + dt.timedelta(days=3)
    folder = golden.write_tables(spark, str(tmp_path / "h"), characters=[
        (1, "Old", "Alive", "", "Male", "i", t),
        (1, "New", "Dead", "", "Male", "i", later),
        (1, "New", "Dead", "", "Male", "i", later),
        (2, "Only", "Alive", "", "F", "i", t),
    ])
    assert _rows(jobs.current_characters(spark, folder), "id", "name") == [(1, "New"), (2, "Only")]
    hist = _rows(jobs.character_status_history(spark, folder), "id", "status", "fetches")
    assert hist == [(1, "Alive", 1), (1, "Dead", 1), (2, "Alive", 1)]


def test_bad_locations_still_publish_episode_view(spark, tmp_path):
    t = golden.T0
    folder = golden.write_tables(spark, str(tmp_path / "m"), locations=list(golden.LOCATIONS) + [
        (1, "Port again", "Planet", "D-1", [], t + dt.timedelta(days=1))] + [
        (None, "no id", "Planet", "D-1", [], t)])
    status = {r.table_name: r.status for r in jobs.medallion_refresh(spark, folder).collect()}
    assert status["character_episode_view"] == "published"
    assert status["bronze_location"] == "failed"
    assert status["character_location_view"] == "withheld"
    assert status["character_episode_location_view"] == "withheld"
    assert status["dim_location"] == "withheld"


def test_refresh_rerun_gives_same_tables(spark, gold_dir):
    first = {r.table_name: (r.row_count, r.status) for r in jobs.medallion_refresh(spark, gold_dir).collect()}
    second = {r.table_name: (r.row_count, r.status) for r in jobs.medallion_refresh(spark, gold_dir).collect()}
    assert first == second
    assert first["character_episode_view"] == (4, "published")
    assert len(first) == 11
    views = {r.view_name: r.row_count for r in jobs.gold_views_publish(spark, gold_dir).collect()}
    assert views == {"character_episode_view": 4, "character_location_view": 3,
                     "character_episode_location_view": 4}
    assert spark.table("character_location_view").count() == 3
