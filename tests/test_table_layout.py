"""Lasting tables, views and buckets, and the CSV hop, on the golden tables."""

from __future__ import annotations

import pytest

from layercake import jobs
from layercake.operators import views
from layercake.plans.buckets import CharacterBuckets
from layercake.plans.lasting import LastingWarehouse
from tests.conftest import assert_same, rows_of
from tests.golden import CHARACTERS, EPISODES, LOCATIONS, T0, urls, write_tables


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("gold")))


def test_full_refresh_replaces_tables_that_pass(spark, gold, tmp_path):
    root = f"{tmp_path}/warehouse"
    first = {r.table_name: r for r in jobs.table_full_refresh(spark, gold, root).collect()}
    assert {r.status for r in first.values()} == {"published"} and len(first) == 8
    assert first["bridge_episode_character"].row_count == 5
    # A second location 7 makes its bronze table fail; one more character is fine.
    changed = write_tables(spark, f"{tmp_path}/changed", characters=[*CHARACTERS, (5, "Eve", "Alive", "", "F", "i", T0)],
                           locations=[*LOCATIONS, (None, "x", "", "", [], T0)])
    second = {r.table_name: r.status for r in jobs.table_full_refresh(spark, changed, root).collect()}
    assert second["dim_character"] == "published" and second["bronze_location"] == "failed"
    assert second["dim_location"] == "withheld"
    tables = LastingWarehouse(spark.newSession(), root).open()
    assert tables["dim_character"].count() == 5 and tables["dim_location"].count() == 3


def test_views_are_published_over_kept_tables(spark, gold, tmp_path):
    root = f"{tmp_path}/warehouse"
    first = {r.view_name: (r.row_count, r.status) for r in jobs.view_publish(spark, gold, root).collect()}
    assert first == {"character_episode_view": (4, "published"), "character_location_view": (3, "published"),
                     "character_episode_location_view": (4, "published")}
    later = write_tables(spark, f"{tmp_path}/later", episodes=[*EPISODES, (13, "New", None, "S02E01", urls(4), T0)])
    jobs.table_full_refresh(spark, later, root)
    other = spark.newSession()
    assert {r.row_count for r in LastingWarehouse(other, root).publish_views().collect()} == {3, 5}
    assert other.table("character_episode_view").count() == 5


def test_joins_on_the_character_need_no_shuffle(spark, sf001, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    assert_same(jobs.appearances_by_bucket(session, sf001, str(tmp_path)), sf001, views.CHARACTER_EPISODE_VIEW_SQL)
    tables = CharacterBuckets(session, str(tmp_path)).open()
    joined = tables["bridge_location_character"].join(
        tables["dim_character"], tables["bridge_location_character"]["character_id"] == tables["dim_character"]["id"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_saving_again_replaces_the_buckets(spark, tmp_path):
    tables = CharacterBuckets(spark, str(tmp_path))
    for n in (3, 5):
        tables.save({"dim_character": spark.range(n).withColumnRenamed("id", "id")}, buckets=2 * n)
        assert rows_of(tables.open()["dim_character"]) == {(i,): 1 for i in range(n)}


def _page(response_id, endpoint, records):
    url = f"https://api.example.test/api/{endpoint}?page={response_id}"
    return response_id, endpoint, response_id, url, T0, 200, '{"results": [%s]}' % ", ".join(records)


PAGES = [
    _page(1, "character", ['{"id": 1, "name": "Bo, \\"Jr\\"", "status": "", "type": "a\\nb", "gender": null, "image": "i"}',
                           '{"id": 2, "name": "no gender", "status": "", "type": "", "image": "i"}']),
    _page(2, "episode", ['{"id": 5, "name": "E", "air_date": "March 4, 2019", "episode": "S01E01", "characters": ["%s", "%s"]}' % tuple(urls(1, 2)),
                         '{"id": 6, "name": null, "air_date": null, "episode": "", "characters": []}']),
    _page(3, "location", ['{"id": 9, "name": "%s", "type": "", "dimension": "D", "residents": ["%s"]}' % ("x" * 400, urls(3)[0])]),
]


def test_landed_records_as_csv(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), responses=PAGES)
    lines = {(r.endpoint, r.id): r.line for r in jobs.csv_sink(spark, folder).collect()}
    assert lines == {
        ("character", "1"): '1,"Bo, ""Jr""",,"a\nb",,i',
        ("episode", "5"): "5,E,\"March 4, 2019\",S01E01,\"['1', '2']\"", ("episode", "6"): "6,,,,[]",
        ("location", "9"): f"9,{'x' * 400},,D,['3']"}


def test_bronze_tables_from_landed_csv(spark, tmp_path):
    long = '{"id": 7, "name": "%s", "air_date": null, "episode": "", "characters": []}' % ("x" * 51)
    folder = write_tables(spark, str(tmp_path), responses=[*PAGES, _page(4, "episode", [long])])
    got = {r.table_name: (r.row_count, r.status) for r in jobs.bronze_csv_load(spark, folder).collect()}
    assert got == {"character": (1, "loaded"), "episode": (None, "failed"), "location": (1, "loaded")}


# A record made up for each rule of the bronze tables that it breaks.
EPISODE = '{"id": %s, "name": "%s", "air_date": null, "episode": "E", "characters": %s}'
ONE = '["%s"]' % urls(1)[0]


@pytest.mark.parametrize("endpoint, record, fails", [
    ("episode", EPISODE % (1, "a", ONE), False), ("episode", EPISODE % ('"0123"', "a", ONE), False),
    ("episode", EPISODE % ("null", "a", "[]"), False), ("episode", EPISODE % (1, "a" + " " * 60, ONE), False),
    ("episode", EPISODE % ('"x1"', "a", ONE), True), ("episode", EPISODE % (3_000_000_000, "a", ONE), True),
    ("episode", EPISODE % (1, "a", '["https://short"]'), True), ("episode", EPISODE % (1, "a", "[null]"), True),
    ("episode", EPISODE % (1, "a", '"[1]"'), True), ("episode", EPISODE % (1, "a" * 51, ONE), True),
    ("episode", '{"id": 1, "name": "a", "air_date": null, "characters": []}', True),
    ("location", '{"id": 1, "name": "a", "type": "", "dimension": "", "residents": "none"}', True),
    ("character", '{"id": 1, "name": "%s", "status": "", "type": "", "gender": "", "image": ""}' % ("a" * 41), True),
])
def test_bronze_refuses_records_that_do_not_fit(spark, tmp_path, endpoint, record, fails):
    folder = write_tables(spark, str(tmp_path), responses=[_page(1, endpoint, [record])])
    got = {r.endpoint: tuple(r) for r in jobs.landing_to_bronze(spark, folder).collect()}
    assert got[endpoint] == (endpoint, 1, int(fails), "failed" if fails else "loaded", None if fails else 1)
