"""From API pages to gold in one run, on made-up pages holding the golden records."""

from __future__ import annotations

import json

from layercake.plans.api_refresh import api_refresh
from layercake.sources.landing import LandingArea
from layercake.sources.rest import ReplayTransport
from tests import golden

BASE = "https://api.example.test/api"


def _page(entity, rows, to_record):
    # Made-up API page for the test, with the extra fields real pages carry.
    results = [dict(to_record(r), url=f"{BASE}/{entity}/{r[0]}", created="2017-11-04T18:48:46Z") for r in rows]
    return json.dumps({"info": {"count": len(rows), "pages": 1, "next": None, "prev": None}, "results": results})


def _requests(spark, bodies, status=200):
    rows = [(e, f"{BASE}/{e}?page=1", status, body) for e, body in bodies.items()]
    return spark.createDataFrame(rows, "endpoint string, request_url string, recorded_status int, recorded_body string")


def _bodies():
    return {
        "character": _page("character", golden.CHARACTERS, lambda r: dict(
            id=r[0], name=r[1], status=r[2], species="Human", type=r[3], gender=r[4], image=r[5])),
        "episode": _page("episode", golden.EPISODES, lambda r: dict(
            id=r[0], name=r[1], air_date=r[2], episode=r[3], characters=r[4])),
        "location": _page("location", golden.LOCATIONS, lambda r: dict(
            id=r[0], name=r[1], type=r[2], dimension=r[3], residents=r[4])),
    }


def test_api_pages_reach_gold(spark, tmp_path):
    status = {r.table_name: (r.status, r.row_count)
              for r in api_refresh(spark, _requests(spark, _bodies()), ReplayTransport(), str(tmp_path)).collect()}
    assert all(s == "published" for s, _ in status.values()), status
    assert status["character_episode_view"] == ("published", 4)
    assert status["character_location_view"] == ("published", 3)
    assert status["character_episode_location_view"] == ("published", 4)
    view = spark.table("character_episode_view")
    assert sorted((r.character_id, r.episode_id) for r in view.collect()) == [(1, 10), (2, 10), (2, 11), (3, 11)]


def test_failed_fetch_is_fetched_again_next_run(spark, tmp_path):
    bodies = _bodies()
    first = _requests(spark, {"character": bodies["character"], "episode": bodies["episode"]}).unionByName(
        _requests(spark, {"location": '{"error": "made-up outage"}'}, status=502))
    status = {r.table_name: r.status for r in api_refresh(spark, first, ReplayTransport(), str(tmp_path)).collect()}
    assert status["bronze_location"] == "failed"
    assert status["character_episode_view"] == "published"
    assert status["character_location_view"] == "withheld"
    landed = {r.endpoint for r in LandingArea(spark, str(tmp_path / "landing")).landed().collect()}
    assert landed == {"character", "episode"}
    again = {r.table_name: r.status
             for r in api_refresh(spark, _requests(spark, bodies), ReplayTransport(), str(tmp_path)).collect()}
    assert all(s == "published" for s in again.values()), again
    ids = [r.response_id for r in LandingArea(spark, str(tmp_path / "landing")).landed().collect()]
    assert len(ids) == 3 and len(set(ids)) == 3
