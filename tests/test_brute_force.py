"""Queries without reference SQL, checked against plain-Python versions on the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re

import pytest
from pyspark.sql import functions as F

from layercake import jobs
from layercake.sources import landing
from layercake.sources.landing import LandingArea
from layercake.sources.records import read_responses
from tests.conftest import duck


def _current(source, table):
    con = duck(source)
    cur = con.execute(f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id
                          ORDER BY fetched_at DESC) AS rn FROM {table}) WHERE rn = 1""")
    cols = [c[0] for c in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _landed(source):
    con = duck(source)
    cur = con.execute(landing.LANDING_REFRESH_SQL)
    cols = [c[0] for c in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _py_line(values):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerow(["" if v is None else v for v in values])
    return buf.getvalue()[:-1]


def _ids(urls):
    return str([u.split("/")[5] for u in urls])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_lines_match_python_csv_writer(spark, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    want = {}
    for r in _current(source, "character_records"):
        want[("character", r["id"])] = _py_line([r["id"], r["name"], r["status"], r["type"], r["gender"], r["image"]])
    for r in _current(source, "episode_records"):
        want[("episode", r["id"])] = _py_line([r["id"], r["name"], r["air_date"], r["episode"],
                                                _ids(r["characters"])])
    for r in _current(source, "location_records"):
        want[("location", r["id"])] = _py_line([r["id"], r["name"], r["type"], r["dimension"],
                                                 _ids(r["residents"])])
    got = {(r.endpoint, r.id): r.line for r in jobs.csv_export(spark, source).collect()}
    assert got == want


def test_csv_files_hold_header_and_lines(spark, sf001, tmp_path):
    root = str(tmp_path / "csv")
    lines = {(r.endpoint, r.line) for r in jobs.export_csv(spark, sf001, root).collect()}
    for entity, header in [("character", "id,name,status,type,gender,image"),
                           ("episode", "id,name,air_date,episode,char_ids"),
                           ("location", "id,name,type,dimension,char_ids")]:
        text = "".join(open(p, encoding="utf-8").read() for p in sorted((tmp_path / "csv" / entity).glob("part-*")))
        records = list(csv.reader(io.StringIO(text)))
        assert all(r == header.split(",") for r in records if r and r[0] == "id")
        body = [r for r in records if r and r[0] != "id"]
        assert {(entity, _py_line(r)) for r in body} == {x for x in lines if x[0] == entity}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_sink_documents_round_trip(spark, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    con = duck(source)
    latest = {}
    for rid, url, ts, body in con.execute(
            "SELECT response_id, request_url, fetched_at, body FROM api_responses WHERE status_code = 200").fetchall():
        try:
            value = json.loads(body, object_pairs_hook=list)
        except (TypeError, ValueError):
            continue
        if url not in latest or (ts, rid) > latest[url][0]:
            latest[url] = ((ts, rid), value)
    got = {r.request_url: r for r in jobs.raw_landing_sink(spark, source).collect()}
    assert set(got) == set(latest)
    for url, ((ts, rid), value) in latest.items():
        assert got[url].response_id == rid
        assert "\n" not in got[url].document
        assert json.loads(got[url].document, object_pairs_hook=list) == value


def _int32(v):
    return -(2**31) <= v <= 2**31 - 1


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]


def _date_ok(text):
    t = re.sub(" +", " ", text.strip(" "))
    m = re.fullmatch(r"([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})", t)
    if not m or m.group(1).lower() not in MONTHS:
        return False
    try:
        dt.date(int(m.group(3)), MONTHS.index(m.group(1).lower()) + 1, int(m.group(2)))
        return True
    except ValueError:
        return False


def _records(source, endpoint):
    for page in _landed(source):
        if page["endpoint"] != endpoint:
            continue
        doc = json.loads(page["body"])
        if isinstance(doc, dict) and isinstance(doc.get("results"), list):
            for pos, rec in enumerate(doc["results"]):
                yield page["response_id"], pos, rec


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_episode_quarantine_matches_python(spark, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    want = {}
    for rid, pos, rec in _records(source, "episode"):
        raw_id = rec.get("id")
        try:
            eid = int(raw_id) if raw_id is not None and not isinstance(raw_id, bool) else None
        except ValueError:
            eid = None
        chars = rec.get("characters")
        ids = None if chars is None else [(u.split("/")[5] if u is not None and len(u.split("/")) > 5 else None)
                                          for u in chars]
        if eid is None or not _int32(eid):
            reason = "bad id"
        elif rec.get("air_date") is not None and not _date_ok(rec["air_date"]):
            reason = "bad air_date"
        elif ids is None:
            reason = "no list"
        elif any(x is None or not re.fullmatch("[0-9]+", x) for x in ids):
            reason = "bad url"
        elif len(set(ids)) != len(ids):
            reason = "repeated character"
        else:
            continue
        want[(rid, pos)] = (eid, reason)
    got = {(r.response_id, r.position): (r.id, r.reason) for r in jobs.episode_quarantine(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_character_quarantine_matches_python(spark, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    want = {}
    for rid, pos, rec in _records(source, "character"):
        if not isinstance(rec, dict) or any(k not in rec for k in ("id", "name", "status", "type", "gender", "image")):
            reason = "missing field"
        else:
            v = rec["id"]
            if isinstance(v, bool):
                ok = False
            elif isinstance(v, int):
                ok = _int32(v)
            elif isinstance(v, str) and re.fullmatch("[0-9]+", v):
                ok = _int32(int(v))
            else:
                ok = False
            too_long = any(isinstance(rec[k], str) and len(rec[k].rstrip(" ")) > n
                           for k, n in (("name", 40), ("gender", 10), ("image", 100)))
            if not ok:
                reason = "bad id"
            elif too_long:
                reason = "too long"
            else:
                continue
        want[(rid, pos)] = reason
    got = {(r.response_id, r.position): r.reason for r in jobs.character_quarantine(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_chain_walk_matches_python(spark, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    pages = {}
    for p in _landed(source):
        doc = json.loads(p["body"])
        if isinstance(doc, dict) and isinstance(doc.get("info"), dict):
            pages[p["request_url"]] = (p["endpoint"], p["page"], doc["info"].get("next"), doc["info"].get("prev"))
    want = {}
    for url, (endpoint, page, nxt, prev) in pages.items():
        if prev is not None:
            continue
        visited, cur = 1, url
        while pages[cur][2] is not None and pages[cur][2] in pages and visited <= len(pages):
            cur = pages[cur][2]
            visited += 1
        outcome = "end" if pages[cur][2] is None else "gap"
        want[(endpoint, page)] = (visited, pages[cur][1], outcome)
    got = {(r.endpoint, r.start_page): (r.pages_reached, r.last_page, r.outcome)
           for r in jobs.page_chain_walk(spark, source).collect()}
    assert got == want


def test_landing_area_resumes_without_refetching(spark, odd, tmp_path):
    responses = read_responses(spark, odd)
    cut = responses.agg(F.percentile_approx("fetched_at", 0.5)).collect()[0][0]
    area = LandingArea(spark, str(tmp_path / "landing"))
    first = {r.request_url: r.response_id for r in area.refresh(responses.filter(F.col("fetched_at") <= cut)).collect()}
    final = {r.request_url: r.response_id for r in area.refresh(responses).collect()}
    for url, rid in first.items():
        assert final[url] == rid
    want = {r["request_url"]: r["response_id"] for r in _landed(odd)}
    assert final == want
    slots = responses.select("endpoint", "request_url").distinct()
    statuses = {r.request_url: r.status for r in area.audit(slots).collect()}
    assert {u for u, s in statuses.items() if s == "ready"} == set(want)


def test_audit_of_a_sink_folder(spark, tmp_path):
    # Made-up stored documents: one usable page, one falsy page; a third slot was never stored.
    rows = [("https://api.example.test/api/character?page=1", 1, '{"results": [{"id": 1}]}', "character"),
            ("https://api.example.test/api/character?page=2", 2, "{}", "character")]
    df = spark.createDataFrame(rows, "request_url string, response_id bigint, document string, endpoint string") \
        .selectExpr("request_url", "response_id", "current_timestamp() AS fetched_at", "document", "endpoint")
    landing.write_landing(df, str(tmp_path / "sink"))
    slots = spark.createDataFrame([("character", f"https://api.example.test/api/character?page={p}")
                                   for p in (1, 2, 3)], "endpoint string, request_url string")
    got = {r.request_url[-1]: r.status for r in landing.audit_landed(spark, str(tmp_path / "sink"), slots).collect()}
    assert got == {"1": "ready", "2": "empty", "3": "missing"}


def test_sink_replaces_only_written_endpoints(spark, odd, tmp_path):
    path = str(tmp_path / "sink")
    rows = landing.landing_sink_rows(read_responses(spark, odd))
    landing.write_landing(rows, path)
    before = {(r.endpoint, r.request_url): r.response_id for r in landing.read_landing(spark, path).collect()}
    characters = rows.filter(F.col("endpoint") == "character")
    landing.write_landing(characters, path)
    landing.write_landing(characters, path)
    after = {(r.endpoint, r.request_url): r.response_id for r in landing.read_landing(spark, path).collect()}
    assert after == before
