"""Crawl reports, similar names, past states and the API source against plain Python, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from layercake import jobs
from layercake.operators import asof, reports, similar_names
from layercake.sources import api_pages
from layercake.streaming.jobs import CrawlSessions
from tests.conftest import assert_same
from tests.golden import CHARACTERS, EPISODES, T0, urls, write_tables

HOUR = dt.timedelta(hours=1)


def _utc(t):
    return t if t is None or t.tzinfo else t.astimezone(dt.timezone.utc)


@pytest.fixture(scope="module")
def crawled(spark, tmp_path_factory):
    """Two months of fetches with a gap of ten days; character 1 is in half of all rows."""
    draw = np.random.default_rng(4)
    when = [T0 + int(h) * HOUR for h in draw.integers(0, 60 * 24, 900) if not 480 < h < 720]
    characters = [(1 if i % 2 else int(draw.integers(2, 40)), [None, "", "Ann"][i % 3], ["Alive", "Dead", " "][int(draw.integers(3))],
                   "", "F", "i", t) for i, t in enumerate(when)]
    episodes = [(int(i % 9), "E", None, "S01E01", urls(1, int(i % 45) + 1, 1), t) for i, t in enumerate(when[:200])]
    # Rows of an id at one time are copies in the real tables, so keep one of each.
    characters, episodes = (list({(r[0], r[-1]): r for r in rows}.values()) for rows in (characters, episodes))
    responses = [(i, ("character", "episode")[i % 2], i % 7, f"u{i % 7}", t + HOUR * (i % 2), (200, 404)[i % 5 == 0],
                  ('{"results": []}', "{}")[i % 3 == 0]) for i, t in enumerate(when[::12])]
    folder = write_tables(spark, str(tmp_path_factory.mktemp("crawl")), [*characters, characters[0]], [*episodes, episodes[3]], responses=responses)
    return folder, [*characters, characters[0]], episodes, responses


def test_status_when_an_episode_was_fetched(spark, crawled):
    folder, characters, episodes, _ = crawled
    at = {(c[0], c[-1]): c[2].strip(" ") for c in characters}
    times = defaultdict(list)
    for i, t in sorted(at):
        times[i].append(t)
    rows = jobs.episode_cast_status(spark, folder).collect()
    assert len(rows) == len({(e[0], e[-1], c) for e in episodes for c in (int(u.rsplit("/", 1)[1]) for u in e[4])})
    for r in rows:
        past = [t for t in times[r.character_id] if t <= _utc(r.fetched_at)]
        assert _utc(r.status_fetched_at) == (past[-1] if past else None)
        assert r.status == (at[r.character_id, past[-1]] if past else None)


@pytest.mark.parametrize("span", [1_000_000, 10**15])
def test_facts_of_the_same_time_count(spark, span):
    events = spark.createDataFrame([(1, T0, "a"), (1, T0 - HOUR, "b"), (2, T0, "c")], "k int, fetched_at timestamp, e string")
    facts = spark.createDataFrame([(1, T0, "x"), (1, T0 + HOUR, "y")], "k int, fetched_at timestamp, f string")
    got = {r.e: r.fact and r.fact.f for r in asof.latest_before(events, facts, "k", span_micros=span).collect()}
    assert got == {"a": "x", "b": None, "c": None}


def test_coverage_counts_distinct_ids(spark, crawled, tmp_path):
    folder, characters, *_ = crawled
    seen = defaultdict(set)
    for c in characters:
        seen[c[-1].date()].add(c[0])
    first, last = min(seen), max(seen)
    want, ever = [], set()
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(days=n)
        new = seen[day] - ever
        ever |= new
        recent = set().union(*(seen[day - dt.timedelta(days=k)] for k in range(28)))
        want.append((day, len(seen[day]), len(new), len(recent), len(ever)))

    def found(source):
        return sorted(tuple(r)[1:] for r in jobs.crawl_coverage(spark, source, str(tmp_path)).collect() if r.table_name == "character_records")

    assert found(folder) == want == found(folder)
    # A late row for an early day changes that day and the later ones.
    late = write_tables(spark, f"{tmp_path}/late", [*characters, (99, "late", "", "", "", "", T0 + HOUR)])
    assert [b[-1] - a[-1] for a, b in zip(want, found(late))] == [1] * len(want)


def test_alarms_for_jumps_only(spark, tmp_path):
    rows = []
    for day in range(45):
        n = 10 + day if day != 40 else 400  # steady growth, then a jump
        rows += [(i, None if i % 4 == 0 or day == 42 else "a", "s", "t", "g", "i", T0 + dt.timedelta(days=day)) for i in range(n)]
    got = [r for r in jobs.record_quality_alarms(spark, write_tables(spark, str(tmp_path), rows)).collect() if r.table_name == "character_records"]
    counts = Counter(r[-1].date() for r in rows)
    days = sorted(counts)
    for r in got:
        if r.figure == "rows":
            past = [counts[d] for d in days if d < r.day][-28:]
            usual = statistics.median(past) if len(past) == 28 else None
            spread = None if usual is None else statistics.median(abs(v - usual) for v in past)
            assert (r.value, r.usual, r.spread) == (counts[r.day], usual, spread)
    first = days[0]
    alarms = {(r.figure, (r.day - first).days) for r in got if r.alarm}
    assert ("rows", 40) in alarms and ("name", 42) in alarms and not {a for a in alarms if a[0] == "rows"} - {("rows", 40)}


def test_sessions_join_when_late_responses_arrive(spark, crawled, tmp_path):
    responses = crawled[3]
    schema = spark.read.parquet(f"{crawled[0]}/api_responses.parquet").schema
    order = np.random.default_rng(1).permutation(len(responses))
    for lot in np.array_split(order, 3):
        spark.createDataFrame([responses[i] for i in lot], schema).write.mode("append").parquet(f"{tmp_path}/api_responses.parquet")
        got = CrawlSessions(spark, f"{tmp_path}/state").run(str(tmp_path)).collect()
    want = []
    for endpoint in ("character", "episode"):
        end = None
        for r in sorted((r for r in responses if r[1] == endpoint), key=lambda r: r[4]):
            usable = r[5] == 200 and r[6] != "{}"
            if end is None or r[4] - end >= 6 * HOUR:
                want.append([endpoint, r[4], r[4], 0, 0, end])
            end = want[-1][2] = r[4]
            want[-1][3] += 1
            want[-1][4] += usable
    assert len(want) > 10 and Counter((r.endpoint, _utc(r.session_start), _utc(r.session_end), r.responses, r.usable, _utc(r.previous_end))
                                      for r in got) == Counter(map(tuple, want))


def _distance(a, b):
    """0 or 1 if the names are that close, else 2: one letter inserted, deleted, replaced, or two neighbours swapped."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return 1 if any(b[:i] + b[i + 1:] == a for i in range(len(b))) else 2
    off = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    swapped = len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    return 1 if len(off) == 1 or swapped else 2


def test_similar_names_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    names = ["".join("abé "[i] for i in draw.integers(0, 4, draw.integers(1, 6))) for _ in range(150)]
    names += ["Rick Sanchez", "rick  sanchez", "Rikc Sanchez", "Rick Sanche", "Rick Sanchezz", "Morty", "Marty", None, "", " \t", "Solo", "a", "b"]
    rows = list(enumerate(names, 1))
    key = {i: " ".join((n or "").lower().replace("\t", " ").split(" ")).strip() for i, n in rows}
    key = {i: " ".join(k.split()) for i, k in key.items() if k}
    want = {}
    for i in key:
        near = min(((_distance(key[i], key[j]), j) for j in key if j != i), default=(2, 0))
        if near[0] < 2:
            want[i] = (names[i - 1], near[1], names[near[1] - 1], near[0])
    got = {r.id: tuple(r)[1:] for r in similar_names.probable_duplicates(spark.createDataFrame(rows, "id long, name string")).collect()}
    assert got == want and len(want) > 100


def test_names_without_a_letter_are_shuffled_once(spark, capsys):
    similar_names.probable_duplicates(spark.createDataFrame([(1, "Ada")], "id long, name string")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(text#") == 1 and "Exchange hashpartitioning(i#" not in plan


def test_cube_copies_no_appearance_for_each_subtotal(spark, capsys):
    rows = [(1, 1, "S01E01", "male", "Alive"), (1, 2, "S02E01", "male", "Alive"), (2, 1, "S01E01", None, "Alive"), (2, 3, "none", None, "Dead")]
    cube = reports.appearance_cube(spark.createDataFrame(rows, "character_id int, episode_id int, episode string, gender string, status string"))
    cube.explain()
    assert "Expand" not in capsys.readouterr().out
    found = cube.filter("season IS NULL AND status IS NULL").select("gender", "appearances", "characters", "episodes")
    assert sorted(map(tuple, found.collect()), key=str) == [("male", 2, 1, 2), (None, 1, 1, 1), (None, 3, 2, 2)]


def test_documents_and_cube(spark, sf001, odd, tmp_path):
    folder = write_tables(spark, str(tmp_path), CHARACTERS, EPISODES)
    docs = {r.episode_id: r for r in jobs.episode_documents(spark, folder, f"{tmp_path}/out").collect()}
    assert [tuple(c) for c in docs[10].characters] == [(1, "Ada", "Alive"), (2, 'Bo, "Jr"', "unknown"), (99, None, None)]
    assert docs[12].characters == [] and docs[10].air_date == dt.date(2019, 3, 4)
    for source in (sf001, odd):
        assert_same(jobs.appearance_cube(spark, source), source, reports.APPEARANCE_CUBE_SQL)


def test_api_pages_in_batch_and_as_a_stream(spark, tmp_path):
    ok, bad = '{"results": [1]}', "{}"
    answers = {"a": [(200, ok)], "b": [(500, None), (200, bad), (200, ok), (200, ok)], "c": [(404, "no"), (200, "{oops")], "d": []}
    rows = [(url, "character", 1, [{"status_code": s, "body": b} for s, b in said]) for url, said in answers.items()]
    requests = spark.createDataFrame(rows, "request_url string, endpoint string, page int, recorded array<struct<status_code int, body string>>")
    want = {("a", 1, 200, ok), ("b", 3, 200, ok), ("c", 2, 200, "{oops"), ("d", 0, None, None)}
    folder, root = f"{tmp_path}/requests", f"{tmp_path}/table"
    api_pages.queue_requests(requests.filter("request_url < 'c'"), folder, files=2)
    assert api_pages.follow_pages(spark, api_pages.RecordedApiPages, folder, root).count() == 2
    api_pages.queue_requests(requests.filter("request_url >= 'c'"), folder)
    for _ in range(2):  # the second time there is nothing new
        streamed = api_pages.follow_pages(spark, api_pages.RecordedApiPages, folder, root).collect()
    batch = spark.read.format("recorded_api_pages").option("requests", folder).load().collect()
    for got in (streamed, batch):
        assert len(got) == 4 and {(r.request_url, r.attempts, r.status_code, r.body) for r in got} == want
    assert not api_pages.is_usable(200, "NaN") and api_pages.is_usable(200, json.dumps({"a": 0}))
