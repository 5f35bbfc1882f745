"""Quality checks and reports against equivalent SQL; sketches against exact answers."""

from __future__ import annotations

import pytest

from layercake import jobs
from layercake.operators import quality, reports
from tests.conftest import assert_same, sql_rows

CASES = [
    (jobs.quality_gate, quality.QUALITY_GATE_SQL),
    (jobs.varchar_length_check, quality.VARCHAR_LENGTH_CHECK_SQL),
    (jobs.character_appearances, reports.CHARACTER_APPEARANCES_SQL),
    (jobs.season_summary, reports.SEASON_SUMMARY_SQL),
    (jobs.location_population, reports.LOCATION_POPULATION_SQL),
    (jobs.dangling_references, reports.DANGLING_REFERENCES_SQL),
    (jobs.top_characters_by_episodes, reports.TOP_CHARACTERS_BY_EPISODES_SQL),
    (jobs.status_by_dimension, reports.STATUS_BY_DIMENSION_SQL),
    (jobs.gender_recode_audit, reports.GENDER_RECODE_AUDIT_SQL),
    (jobs.repeated_record_report, reports.REPEATED_RECORD_REPORT_SQL),
    (jobs.episode_cast_changes, reports.EPISODE_CAST_CHANGES_SQL),
    (jobs.location_resident_changes, reports.LOCATION_RESIDENT_CHANGES_SQL),
    (jobs.character_changes_between, reports.CHARACTER_CHANGES_BETWEEN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, source), source, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    exact = {r[0]: r[3] for r in sql_rows(source, reports.SEASON_SUMMARY_SQL)}
    got = {r.season: r.approx_characters for r in jobs.approx_distinct_characters_per_season(spark, source).collect()}
    assert set(got) == set(exact)
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n and got[season] == int(got[season])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cast_size_quantiles_rank_error(spark, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    casts = sql_rows(source, reports.SEASON_CASTS_SQL)
    per_season: dict[str, list[int]] = {}
    for (season, cast), n in casts.items():
        per_season.setdefault(season, []).extend([cast] * n)
    got = jobs.approx_cast_size_quantiles(spark, source).collect()
    assert {r.season for r in got} == set(per_season)
    for r in got:
        sizes = sorted(per_season[r.season])
        assert r.episodes == len(sizes)
        slack = max(1, 0.01 * len(sizes))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in sizes
            lo = sizes.index(v) + 1
            hi = len(sizes) - sizes[::-1].index(v)
            target = q * len(sizes)
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_characters_bounds(spark, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    exact = dict(((r[0], r[1]) for r in sql_rows(source, reports.CHARACTER_EPISODE_COUNTS_SQL)))
    n = next(iter(sql_rows(source, reports.LISTING_EPISODES_SQL)))[0]
    got = {r.character_id: r.approx_episodes for r in jobs.approx_top_characters(spark, source).collect()}
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.009 * n:
            assert c not in got
    for c, k in got.items():
        assert abs(k - exact[c]) <= 0.001 * n
