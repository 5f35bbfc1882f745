"""Plan shapes that matter at scale: pruned scans, pushed filters, no extra shuffles."""

from __future__ import annotations

import re

from layercake import jobs


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_dimension_reads_only_its_columns(spark, sf001, capsys):
    plan = _plan(jobs.dim_character(spark, sf001), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("image" not in s for s in schemas)


def test_time_filter_reaches_the_scan(spark, sf001, capsys):
    plan = _plan(jobs.character_changes_between(spark, sf001), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(fetched_at", plan)


def test_bridge_needs_one_shuffle(spark, sf001, capsys):
    plan = _plan(jobs.bridge_episode_character(spark, sf001), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_gate_aggregates_before_the_shuffle(spark, sf001, capsys):
    plan = _plan(jobs.quality_gate(spark, sf001), capsys)
    assert "partial_count" in plan
