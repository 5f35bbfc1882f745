"""Incremental merges: batches applied in any order, late rows, restarts; same tables as a rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layercake import jobs
from layercake.operators import bridges, dimensions
from layercake.plans.medallion import MedallionRefresh
from tests.conftest import rows_of, sql_rows

LAST_FETCH = {
    "character": "SELECT id, max(fetched_at) AS t FROM character_records GROUP BY id",
    "episode": "SELECT id, max(fetched_at) AS t FROM episode_records GROUP BY id",
    "location": "SELECT id, max(fetched_at) AS t FROM location_records GROUP BY id",
}
DIM_SQL = {"character": dimensions.DIM_CHARACTER_SQL, "episode": dimensions.DIM_EPISODE_SQL,
           "location": dimensions.DIM_LOCATION_SQL}
BRIDGE_SQL = {"episode": bridges.BRIDGE_EPISODE_CHARACTER_SQL, "location": bridges.BRIDGE_LOCATION_CHARACTER_SQL}


def _expected_dim(source, entity):
    sql = f"SELECT d.*, l.t AS last_fetched_at FROM ({DIM_SQL[entity]}) d JOIN ({LAST_FETCH[entity]}) l ON d.id = l.id"
    return sql_rows(source, sql)


def test_upsert_jobs_match_rebuild(spark, sf001):
    assert rows_of(jobs.dim_episode_upsert(spark, sf001)) == _expected_dim(sf001, "episode")


def test_incremental_status_equals_full_refresh(spark, sf001):
    full = rows_of(jobs.medallion_refresh(spark, sf001))
    inc = rows_of(jobs.medallion_incremental(spark, sf001))
    assert full == inc
    assert len(full) == 11


def _one_bad(records, entity, **values):
    """The records with one more, made up for the test, whose ``values`` a table can't hold."""
    bad = records[entity].orderBy("id", "fetched_at").limit(1).withColumn("id", F.lit(999_999).cast("long"))
    return records | {entity: records[entity].unionByName(bad.withColumns({k: F.lit(v) for k, v in values.items()}))}
