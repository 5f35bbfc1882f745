"""Silver tables and gold views against equivalent SQL on the raw tables."""

from __future__ import annotations

import pytest

from layercake import jobs
from layercake.operators import bridges, current, dimensions, views
from tests.conftest import assert_same

CASES = [
    (jobs.current_characters, current.CURRENT_CHARACTERS_SQL),
    (jobs.dim_character, dimensions.DIM_CHARACTER_SQL),
    (jobs.dim_episode, dimensions.DIM_EPISODE_SQL),
    (jobs.dim_location, dimensions.DIM_LOCATION_SQL),
    (jobs.bridge_episode_character, bridges.BRIDGE_EPISODE_CHARACTER_SQL),
    (jobs.bridge_location_character, bridges.BRIDGE_LOCATION_CHARACTER_SQL),
    (jobs.character_episode_view, views.CHARACTER_EPISODE_VIEW_SQL),
    (jobs.character_location_view, views.CHARACTER_LOCATION_VIEW_SQL),
    (jobs.character_location_view_as_written, views.CHARACTER_LOCATION_VIEW_AS_WRITTEN_SQL),
    (jobs.character_episode_location_view, views.CHARACTER_EPISODE_LOCATION_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, source), source, sql)
