"""Landing, page records and their checks against equivalent SQL on api_responses."""

from __future__ import annotations

import pytest

from layercake import jobs
from layercake.operators import pages
from layercake.sources import landing
from tests.conftest import assert_same

CASES = [
    (jobs.response_status_summary, pages.RESPONSE_STATUS_SUMMARY_SQL),
    (jobs.repeated_landing_report, pages.REPEATED_LANDING_REPORT_SQL),
    (jobs.landing_freshness, pages.LANDING_FRESHNESS_SQL),
    (jobs.landing_audit, landing.LANDING_AUDIT_SQL),
    (jobs.landing_refresh, landing.LANDING_REFRESH_SQL),
    (jobs.json_envelope_scan, landing.JSON_ENVELOPE_SCAN_SQL),
    (jobs.flatten_character, pages.FLATTEN_CHARACTER_SQL),
    (jobs.flatten_episode, pages.FLATTEN_EPISODE_SQL),
    (jobs.flatten_location, pages.FLATTEN_LOCATION_SQL),
    (jobs.required_fields_check, pages.REQUIRED_FIELDS_CHECK_SQL),
    (jobs.landing_schema_drift, pages.LANDING_SCHEMA_DRIFT_SQL),
    (jobs.bridge_key_check, pages.BRIDGE_KEY_CHECK_SQL),
    (jobs.landing_to_bronze, pages.LANDING_TO_BRONZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder, sf001, odd):
    source = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, source), source, sql)
