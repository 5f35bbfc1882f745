"""The fetch operator with injected transports (no network is used)."""

from __future__ import annotations

import pyarrow as pa
import pytest

from layercake.sources import rest
from layercake.sources.rest import rest_fetch


class CannedTransport:
    """Made-up API answers for the test: page 2 is missing."""

    def get(self, request, timeout):
        if request["request_url"].endswith("page=2"):
            return 404, '{"error":"Not found"}'
        return 200, '{"results": [{"id": 1}]}'


class SlowTransport:
    def get(self, request, timeout):
        raise TimeoutError(f"timed out after {timeout}s")


def _requests(spark, pages):
    rows = [("character", f"https://api.example.test/api/character?page={p}") for p in pages]
    return spark.createDataFrame(rows, "endpoint string, request_url string")


def test_all_ok_gives_one_response_per_request(spark):
    out = rest_fetch(_requests(spark, [1, 3]), CannedTransport()).collect()
    assert sorted(r.status_code for r in out) == [200, 200]
    assert all(r.error is None and r.body.startswith("{") for r in out)


def test_non_200_fails_the_job(spark):
    with pytest.raises(Exception, match="status 404"):
        rest_fetch(_requests(spark, [1, 2]), CannedTransport()).collect()


def test_timeout_fails_without_retry(spark):
    with pytest.raises(Exception, match="TimeoutError"):
        rest_fetch(_requests(spark, [1]), SlowTransport(), timeout=0.5).collect()


def test_report_mode_keeps_failures_as_rows(spark):
    out = {r.request_url[-1]: r for r in
           rest_fetch(_requests(spark, [1, 2]), CannedTransport(), fail_on_error=False).collect()}
    assert out["2"].status_code == 404 and out["2"].error == "status 404"
    assert out["1"].status_code == 200


def test_a_large_batch_is_fetched_a_few_pages_at_a_time():
    asked = []

    class Counting:
        def get(self, request, timeout):
            asked.append(request["request_url"])
            return 200, "{}"

    urls = [f"u{i}" for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"endpoint": ["character"] * 1000, "request_url": urls})
    answers = rest._fetch_batches(Counting(), 1.0, True)(iter([batch]))
    first = next(answers)
    assert len(asked) == first.num_rows < 100
    assert first.column("request_url").to_pylist() + [u for b in answers for u in b.column("request_url").to_pylist()] == urls
