"""Fetching API pages: a table of requests becomes a table of responses.

Requests are spread over tasks and fetched a few at a time inside
``mapInArrow``, so a task holds few pages whatever its share; the transport is injectable (the default speaks HTTP with a
timeout) so the same operator runs against recorded responses. There is no
retry: any status other than 200, or a transport error, fails the job, unless
``fail_on_error`` is off, in which case the outcome is reported in the row.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fetch loop and the transports run in Python workers. Serialise this module's
# functions and classes by value, so workers need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = "endpoint string, request_url string, status_code int, body string, error string"
#: Requests whose responses a task holds at a time.
HELD = 64


class Transport(Protocol):
    """Answers one request row (a dict with at least ``request_url``) with (status, body)."""

    def get(self, request: dict, timeout: float) -> tuple[int, str | None]: ...


class HttpTransport:
    """GET over HTTP(S) with a timeout; the body is decoded as UTF-8."""

    def get(self, request: dict, timeout: float) -> tuple[int, str | None]:
        url = request["request_url"]
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


class ReplayTransport:
    """Answers each request with the status and body carried in its own row
    (columns ``recorded_status`` and ``recorded_body``), to re-run a recorded crawl."""

    def get(self, request: dict, timeout: float) -> tuple[int, str | None]:
        return int(request["recorded_status"]), request["recorded_body"]


class FetchError(RuntimeError):
    pass


def _fetch_batches(transport: Transport, timeout: float, fail_on_error: bool):
    schema = pa.schema([("endpoint", pa.string()), ("request_url", pa.string()), ("status_code", pa.int32()),
                        ("body", pa.string()), ("error", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for requests in (batch.slice(at, HELD) for batch in batches for at in range(0, batch.num_rows, HELD)):
            responses = []
            for request in requests.to_pylist():
                url = request["request_url"]
                try:
                    code, body = transport.get(request, timeout)
                    err = None if code == 200 else f"status {code}"
                except Exception as exc:  # transport errors and timeouts end the request
                    code, body, err = None, None, f"{type(exc).__name__}: {exc}"
                if err is not None and fail_on_error:
                    raise FetchError(f"failed to fetch {url}: {err}")
                responses.append({"endpoint": request["endpoint"], "request_url": url, "status_code": code, "body": body, "error": err})
            yield pa.RecordBatch.from_pylist(responses, schema)
    return run


def rest_fetch(requests: DataFrame, transport: Transport | None = None, timeout: float = 120.0,
               fail_on_error: bool = True, tasks: int = 16) -> DataFrame:
    """Fetch every request (columns endpoint, request_url, and any the transport needs) once.

    Requests are dealt out evenly to ``tasks`` tasks, which is how many calls run at a time.

    Returns endpoint, request_url, status_code, body and error per request. The
    result is lazy: land it before reading it twice, or every action fetches again.
    """
    fn = _fetch_batches(transport or HttpTransport(), timeout, fail_on_error)
    return requests.repartition(tasks).mapInArrow(fn, RESPONSE_SCHEMA)
