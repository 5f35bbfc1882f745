"""The API as a Spark data source: ``spark.read.format("api_pages")`` and ``spark.readStream``.

Requests are queued as files in a folder. A batch read fetches all of them; a stream takes
each lot of requests once, in the order they were queued, and its checkpoint says which
lots are done, so a stream that starts again never asks for a page it has delivered.
Each file of requests is a partition, so pages are fetched by many tasks at a time.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from layercake.sources.rest import HttpTransport, Transport

# Readers run in Python workers. Serialise this module's classes by value, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = "request_url string, attempts bigint, endpoint string, page int, status_code int, body string"


class NoMoreAnswers(Exception):
    """Raised by a transport that has nothing more to say about a request."""


class RecordedTransport:
    """Answers a request with the responses in its own row (column ``recorded``: status and body), one after the other."""

    def get(self, request: dict, timeout: float) -> tuple[int, str | None]:
        if not request["recorded"]:
            raise NoMoreAnswers
        answer = request["recorded"].pop(0)
        return answer["status_code"], answer["body"]


def is_usable(status_code: int | None, body: str | None) -> bool:
    """True for a 200 response whose body is one JSON value that isn't empty, null, zero or false."""
    def refuse(name: str):
        raise ValueError(f"{name} is not JSON")

    if status_code != 200 or body is None:
        return False
    try:
        return bool(json.loads(body, parse_constant=refuse))
    except (ValueError, RecursionError):
        return False


class RequestLot(InputPartition):
    """One file of requests."""


def _store(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def _lots(folder: str) -> dict[int, list[str]]:
    """The files of each lot of requests, by its number."""
    from pyarrow import fs

    store, path = _store(folder)
    files = store.get_file_info(fs.FileSelector(path, recursive=True, allow_not_found=True))
    names = sorted(f.path for f in files if f.path.endswith(".parquet"))
    done = {f.path.rsplit("/", 2)[-2] for f in files if f.path.endswith("/_SUCCESS")}
    out: dict[int, list[str]] = {}
    for name in names:
        lot = name.rsplit("/", 2)[-2]
        if lot in done:
            out.setdefault(int(lot), []).append(name)
    return out


def _fetch(folder: str, file: str, transport: Transport, most: int, timeout: float) -> Iterator[tuple]:
    import pyarrow.parquet as pq

    for request in pq.read_table(file, filesystem=_store(folder)[0]).to_pylist():
        attempts, status, body = 0, None, None
        while attempts < most and not is_usable(status, body):
            try:
                status, body = transport.get(request, timeout)
            except NoMoreAnswers:
                break
            except Exception:  # a request without an answer counts as an attempt, and the next one may have it
                status, body = None, None
            attempts += 1
        yield request["request_url"], attempts, request["endpoint"], request["page"], status, body


class _Pages:
    def __init__(self, transport: Transport, options: dict):
        self.transport, self.folder = transport, options["requests"]
        self.most, self.timeout = int(options.get("attempts", 5)), float(options.get("timeout", 120))

    def read(self, partition: RequestLot) -> Iterator[tuple]:
        return _fetch(self.folder, partition.value, self.transport, self.most, self.timeout)


class _BatchPages(_Pages, DataSourceReader):
    def partitions(self) -> list[RequestLot]:
        return [RequestLot(f) for files in _lots(self.folder).values() for f in files]


class _StreamedPages(_Pages, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"lot": 0}

    def latestOffset(self) -> dict:
        return {"lot": max(_lots(self.folder), default=0)}

    def partitions(self, start: dict, end: dict) -> list[RequestLot]:
        return [RequestLot(f) for n, files in _lots(self.folder).items() if start["lot"] < n <= end["lot"] for f in files]


class ApiPages(DataSource):
    """Pages of the API. Options: ``requests``, the folder that ``queue_requests`` fills, ``attempts``
    (how often a page is asked for until it is usable, 5) and ``timeout`` in seconds (120)."""

    transport: Transport = HttpTransport()

    @classmethod
    def name(cls) -> str:
        return "api_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _BatchPages(self.transport, dict(self.options))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamedPages(self.transport, dict(self.options))


class RecordedApiPages(ApiPages):
    """The same over recorded responses, as format ``recorded_api_pages``."""

    transport = RecordedTransport()

    @classmethod
    def name(cls) -> str:
        return "recorded_api_pages"


def queue_requests(requests: DataFrame, folder: str, files: int = 16) -> None:
    """Add ``requests`` (request_url, endpoint, page, and what the transport needs) to the queue as its next lot."""
    number = max(_lots(folder), default=0) + 1
    requests.repartition(files).write.parquet(f"{folder}/{number:08d}")


def follow_pages(spark: SparkSession, source: type[ApiPages], folder: str, root: str, **options: str) -> DataFrame:
    """Fetch all requests queued since the last call into the table at ``root``; return the table."""
    spark.dataSource.register(source)
    stream = spark.readStream.format(source.name()).options(requests=folder, **options).load()
    stream.writeStream.format("parquet").option("path", f"{root}/pages").option("checkpointLocation", f"{root}/_progress") \
        .trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{root}/pages")
