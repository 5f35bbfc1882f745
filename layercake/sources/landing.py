"""The landing area of raw API pages.

A *slot* is one request URL. Responses are classified by their body
(missing, corrupt, empty or ready), a slot is filled by the first usable
response and never replaced, and landed documents are stored as JSON-lines text
partitioned by endpoint. All steps are aggregations keyed by the slot; nothing
about a page's content travels through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.json import body_class, compact_json, is_usable_json, is_valid_json, results_array
from layercake.storage import shared_root

LANDED_COLUMNS = ("endpoint", "page", "request_url", "response_id", "fetched_at", "body")
# Landed files keep fetch times to the microsecond, in UTC.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def first_usable_per_slot(responses: DataFrame) -> DataFrame:
    """Per request_url, the earliest (fetched_at, response_id) usable 200 response.

    Usable means the body is one valid JSON value that is not {}, [], null, "",
    0 or false. Later responses never replace a filled slot.
    """
    usable = responses.filter((F.col("status_code") == 200) & is_usable_json("body"))
    first = F.min(F.struct("fetched_at", "response_id", "endpoint", "page", "body")).alias("f")
    return usable.groupBy("request_url").agg(first).select(
        F.col("f.endpoint").alias("endpoint"), F.col("f.page").alias("page"), "request_url",
        F.col("f.response_id").alias("response_id"), F.col("f.fetched_at").alias("fetched_at"),
        F.col("f.body").alias("body"))


def latest_ok_per_slot(responses: DataFrame) -> DataFrame:
    """Per request_url, its endpoint and the body of the latest 200 response (NULL if none).

    This is the file a slot would hold if every 200 response overwrote it.
    """
    latest = F.max(F.when(F.col("status_code") == 200, F.struct("fetched_at", "response_id", "body"))).alias("l")
    return responses.groupBy("request_url").agg(F.first("endpoint").alias("endpoint"), latest).select(
        "endpoint", "request_url", F.col("l.response_id").alias("response_id"),
        F.col("l.fetched_at").alias("fetched_at"), F.col("l.body").alias("body"))


def landing_audit(responses: DataFrame) -> DataFrame:
    """Status of every slot: 'missing', 'corrupt', 'empty' or 'ready'."""
    return latest_ok_per_slot(responses).select("endpoint", "request_url", body_class("body").alias("status"))


def landing_sink_rows(responses: DataFrame) -> DataFrame:
    """Rows the sink stores: per slot the latest 200 response with a valid JSON body, on one line."""
    ok = responses.filter((F.col("status_code") == 200) & is_valid_json("body"))
    latest = F.max(F.struct("fetched_at", "response_id", "endpoint", "body")).alias("l")
    return ok.groupBy("request_url").agg(latest).select(
        F.col("l.endpoint").alias("endpoint"), "request_url", F.col("l.response_id").alias("response_id"),
        F.col("l.fetched_at").alias("fetched_at"), compact_json("l.body").alias("document"))


def write_landing(df: DataFrame, path: str) -> None:
    """Write landed rows as JSON-lines text partitioned by endpoint.

    Only the endpoint partitions present in ``df`` are replaced (dynamic
    partition overwrite); other endpoints stay as they are.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("timestampFormat", TIMESTAMP_FORMAT).partitionBy("endpoint").json(path))


SINK_SCHEMA = "request_url string, response_id bigint, fetched_at timestamp, document string, endpoint string"
PAGES_SCHEMA = ("page int, request_url string, response_id bigint, fetched_at timestamp, body string, "
                "endpoint string")


def read_landing(spark: SparkSession, path: str, schema: str = SINK_SCHEMA) -> DataFrame:
    """Read a landing folder written by ``write_landing`` (empty if it does not exist yet)."""
    try:
        return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    except Exception as exc:  # a landing area that was never written holds no slots
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def audit_landed(spark: SparkSession, path: str, slots: DataFrame) -> DataFrame:
    """Status of every wanted slot (endpoint, request_url) against a folder the sink wrote.

    A slot without a stored document is 'missing'; a stored one is classed by its
    text ('corrupt', 'empty' or 'ready'), so a falsy page is fetched again.
    """
    docs = read_landing(spark, path).select("request_url", body_class("document").alias("status"))
    return slots.join(docs, "request_url", "left").select(
        "endpoint", "request_url", F.coalesce("status", F.lit("missing")).alias("status"))


class LandingArea:
    """A landing folder of first usable pages, refreshed from fetch attempts.

    ``refresh`` audits what is landed, keeps only attempts for slots that are
    not ready, lands the first usable one per slot and rewrites only the
    endpoints that gained slots. Landed slots are never fetched or replaced
    again, so a stopped refresh resumes where it was.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        shared_root(spark)  # checkpoints of merged slots go to the shared folder

    def landed(self) -> DataFrame:
        return read_landing(self.spark, self.path, PAGES_SCHEMA).select(*LANDED_COLUMNS)

    def audit(self, slots: DataFrame) -> DataFrame:
        """Status of each wanted slot (columns endpoint, request_url): landed ones are 'ready'."""
        landed = self.landed().select("request_url", F.lit("ready").alias("status"))
        return slots.join(landed, "request_url", "left").select(
            "endpoint", "request_url", F.coalesce("status", F.lit("missing")).alias("status"))

    def pending(self, requests: DataFrame) -> DataFrame:
        """Requests (with a request_url column) whose slot is not ready yet."""
        landed = self.landed().select("request_url")
        return requests.join(landed, "request_url", "left_anti")

    def refresh(self, attempts: DataFrame) -> DataFrame:
        """Land the first usable attempt of every slot not landed yet; return the landed table."""
        new = first_usable_per_slot(self.pending(attempts))
        endpoints = new.select("endpoint").distinct()
        kept = self.landed().join(endpoints, "endpoint", "left_semi")
        merged = kept.unionByName(new).checkpoint()
        write_landing(merged, self.path)
        return self.landed()


def json_envelope_scan(pages: DataFrame) -> DataFrame:
    """One row per element of a page's ``results`` array, as compact JSON text.

    Pages whose body is not a JSON object holding a ``results`` array give no rows.
    """
    return pages.select("response_id", "endpoint", F.posexplode(results_array("body")).alias("position", "record")) \
        .select("response_id", "endpoint", F.col("position").cast("int").alias("position"), "record")


# SQL (DuckDB dialect) giving the same results over api_responses.
# The tests compare each query with it.
_FALSY = "('{}', '[]', 'null', '\"\"', 'false')"
_JSON = "json(TRY_CAST(body AS JSON))"
USABLE_BODY = (f"coalesce({_JSON} NOT IN {_FALSY} "
               f"AND NOT regexp_full_match({_JSON}, '-?0+(\\.0*)?([eE][+-]?[0-9]+)?'), false)")

LANDING_REFRESH_SQL = f"""
SELECT endpoint, page, request_url, response_id, fetched_at, body
FROM (SELECT *, row_number() OVER (PARTITION BY request_url ORDER BY fetched_at, response_id) AS rn
      FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND {USABLE_BODY})
WHERE rn = 1
"""

LANDING_AUDIT_SQL = f"""
WITH slots AS (SELECT request_url, any_value(endpoint) AS endpoint FROM api_responses GROUP BY request_url),
l AS (SELECT request_url, body FROM (
        SELECT *, row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM api_responses WHERE status_code = 200) WHERE rn = 1)
SELECT s.endpoint, s.request_url,
       CASE WHEN l.body IS NULL OR l.body = '' THEN 'missing'
            WHEN TRY_CAST(l.body AS JSON) IS NULL THEN 'corrupt'
            WHEN json(TRY_CAST(l.body AS JSON)) IN {_FALSY}
                 OR regexp_full_match(json(TRY_CAST(l.body AS JSON)), '-?0+(\\.0*)?([eE][+-]?[0-9]+)?') THEN 'empty'
            ELSE 'ready' END AS status
FROM slots s LEFT JOIN l ON s.request_url = l.request_url
"""

JSON_ENVELOPE_SCAN_SQL = f"""
WITH p AS ({LANDING_REFRESH_SQL}),
r AS (SELECT response_id, endpoint, json_extract(body, '$.results') AS res FROM p
      WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY')
SELECT response_id, endpoint, CAST(i - 1 AS INTEGER) AS position, json(res -> ('$[' || (i - 1) || ']')) AS record
FROM r, range(1, CAST(json_array_length(res) AS BIGINT) + 1) t(i)
"""
