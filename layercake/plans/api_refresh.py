"""The whole run from the API: fetch pending pages, land them, refresh the layers.

1. audit the landing area and keep only requests whose slot is not ready;
2. fetch those pages (``rest_fetch``, injectable transport, no retry) and land
   the first usable response per slot;
3. read every landed page's records, refuse an endpoint whose records lack a
   required field, and turn the others into entity records stamped with their
   page's fetch time;
4. run the gated bronze -> silver -> gold refresh on them.

Steps 2 to 4 are Spark jobs over tables; the fetch is the only Python step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.model import ENTITIES, LIST_FIELD
from layercake.operators import pages as page_ops
from layercake.plans.medallion import FAILED, MedallionRefresh, TableResult
from layercake.sources.landing import LandingArea
from layercake.sources.rest import Transport, rest_fetch
from layercake.storage import Warehouse


def page_records(landed: DataFrame) -> DataFrame:
    """One row per results element of the landed pages, with the page's fetch time."""
    return page_ops.json_envelope_scan_rows(landed)


def records_from_pages(records: DataFrame, entity: str) -> DataFrame:
    """Entity records (the raw record-table columns) from landed page records of one endpoint."""
    fields = ["id", *page_ops.TEXT_FIELDS[entity]]
    schema = ", ".join(f"`{n}` string" for n in fields)
    if entity in LIST_FIELD:
        schema += f", `{LIST_FIELD[entity]}` array<string>"
    parsed = records.filter(F.col("endpoint") == F.lit(entity)).select(
        F.from_json("record", schema).alias("r"), "fetched_at")
    cols = [F.col("r.id").try_cast("bigint").alias("id")]
    cols += [F.col(f"r.{c}").alias(c) for c in page_ops.TEXT_FIELDS[entity]]
    if entity in LIST_FIELD:
        cols.append(F.col(f"r.{LIST_FIELD[entity]}").alias(LIST_FIELD[entity]))
    return parsed.select(*cols, "fetched_at")


def api_refresh(spark: SparkSession, requests: DataFrame, transport: Transport, root: str,
                timeout: float = 120.0) -> DataFrame:
    """Fetch and land pending pages under ``root``, then refresh every layer; returns the status table.

    ``requests`` has columns endpoint and request_url (plus any the transport needs).
    """
    area = LandingArea(spark, f"{root}/landing")
    fetched = rest_fetch(area.pending(requests), transport, timeout=timeout, fail_on_error=False)
    # A response is identified by its slot and fetch time, so ids stay unique across runs
    # of the same landing area.
    stamped = fetched.withColumn("fetched_at", F.current_timestamp())
    attempts = stamped.select(
        "endpoint", F.regexp_extract("request_url", r"[?&]page=([0-9]+)", 1).try_cast("int").alias("page"),
        "request_url", F.xxhash64("request_url", "fetched_at").alias("response_id"),
        "fetched_at", "status_code", "body")
    landed = area.refresh(attempts)

    wh = Warehouse(f"{root}/warehouse")
    records = wh.write(page_records(landed), "landing", "records")
    status = {r.endpoint: r.status for r in page_ops.landing_load_status(records).collect()}
    loaded = {e: records_from_pages(records, e) for e in ENTITIES if status.get(e) == "loaded"}
    run = MedallionRefresh(spark, loaded, wh)
    for entity in ENTITIES:
        if entity not in loaded:
            run.results[f"bronze_{entity}"] = TableResult("bronze", f"bronze_{entity}", FAILED,
                                                          reason=f"landed {entity} records: {status.get(entity)}")
    run.run_silver()
    for entity in ENTITIES:
        if entity not in loaded:
            run.dimension(entity)
            if entity in LIST_FIELD:
                run.bridge(entity)
    return run.publish_views()
