"""Records read out of landed API pages: flattening, field checks, quarantine, reports.

The input is ``json_envelope_scan`` output: one row per element of a page's
``results`` array, holding the element as compact JSON text. Fields are read
with ``from_json`` against a fixed schema (never inferred); key presence, which
a schema read cannot tell from a JSON null, comes from ``json_object_keys``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.functions.dates import try_parse_long_date
from layercake.functions.ids import INT_MAX, INT_MIN, digits_only, id_list_encode, strict_int, url_ids, url_segment
from layercake.functions.json import is_usable_json, json_field_kind, results_array
from layercake.functions.text import empty_to_null, fit_varchar, over_limit
from layercake.model import BRONZE_LIMITS, ENTITIES, KEPT_FIELDS, LIST_FIELD

TEXT_FIELDS = {
    "character": ("name", "status", "type", "gender", "image"),
    "episode": ("name", "air_date", "episode"),
    "location": ("name", "type", "dimension"),
}


def json_envelope_scan_rows(pages: DataFrame) -> DataFrame:
    """Results elements of landed pages with their page's response id, endpoint and fetch time."""
    return pages.select("response_id", "endpoint", "fetched_at",
                        F.posexplode(results_array("body")).alias("position", "record")) \
        .select("response_id", "endpoint", F.col("position").cast("int").alias("position"), "record", "fetched_at")


def _fields(record: Column, entity: str) -> Column:
    names = ["id", *TEXT_FIELDS[entity]]
    schema = ", ".join(f"`{n}` string" for n in names)
    if entity in LIST_FIELD:
        schema += f", `{LIST_FIELD[entity]}` array<string>"
    return F.from_json(record, schema)


def flatten(scan: DataFrame, entity: str) -> DataFrame:
    """Project records of one endpoint to the kept fields.

    Characters keep the id as text (a JSON number in decimal, a string as is);
    episodes and locations read it as BIGINT and turn their URL list into the
    id texts of segment 5 (NULL for a short URL, NULL list for a missing one).
    """
    rows = scan.filter(F.col("endpoint") == F.lit(entity)).select(
        "response_id", "position", _fields(F.col("record"), entity).alias("r"))
    text = [F.col(f"r.{c}").alias(c) for c in TEXT_FIELDS[entity]]
    if entity == "character":
        return rows.select("response_id", "position", F.col("r.id").alias("id"), *text)
    ids = F.col("r.id").try_cast("bigint").alias("id")
    return rows.select("response_id", "position", ids, *text,
                       url_ids(F.col(f"r.{LIST_FIELD[entity]}")).alias("char_ids"))


def _missing_fields(record: Column, entity: str) -> Column:
    """The required fields that a record lacks; a list that is JSON null counts as lacking."""
    required = F.array(*(F.lit(f) for f in KEPT_FIELDS[entity]))
    absent = F.coalesce(F.array_except(required, F.json_object_keys(record)), required)
    if entity not in LIST_FIELD:
        return absent
    name = LIST_FIELD[entity]
    null_list = F.when(F.get_json_object(record, f"$.{name}").isNull(), F.array(F.lit(name))).otherwise(F.array())
    return F.array_union(absent, null_list)


def _per_endpoint(of_entity: Callable[[str], Column]) -> Column:
    """``of_entity(e)`` for the endpoint of each row."""
    out = None
    for e in ENTITIES:
        at = F.col("endpoint") == F.lit(e)
        out = F.when(at, of_entity(e)) if out is None else out.when(at, of_entity(e))
    return out


def required_fields_check(scan: DataFrame) -> DataFrame:
    """Per endpoint and required field: records missing it, and all records of the endpoint.

    Each record's keys are read once; all counts come from one aggregation that combines in
    every task, so no record is shuffled. Fields of an endpoint without records get zeros.
    """
    fields = [(e, f) for e in ENTITIES for f in KEPT_FIELDS[e]]
    checked = scan.select("endpoint", _per_endpoint(lambda e: _missing_fields(F.col("record"), e)).alias("missing"))
    counts = checked.agg(
        *(F.count_if(F.col("endpoint") == e).alias(e) for e in ENTITIES),
        *(F.count_if((F.col("endpoint") == e) & F.array_contains("missing", f)).alias(f"{e}.{f}") for e, f in fields))
    return counts.select(F.inline(F.array(*(F.struct(
        F.lit(e).alias("endpoint"), F.lit(f).alias("field"), F.col(f"`{e}.{f}`").alias("missing"), F.col(e).alias("records"))
        for e, f in fields))))


def landing_schema_drift(scan: DataFrame) -> DataFrame:
    """Top-level keys seen per endpoint, how many records carry each, and whether it is kept."""
    keys = F.array_distinct(F.json_object_keys("record"))
    counted = scan.select("endpoint", F.explode(keys).alias("field")).groupBy("endpoint", "field").agg(
        F.count(F.lit(1)).alias("records"))
    kept = F.lit(False)
    for e in ENTITIES:
        kept = F.when(F.col("endpoint") == F.lit(e), F.col("field").isin(*KEPT_FIELDS[e])).otherwise(kept)
    return counted.select("endpoint", "field", "records", kept.alias("kept"))


def bridge_key_check(flat_episodes: DataFrame) -> DataFrame:
    """(episode_id, character_id) pairs that would break the bridge key: repeated, or with a NULL part."""
    pairs = flat_episodes.select(F.col("id").alias("episode_id"), F.explode("char_ids").alias("c")).select(
        "episode_id", F.when(digits_only("c"), F.col("c").try_cast("bigint")).alias("character_id"))
    counted = pairs.groupBy("episode_id", "character_id").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter((F.col("occurrences") > 1) | F.col("episode_id").isNull() | F.col("character_id").isNull())


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    out = None
    for reason, failed in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def _in_int_range(c: Column) -> Column:
    return c.between(F.lit(INT_MIN), F.lit(INT_MAX))


def split_tagged(tagged: DataFrame, quarantine_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their reason, passing rows without the reason column)."""
    quarantined = tagged.filter(F.col("reason").isNotNull()).select(*quarantine_columns, "reason")
    passed = tagged.filter(F.col("reason").isNull()).drop("reason")
    return quarantined, passed


def tag_episodes(flat_episodes: DataFrame) -> DataFrame:
    """Flattened episodes with ``reason``: the first check they fail, NULL when they pass."""
    ids = F.col("char_ids")
    bad_element = F.exists(ids, lambda x: x.isNull() | (x == F.lit("")) | ~digits_only(x))
    reason = _first_reason([
        ("bad id", F.col("id").isNull() | ~_in_int_range(F.col("id"))),
        ("bad air_date", F.col("air_date").isNotNull() & try_parse_long_date("air_date").isNull()),
        ("no list", ids.isNull()),
        ("bad url", F.coalesce(bad_element, F.lit(False))),
        ("repeated character", F.size(F.array_distinct(ids)) != F.size(ids)),
    ])
    return flat_episodes.withColumn("reason", reason)


def episode_quarantine(flat_episodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flattened episodes into (quarantined with first reason, records that pass)."""
    return split_tagged(tag_episodes(flat_episodes), ["response_id", "position", "id"])


def tag_characters(scan: DataFrame) -> DataFrame:
    """Character records (JSON text) with ``reason``: the first check they fail, NULL when they pass."""
    rec = F.col("record")
    keys = F.json_object_keys(rec)
    missing = F.lit(False)
    for f in KEPT_FIELDS["character"]:
        missing = missing | ~F.coalesce(F.array_contains(keys, F.lit(f)), F.lit(False))
    kind = json_field_kind(rec, "id")
    id_text = F.get_json_object(rec, "$.id")
    integer = (kind == F.lit("BIGINT")) | ((kind == F.lit("STRING")) & digits_only(id_text))
    in_range = F.coalesce(_in_int_range(id_text.try_cast("decimal(38,0)")), F.lit(False))
    too_long = F.lit(False)
    for f, n in BRONZE_LIMITS["character"].items():
        too_long = too_long | F.coalesce(over_limit(F.get_json_object(rec, f"$.{f}"), n), F.lit(False))
    reason = _first_reason([
        ("missing field", missing),
        ("bad id", ~(integer & in_range)),
        ("too long", too_long),
    ])
    return scan.filter(F.col("endpoint") == F.lit("character")).withColumn("reason", reason)


def character_quarantine(scan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split character records (JSON text) into (quarantined with first reason, records that pass)."""
    return split_tagged(tag_characters(scan), ["response_id", "position"])


def integer_id(value: Column) -> Column:
    """A record's id (a VARIANT) as a 32-bit integer, which may be written as text; NULL if it is none."""
    as_text = F.try_variant_get(value, "$", "string")
    return F.when(F.schema_of_variant(value).isin("BIGINT", "STRING") & as_text.rlike(r"^-?[0-9]+\z"), as_text.try_cast("int"))


def unfit(record: Column, entity: str) -> Column:
    """True if a record lacks a required key or the bronze table can't hold it."""
    is_text = {**dict.fromkeys(TEXT_FIELDS[entity], "string"), "id": "variant"}
    if entity in LIST_FIELD:
        is_text[LIST_FIELD[entity]] = "array<variant>"
    fields = F.from_json(record, ", ".join(f"`{n}` {t}" for n, t in is_text.items()))
    failures = [F.size(_missing_fields(record, entity)) > 0]
    failures += [over_limit(fields[name], n) for name, n in BRONZE_LIMITS[entity].items()]
    if entity in LIST_FIELD:
        # Characters keep their id as text; the others need a 32-bit integer.
        failures.append((F.schema_of_variant(fields["id"]) != "VOID") & integer_id(fields["id"]).isNull())
        urls = fields[LIST_FIELD[entity]]
        failures.append(urls.isNull() | F.exists(urls, lambda u: F.coalesce(
            (F.schema_of_variant(u) != "STRING") | url_segment(F.try_variant_get(u, "$", "string")).isNull(), F.lit(True))))
    out = F.lit(False)
    for failed in failures:
        out = out | F.coalesce(failed, F.lit(False))
    return out


def record_failures(scan: DataFrame) -> DataFrame:
    """Per endpoint: records, and those that the endpoint's bronze table must refuse."""
    return scan.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(_per_endpoint(lambda e: unfit(F.col("record"), e))).alias("failing_records"))


def landing_load_status(scan: DataFrame) -> DataFrame:
    """Per endpoint: records, failing records, load status and bronze rows when loaded."""
    spark = scan.sparkSession
    endpoints = spark.createDataFrame([(e,) for e in ENTITIES], "endpoint string")
    counts = endpoints.join(record_failures(scan), "endpoint", "left").select(
        "endpoint", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("failing_records", F.lit(0)).cast("bigint").alias("failing_records"))
    status = (F.when(F.col("records") == 0, F.lit("no rows"))
              .when(F.col("failing_records") == 0, F.lit("loaded")).otherwise(F.lit("failed")))
    return counts.select("endpoint", "records", "failing_records", status.alias("status"),
                         F.when(status == F.lit("loaded"), F.col("records")).alias("bronze_rows"))


def bronze_from_pages(flat: DataFrame, entity: str) -> DataFrame:
    """Bronze rows from flattened page records that fit: '' as NULL, text limits enforced, id lists as list text."""
    limits = BRONZE_LIMITS[entity]
    text = [(fit_varchar(empty_to_null(c), limits[c], f"bronze {entity}.{c}") if c in limits else empty_to_null(c)).alias(c)
            for c in TEXT_FIELDS[entity]]
    if entity == "character":
        return flat.select(F.col("id"), *text)
    return flat.select(strict_int("id", f"bronze {entity}.id").alias("id"), *text, id_list_encode("char_ids").alias("char_ids"))


def page_csv_rows(scan: DataFrame, entity: str) -> DataFrame:
    """Landed records of one endpoint in CSV exchange columns, keeping only those that pass
    their checks (quarantined ones are left out); id lists as list text."""
    if entity == "character":
        passed = tag_characters(scan).filter(F.col("reason").isNull()).drop("reason")
        return flatten(passed, "character").select(*KEPT_FIELDS["character"])
    flat = flatten(scan, entity)
    if entity == "episode":
        flat = tag_episodes(flat).filter(F.col("reason").isNull()).drop("reason")
    else:
        bad = F.exists("char_ids", lambda x: x.isNull() | ~digits_only(x))
        flat = flat.filter(F.col("id").isNotNull() & F.col("char_ids").isNotNull() & ~bad)
    text = [F.col(c) for c in TEXT_FIELDS[entity]]
    return flat.select(F.col("id").cast("string").alias("id"), *text, id_list_encode("char_ids").alias("char_ids"))


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Per endpoint and HTTP status: responses, usable ones, first and last fetch time."""
    usable = (F.col("status_code") == 200) & is_usable_json("body")
    return responses.groupBy("endpoint", "status_code").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(usable).alias("usable"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))


def landing_freshness(responses: DataFrame, stale_after_days: int = 7) -> DataFrame:
    """Per endpoint: slots, slots with a usable page, the endpoint's last fetch, its newest
    usable page, and usable slots whose newest usable page is older than
    ``stale_after_days`` before the endpoint's last fetch (due for a refetch).

    Two aggregations: per slot (partial in every task), then per endpoint.
    """
    usable = (F.col("status_code") == 200) & is_usable_json("body")
    per_slot = responses.groupBy("endpoint", "request_url").agg(
        F.max("fetched_at").alias("last_fetch"), F.max(F.when(usable, F.col("fetched_at"))).alias("usable_at"))
    per_endpoint = per_slot.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("slots"), F.count("usable_at").alias("usable_slots"),
        F.max("last_fetch").alias("last_fetched_at"), F.max("usable_at").alias("newest_usable_at"))
    stale = per_slot.join(per_endpoint.select("endpoint", "last_fetched_at"), "endpoint").groupBy("endpoint").agg(
        F.count_if(F.col("usable_at") < F.col("last_fetched_at") - F.make_dt_interval(F.lit(stale_after_days)))
        .alias("stale_slots"))
    return per_endpoint.join(stale, "endpoint").select(
        "endpoint", "slots", "usable_slots", "last_fetched_at", "newest_usable_at", "stale_slots")


def repeated_landing_report(responses: DataFrame) -> DataFrame:
    """Pages fetched more than once and whether their 200 bodies differ.

    Bodies are compared by SHA-256 digest, so the distinct count shuffles 32
    bytes per response instead of the page text.
    """
    ok = F.col("status_code") == 200
    digest = F.when(ok, F.sha2("body", 256))
    out = responses.groupBy("request_url").agg(
        F.first("endpoint").alias("endpoint"), F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("ok_responses"), F.countDistinct(digest).alias("distinct_bodies"))
    return out.filter(F.col("responses") >= 2).select(
        "request_url", "endpoint", "responses", "ok_responses", "distinct_bodies",
        (F.col("distinct_bodies") > 1).alias("changed"))


# SQL (DuckDB dialect) giving the same results over api_responses.
# The tests compare each query with it.
def _usable_sql() -> str:
    from layercake.sources.landing import USABLE_BODY
    return USABLE_BODY


def _scan_sql() -> str:
    from layercake.sources.landing import JSON_ENVELOPE_SCAN_SQL
    return JSON_ENVELOPE_SCAN_SQL


_SCAN = f"WITH s AS ({_scan_sql()})"

RESPONSE_STATUS_SUMMARY_SQL = """
SELECT endpoint, status_code, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE status_code = 200 AND body IS NOT NULL AND {usable}) AS BIGINT) AS usable,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM api_responses GROUP BY endpoint, status_code
""".replace("{usable}", _usable_sql())

REPEATED_LANDING_REPORT_SQL = """
SELECT request_url, any_value(endpoint) AS endpoint, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE status_code = 200) AS BIGINT) AS ok_responses,
       CAST(count(DISTINCT body) FILTER (WHERE status_code = 200) AS BIGINT) AS distinct_bodies,
       count(DISTINCT body) FILTER (WHERE status_code = 200) > 1 AS changed
FROM api_responses GROUP BY request_url HAVING count(*) >= 2
"""

FLATTEN_CHARACTER_SQL = _SCAN + """
SELECT response_id, position, json_extract_string(record, '$.id') AS id,
       json_extract_string(record, '$.name') AS name, json_extract_string(record, '$.status') AS status,
       json_extract_string(record, '$.type') AS type, json_extract_string(record, '$.gender') AS gender,
       json_extract_string(record, '$.image') AS image
FROM s WHERE endpoint = 'character'
"""

FLATTEN_EPISODE_SQL = _SCAN + """
SELECT response_id, position, TRY_CAST(json_extract_string(record, '$.id') AS BIGINT) AS id,
       json_extract_string(record, '$.name') AS name, json_extract_string(record, '$.air_date') AS air_date,
       json_extract_string(record, '$.episode') AS episode,
       CASE WHEN json_type(record, '$.characters') = 'ARRAY' THEN
         list_transform(CAST(json_extract(record, '$.characters') AS VARCHAR[]),
                        lambda u: string_split(u, '/')[6]) END AS char_ids
FROM s WHERE endpoint = 'episode'
"""

FLATTEN_LOCATION_SQL = _SCAN + """
SELECT response_id, position, TRY_CAST(json_extract_string(record, '$.id') AS BIGINT) AS id,
       json_extract_string(record, '$.name') AS name, json_extract_string(record, '$.type') AS type,
       json_extract_string(record, '$.dimension') AS dimension,
       CASE WHEN json_type(record, '$.residents') = 'ARRAY' THEN
         list_transform(CAST(json_extract(record, '$.residents') AS VARCHAR[]),
                        lambda u: string_split(u, '/')[6]) END AS char_ids
FROM s WHERE endpoint = 'location'
"""

_GRID = """g(endpoint, field) AS (VALUES
  ('character', 'id'), ('character', 'name'), ('character', 'status'), ('character', 'type'),
  ('character', 'gender'), ('character', 'image'),
  ('episode', 'id'), ('episode', 'name'), ('episode', 'air_date'), ('episode', 'episode'),
  ('episode', 'characters'),
  ('location', 'id'), ('location', 'name'), ('location', 'type'), ('location', 'dimension'),
  ('location', 'residents'))"""

_MISSES = """m AS (SELECT s.endpoint, s.response_id, s.position, g.field,
              NOT coalesce(list_contains(json_keys(s.record), g.field), false)
              OR (g.field IN ('characters', 'residents')
                  AND coalesce(json_type(s.record, '$.' || g.field) = 'NULL', false)) AS miss
       FROM s JOIN g ON s.endpoint = g.endpoint)"""

REQUIRED_FIELDS_CHECK_SQL = _SCAN + ", " + _GRID + ", " + _MISSES + """
SELECT g.endpoint, g.field, CAST(coalesce(c.missing, 0) AS BIGINT) AS missing,
       CAST(coalesce(c.records, 0) AS BIGINT) AS records
FROM g LEFT JOIN (SELECT endpoint, field, count(*) FILTER (WHERE miss) AS missing, count(*) AS records
                  FROM m GROUP BY endpoint, field) c ON g.endpoint = c.endpoint AND g.field = c.field
"""

_UNFIT_LIST = """json_type(record, '$.{name}') IS DISTINCT FROM 'ARRAY'
              OR len(list_filter(CAST(json_extract(record, '$.{name}') AS JSON[]), lambda u:
                     coalesce(json_type(u), 'NULL') <> 'VARCHAR' OR len(string_split(json_extract_string(u, '$'), '/')) < 6)) > 0
              OR (coalesce(json_type(record, '$.id'), 'NULL') <> 'NULL'
                  AND NOT coalesce(json_type(record, '$.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                                   AND regexp_full_match(json_extract_string(record, '$.id'), '-?[0-9]+')
                                   AND TRY_CAST(json_extract_string(record, '$.id') AS INTEGER) IS NOT NULL, false))"""


def _too_long(field: str, limit: int) -> str:
    return f"coalesce(length(rtrim(json_extract_string(record, '$.{field}'), ' ')) > {limit}, false)"


#: The records of ``s`` with ``failing``: true if the bronze table must refuse them.
FAILING_SQL = ", " + _GRID + ", " + _MISSES + f"""
, k AS (SELECT endpoint, response_id, position, bool_or(miss) AS miss FROM m GROUP BY endpoint, response_id, position),
r AS (SELECT s.*, k.miss OR CASE s.endpoint
             WHEN 'character' THEN {_too_long("name", 40)} OR {_too_long("gender", 10)} OR {_too_long("image", 100)}
             WHEN 'episode' THEN {_too_long("name", 50)} OR {_too_long("air_date", 20)} OR {_too_long("episode", 20)}
              OR {_UNFIT_LIST.format(name="characters")}
             ELSE {_UNFIT_LIST.format(name="residents")} END AS failing
      FROM s JOIN k USING (endpoint, response_id, position))"""

LANDING_TO_BRONZE_SQL = _SCAN + FAILING_SQL + """,
e(endpoint) AS (VALUES ('character'), ('episode'), ('location')),
c AS (SELECT e.endpoint, CAST(count(r.endpoint) AS BIGINT) AS records,
             CAST(count(*) FILTER (WHERE r.failing) AS BIGINT) AS failing_records
      FROM e LEFT JOIN r ON e.endpoint = r.endpoint GROUP BY e.endpoint)
SELECT endpoint, records, failing_records,
       CASE WHEN records = 0 THEN 'no rows' WHEN failing_records = 0 THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN records > 0 AND failing_records = 0 THEN records END AS bronze_rows
FROM c
"""

LANDING_SCHEMA_DRIFT_SQL = _SCAN + """
SELECT endpoint, field, CAST(count(*) AS BIGINT) AS records,
       CASE endpoint
         WHEN 'character' THEN field IN ('id', 'name', 'status', 'type', 'gender', 'image')
         WHEN 'episode' THEN field IN ('id', 'name', 'air_date', 'episode', 'characters')
         WHEN 'location' THEN field IN ('id', 'name', 'type', 'dimension', 'residents') ELSE false END AS kept
FROM (SELECT endpoint, unnest(list_distinct(json_keys(record))) AS field FROM s
      WHERE json_type(record) = 'OBJECT')
GROUP BY endpoint, field
"""

BRIDGE_KEY_CHECK_SQL = "WITH f AS (" + FLATTEN_EPISODE_SQL + """)
SELECT episode_id, character_id, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT id AS episode_id,
             CASE WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS character_id
      FROM (SELECT id, unnest(char_ids) AS c FROM f))
GROUP BY episode_id, character_id
HAVING count(*) > 1 OR episode_id IS NULL OR character_id IS NULL
"""

LANDING_FRESHNESS_SQL = """
WITH s AS (SELECT endpoint, request_url, max(fetched_at) AS last_fetch,
                  max(fetched_at) FILTER (WHERE status_code = 200 AND body IS NOT NULL AND {usable}) AS usable_at
           FROM api_responses GROUP BY endpoint, request_url),
e AS (SELECT endpoint, count(*) AS slots, count(usable_at) AS usable_slots, max(last_fetch) AS last_fetched_at,
             max(usable_at) AS newest_usable_at FROM s GROUP BY endpoint)
SELECT e.endpoint, CAST(e.slots AS BIGINT) AS slots, CAST(e.usable_slots AS BIGINT) AS usable_slots,
       e.last_fetched_at, e.newest_usable_at,
       CAST(count(*) FILTER (WHERE s.usable_at < e.last_fetched_at - INTERVAL 7 DAY) AS BIGINT) AS stale_slots
FROM e JOIN s ON e.endpoint = s.endpoint
GROUP BY e.endpoint, e.slots, e.usable_slots, e.last_fetched_at, e.newest_usable_at
""".replace("{usable}", _usable_sql())
