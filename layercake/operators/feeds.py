"""Merging the two feeds of an entity: its record table and the records in API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.model import KEPT_FIELDS, LIST_FIELD
from layercake.operators.pages import FAILING_SQL, integer_id, json_envelope_scan_rows, unfit


def page_records(responses: DataFrame, entity: str) -> DataFrame:
    """Records in all pages of status 200 that bronze can hold, in the columns of the entity's record table.

    ``response_id`` and ``position`` tell where each stood. Records without a 32-bit integer id are left out.
    """
    pages = responses.filter((F.col("status_code") == 200) & (F.col("endpoint") == entity))
    kinds = {**dict.fromkeys(KEPT_FIELDS[entity], "string"), "id": "variant"}
    if entity in LIST_FIELD:
        kinds[LIST_FIELD[entity]] = "array<string>"
    fields = F.from_json("record", ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))
    return json_envelope_scan_rows(pages).filter(~unfit(F.col("record"), entity)) \
        .select("response_id", "position", "fetched_at", fields.alias("r")).select("response_id", "position", "fetched_at", "r.*") \
        .withColumn("id", integer_id(F.col("id")).cast("bigint")).filter(F.col("id").isNotNull())


def merge_feeds(records: DataFrame, paged: DataFrame, entity: str) -> DataFrame:
    """Per id the latest record of either feed: the kept columns, fetched_at, source and in_both.

    Of records fetched at the same time, that of the record table wins, then the one of the
    larger response_id, then the later one of its page. Both feeds meet in one aggregation,
    which keeps a row per id and task before anything is shuffled.
    """
    kept = [c for c in KEPT_FIELDS[entity] if c != "id"]
    none = F.lit(None)
    both = records.select("id", "fetched_at", F.lit(True).alias("recorded"), none.cast("bigint").alias("response_id"),
                          none.cast("int").alias("position"), *kept) \
        .unionByName(paged.select("id", "fetched_at", F.lit(False).alias("recorded"), "response_id", "position", *kept))
    latest = F.max(F.struct("fetched_at", "recorded", "response_id", "position", *kept)).alias("r")
    return both.groupBy("id").agg(latest, (F.bool_or("recorded") & F.bool_or(~F.col("recorded"))).alias("in_both")).select(
        "id", *(f"r.{c}" for c in kept), "r.fetched_at",
        F.when(F.col("r.recorded"), "records").otherwise("pages").alias("source"), "in_both")


MERGED_FEEDS_SQL = """
WITH b AS (SELECT response_id, endpoint, fetched_at, json_extract(doc, '$.results') AS res
           FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM api_responses WHERE status_code = 200)
           WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY'),
s AS (SELECT response_id, endpoint, fetched_at, CAST(i - 1 AS INTEGER) AS position, json(res -> ('$[' || (i - 1) || ']')) AS record
      FROM b, range(1, CAST(json_array_length(res) AS BIGINT) + 1) t(i))""" + FAILING_SQL + """,
a AS (SELECT endpoint AS entity, TRY_CAST(json_extract_string(record, '$.id') AS INTEGER) AS id, 'pages' AS source, fetched_at,
             response_id, position, json_extract_string(record, '$.name') AS name
      FROM r WHERE NOT failing AND json_type(record, '$.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                   AND regexp_full_match(json_extract_string(record, '$.id'), '-?[0-9]+')
      UNION ALL SELECT 'character', id, 'records', fetched_at, NULL, NULL, name FROM character_records
      UNION ALL SELECT 'episode', id, 'records', fetched_at, NULL, NULL, name FROM episode_records
      UNION ALL SELECT 'location', id, 'records', fetched_at, NULL, NULL, name FROM location_records)
SELECT entity, id, source, fetched_at, name, in_both
FROM (SELECT *, min(source) OVER (PARTITION BY entity, id) <> max(source) OVER (PARTITION BY entity, id) AS in_both,
             row_number() OVER (PARTITION BY entity, id ORDER BY fetched_at DESC, source DESC, response_id DESC, position DESC) AS rn
      FROM a WHERE id IS NOT NULL)
WHERE rn = 1
"""
