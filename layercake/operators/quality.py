"""Data-quality checks that return report DataFrames; ``enforce`` raises from a report.

Checks are plain aggregations: a per-key count (partially aggregated before
the shuffle, so a hot key costs one row per map task) followed by a global
aggregate. Only the one-row report reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from layercake.functions.text import over_limit

PASSED = "passed"


def gate_report(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Row count, repeated key values, NULL keys and the verdict of the table gate.

    duplicate_keys counts key values seen more than once (NULL is one group), so
    two NULL ids report 'duplicate ids' because that check comes first.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    report = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    )
    verdict = (
        F.when(F.col("row_count") == 0, F.lit("no rows"))
        .when(F.col("duplicate_keys") > 0, F.lit("duplicate ids"))
        .when(F.col("null_keys") > 0, F.lit("null values"))
        .otherwise(F.lit(PASSED))
    )
    return report.select(F.lit(table_name).alias("table_name"), "row_count", "duplicate_keys", "null_keys",
                         verdict.alias("verdict"))


def observed(df: DataFrame, key: str, limits: Mapping[str, int]) -> tuple[DataFrame, Observation]:
    """``df``, which counts rows, NULL keys and over-long values while it is written, and the counts."""
    counts = Observation()
    over = [F.count_if(over_limit(c, n)).alias(c) for c, n in limits.items()]
    return df.observe(counts, F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(key).isNull()).alias("null_keys"),
                      F.struct(*over).alias("over_limit") if over else F.lit(None).alias("over_limit")), counts


def repeated_keys(df: DataFrame, key: str) -> int:
    """Key values seen more than once; NULL is one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").count()


def first_failure(counts: Mapping, repeated: int) -> str | None:
    """The first check that a table fails: no rows, then repeated keys, NULL keys and over-long values."""
    if not counts["row_count"]:
        return "no rows"
    if repeated:
        return "duplicate ids"
    if counts["null_keys"]:
        return "null values"
    too_long = [c for c, n in (counts["over_limit"].asDict() if counts["over_limit"] else {}).items() if n]
    return f"too long: {', '.join(too_long)}" if too_long else None


def key_report(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """One row: the table, its key, rows, key groups that repeat or hold a NULL, and a verdict."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    agg = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                      F.count_if((F.col("n") > 1) | any_null).cast("bigint").alias("violating_keys"))
    return agg.select(F.lit(table_name).alias("table_name"), F.lit(", ".join(keys)).alias("key"), "row_count",
                      "violating_keys", (F.col("violating_keys") == 0).alias("passed"))


def length_report(df: DataFrame, table_name: str, limits: Mapping[str, int]) -> DataFrame:
    """One row per limited column: limit, values over it (trailing spaces aside), longest seen."""
    aggs = []
    for c, n in limits.items():
        aggs += [F.count_if(over_limit(c, n)).alias(f"{c}__over"), F.max(F.length(c)).alias(f"{c}__longest")]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(n).cast("int").alias("max_length"),
                 F.col(f"{c}__over").cast("bigint").alias("over_limit"),
                 F.col(f"{c}__longest").cast("int").alias("longest"))
        for c, n in limits.items()
    ]
    return wide.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries)))


def enforce(report: DataFrame, ok: str = "verdict", passed: str = PASSED) -> None:
    """Raise ``ValueError`` for the first report row whose ``ok`` column is not ``passed``."""
    bad = report.filter(F.col(ok) != F.lit(passed)).limit(1).collect()
    if bad:
        raise ValueError(f"quality check failed: {bad[0].asDict()}")


QUALITY_GATE_SQL = """
WITH t AS (
  SELECT 'character_records' AS table_name, id FROM character_records
  UNION ALL SELECT 'episode_records', id FROM episode_records
  UNION ALL SELECT 'location_records', id FROM location_records),
k AS (SELECT table_name, id, count(*) AS n FROM t GROUP BY table_name, id),
r AS (SELECT table_name, CAST(sum(n) AS BIGINT) AS row_count,
             CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
             CAST(coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS BIGINT) AS null_keys
      FROM k GROUP BY table_name)
SELECT table_name, row_count, duplicate_keys, null_keys,
       CASE WHEN row_count = 0 THEN 'no rows' WHEN duplicate_keys > 0 THEN 'duplicate ids'
            WHEN null_keys > 0 THEN 'null values' ELSE 'passed' END AS verdict
FROM r
"""

VARCHAR_LENGTH_CHECK_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
                          FROM character_records) WHERE rn = 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
                     FROM episode_records) WHERE rn = 1),
v AS (
  SELECT 'character_records' AS table_name, 'name' AS column_name, 40 AS max_length, name AS val FROM c
  UNION ALL SELECT 'character_records', 'gender', 10, gender FROM c
  UNION ALL SELECT 'character_records', 'image', 100, image FROM c
  UNION ALL SELECT 'episode_records', 'name', 50, name FROM e
  UNION ALL SELECT 'episode_records', 'air_date', 20, air_date FROM e
  UNION ALL SELECT 'episode_records', 'episode', 20, episode FROM e)
SELECT table_name, column_name, CAST(max_length AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(val, ' ')) > max_length) AS BIGINT) AS over_limit,
       CAST(max(length(val)) AS INTEGER) AS longest
FROM v GROUP BY table_name, column_name, max_length
"""


def multiset_difference(left: DataFrame, right: DataFrame, entity: str) -> DataFrame:
    """Row counts of two tables and the rows of either without an equal partner (repeats counted).

    One aggregation over both sides grouped by every column (NULLs group
    together), so no row-by-row join is needed.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r")))
    per_row = tagged.groupBy(*cols).agg(F.sum("_l").alias("l"), F.sum("_r").alias("r"))
    return per_row.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("csv_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("direct_rows"),
        F.coalesce(F.sum(F.abs(F.col("l") - F.col("r"))), F.lit(0)).cast("bigint").alias("mismatched_rows"),
    ).select(F.lit(entity).alias("entity"), "csv_rows", "direct_rows", "mismatched_rows")
