"""Reducing a fetch history to the current row of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str] = "id",
    order_by: str = "fetched_at",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Per key, the row with the largest ``order_by``; ties keep the largest whole row.

    One hash-partitioned aggregation of ``max(struct(order_by, ...))``: each map
    task collapses its own rows of a key before the shuffle, so a key holding a
    large share of the rows (a hot id polled on its own) costs one row per map
    task, not one task holding all of them. ``columns`` picks the output columns
    (default: all), which the scan then prunes to.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else [c for c in df.columns]
    payload = [c for c in cols if c not in keys and c != order_by]
    packed = F.max(F.struct(F.col(order_by).alias(order_by), *[F.col(c) for c in payload])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in cols])


def current_rows(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current row of each id of a record table (rows tied on id and fetched_at are copies)."""
    return latest_per_key(records, "id", "fetched_at", columns)


def current_characters(character_records: DataFrame) -> DataFrame:
    """Current record of each character, all columns kept as fetched."""
    return current_rows(character_records, ["id", "name", "status", "type", "gender", "image", "fetched_at"])


CURRENT_CHARACTERS_SQL = """
SELECT id, name, status, type, gender, image, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
      FROM character_records)
WHERE rn = 1
"""
