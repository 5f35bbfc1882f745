"""Silver tables laid out by character id, so that joins on it need no shuffle.

All tables have the same number of buckets, each sorted by character. A join on the
character id then reads the matching buckets of both sides in one task and merges them.
The layout is worth its one shuffle when the tables are joined more often than written.
A character listed almost everywhere fills its bucket; for such joins, set
``spark.sql.sources.bucketing.enabled`` to false and adaptive execution splits it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.parallel import run_concurrently
from layercake.storage import read_log

#: The column that holds the character id, per table.
CHARACTER_KEY = {"dim_character": "id", "bridge_episode_character": "character_id",
                 "bridge_location_character": "character_id"}
LOG_SCHEMA = "nth int, table_name string, columns string, buckets int, path string"


class CharacterBuckets:
    """Bucketed tables under ``root``, in the session's catalog as ``<name>_by_character``.

    Each save writes new folders and then replaces the tables, so a failed one leaves the
    old content. ``open`` puts them into the catalog of a session that doesn't have them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _log(self) -> DataFrame:
        return read_log(self.spark, f"{self.root}/_tables", LOG_SCHEMA)

    def save(self, tables: dict[str, DataFrame], buckets: int = 32) -> None:
        """Replace ``tables``, which all get the same number of ``buckets``."""
        folder = f"{self.root}/{uuid.uuid4().hex}"

        def write(name: str) -> tuple[str, str, str]:
            key, df = CHARACTER_KEY[name], tables[name]
            staged = f"staged_{uuid.uuid4().hex}"
            df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key) \
                .option("path", f"{folder}/{name}").saveAsTable(staged)
            self.spark.sql(f"DROP TABLE {staged}")  # its files stay, as they are not the catalog's own
            return name, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), f"{folder}/{name}"

        written = run_concurrently(write, list(tables))
        nth = (self._log().agg(F.max("nth")).first()[0] or 0) + 1
        self.spark.createDataFrame([(nth, name, columns, buckets, path) for name, columns, path in written], LOG_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/_tables")

    def open(self) -> dict[str, DataFrame]:
        """The tables as last saved, read through the catalog, which knows their buckets."""
        newest = self._log().groupBy("table_name").agg(F.max_by(F.struct("columns", "buckets", "path"), "nth").alias("t")) \
            .select("table_name", "t.*").collect()  # one row per table
        out = {}
        for r in newest:
            name, key = f"{r.table_name}_by_character", CHARACTER_KEY[r.table_name]
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"CREATE TABLE {name} ({r['columns']}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                           f"INTO {r.buckets} BUCKETS LOCATION '{r.path}'")
            out[r.table_name] = self.spark.table(name)
        return out
