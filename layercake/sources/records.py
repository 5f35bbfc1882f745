"""Reading the raw tables: one Parquet file (or folder) per table under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layercake.model import RECORD_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; columns are pruned and filters pushed by the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def read_records(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Raw fetched records of ``entity`` ('character', 'episode' or 'location')."""
    return read_table(spark, source_dir, RECORD_TABLES[entity])


def read_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw API responses: one row per HTTP GET of a list page."""
    return read_table(spark, source_dir, "api_responses")
