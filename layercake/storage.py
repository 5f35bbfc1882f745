"""Where jobs write their tables.

Tables are Parquet folders under a root on shared storage. The root of a run
defaults to a fresh folder under the session's ``spark.checkpoint.dir``, the
shared folder the cluster names for lineage cuts; a local session without that
setting gets a temporary folder, which is only acceptable in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set one if unset locally)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to write tables to"
        )
    root = tempfile.mkdtemp(prefix="layercake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_root(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job``, under the shared root."""
    return f"{shared_root(spark)}/layercake/{job}/{uuid.uuid4().hex}"


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables at ``<root>/<layer>/<name>``.

    ``write`` replaces the table and returns a DataFrame that reads it back, so
    downstream steps start from the stored files: lineage is cut and a lost
    executor only recomputes from the last written table.
    """

    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        return self.read(df.sparkSession, layer, name)

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, name))

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> Warehouse:
        return cls(new_run_root(spark, job))
