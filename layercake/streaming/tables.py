"""Merge-on-read tables maintained by streaming queries.

Each micro-batch reduces its own rows by key and ``foreachBatch`` writes the
result to ``<path>/epoch=<batch id>``. Re-running a batch after a failure
overwrites the same folder, so the sink is exactly-once together with the
query's checkpoint (source offsets). Reading the table merges all epochs by
key with the table's rule (newest or oldest wins), which is associative and
commutative, so batching and arrival order do not change the result, and a
late row older than the stored one changes nothing.

Writing only the batch's own rows keeps every micro-batch proportional to
its input, not to the table; ``compact`` folds the epochs into one snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class MergeOnReadTable:
    """A keyed table whose rows are merged at read time by ``order`` (``max`` or ``min`` wins)."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str],
                 columns: Sequence[str], newest_wins: bool = True):
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.order, self.columns = list(keys), list(order), list(columns)
        self.newest_wins = newest_wins

    def reduce(self, df: DataFrame) -> DataFrame:
        """Per key, the winning row of ``df`` (one hash aggregation, partial per task)."""
        payload = [c for c in self.columns if c not in self.keys]
        packed = F.struct(*[F.col(c) for c in self.order], *[F.col(c) for c in payload if c not in self.order])
        pick = F.max(packed) if self.newest_wins else F.min(packed)
        out = df.groupBy(*self.keys).agg(pick.alias("_w"))
        return out.select(*[F.col(c) if c in self.keys else F.col(f"_w.{c}").alias(c) for c in self.columns])

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` sink: store the batch's winners under its epoch (idempotent)."""
        self.reduce(batch).write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")

    def read(self) -> DataFrame:
        """The merged table: one row per key."""
        return self.reduce(self.spark.read.parquet(self.path).drop("epoch"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Asked of the file system that Spark reads ``path`` from, which need not be a local one."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def table_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` from ``source_dir``: a single ``<name>.parquet`` file next to other
    tables, or a ``<name>.parquet/`` folder that new part files keep arriving in."""
    base = source_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
