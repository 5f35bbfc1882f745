"""Run skew-sensitive operators on made-up records where one id holds a third of all
rows, with Spark's event log on; print the largest per-task shuffle read of each job.

Usage: python tests/skew_probe.py SCRATCH_DIR OPERATOR
"""

from __future__ import annotations

import glob
import json
import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def made_up_records(spark, rows: int):
    # Made-up fetch history: id 1 takes every third row, spread over six months.
    idx = spark.range(rows)
    return idx.select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000 + 2).alias("id"),
        F.element_at(F.array(F.lit("Alive"), F.lit("Dead"), F.lit("unknown")),
                     (F.col("id") % 7 % 3 + 1).cast("int")).alias("status"),
        F.lit("x").alias("name"), F.lit("").alias("type"), F.lit("Male").alias("gender"),
        F.lit("img").alias("image"),
        F.timestamp_micros(F.lit(1767225600000000) + F.col("id") * F.lit(15_552_000_000_000 // rows))
        .alias("fetched_at"),
    )


def main() -> None:
    scratch, operator = sys.argv[1], sys.argv[2]
    os.makedirs(f"{scratch}/events", exist_ok=True)
    spark = (SparkSession.builder.master("local[4]")
             .config("spark.sql.shuffle.partitions", "16")
             .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
             .config("spark.sql.adaptive.skewJoin.enabled", "false")
             .config("spark.ui.enabled", "false")
             .config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.dir", f"file://{scratch}/events")
             .config("spark.eventLog.compress", "false")
             .config("spark.eventLog.rolling.enabled", "false")
             .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
             .getOrCreate())
    from layercake.operators import current, history

    rows = 300_000
    records = made_up_records(spark, rows)
    if operator == "status_history":
        out = history.status_history(records)
    else:
        out = current.current_rows(records)
    out.write.format("noop").mode("overwrite").save()
    spark.stop()

    worst = 0
    for path in glob.glob(f"{scratch}/events/**/*", recursive=True):
        if not os.path.isfile(path):
            continue
        for line in open(path):
            event = json.loads(line)
            if event.get("Event") == "SparkListenerTaskEnd":
                metrics = event.get("Task Metrics") or {}
                read = (metrics.get("Shuffle Read Metrics") or {}).get("Total Records Read", 0)
                worst = max(worst, read)
    print(json.dumps({"rows": rows, "max_task_shuffle_records": worst}))


if __name__ == "__main__":
    main()
