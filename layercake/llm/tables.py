"""Helpers shared by the corpus operators: reading documents, naming columns, storing steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.sources.records import read_table
from layercake.storage import new_run_root

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


def _write(df: DataFrame, job: str) -> str:
    """Write ``df`` to a new folder in the shared one; the step's shuffle files are freed right after."""
    spark = df.sparkSession
    path = new_run_root(spark, job)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return it as read back.

    Cuts lineage, so that later steps survive lost executors without repeating
    this one, and gives Spark the true size of the table for its next join.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, job))


def sample(docs: DataFrame, rows: int, seed: int) -> DataFrame:
    """At most ``rows`` rows of ``docs`` with ``draw``, the seeded hash of doc_id and text that chose them.

    Only hashes are sorted; the rows themselves stay where they are until they are used.
    """
    drawn = docs.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    last = drawn.select("draw").orderBy("draw").limit(rows).agg(F.max("draw")).first()[0]
    return drawn.filter(F.col("draw") <= F.lit(last)).limit(rows)  # equal rows have equal hashes


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other letters as they are."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column) -> Column:
    """Number of words in the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """``df`` with every column but ``used`` renamed, so that it can't clash with new ones."""
    return df.select(*used, *(F.col(f"`{c}`").alias(f"aside:{c}") for c in df.columns if c not in used))


def put_back(df: DataFrame, like: DataFrame, *added: str) -> DataFrame:
    """The columns of ``like`` under their own names, then ``added``, which replace columns of these names."""
    new = {c.lower() for c in added}
    return df.select(*(F.col(c) if c in df.columns else F.col(f"`aside:{c}`").alias(c)
                       for c in like.columns if c.lower() not in new), *added)
