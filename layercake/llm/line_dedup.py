"""Dropping lines that many documents share: navigation, notices, boilerplate.

Every line is normalised and hashed to 128 bits; hashes found in too many
documents go into a table, and only hashes travel to find them. A document's
dropped positions then meet its text once, and the kept stretches between them
are put together again in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.tables import BLANKS, documents, fresh, let, lower_ascii, stored


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _kept(lines: Column, dropped: Column) -> Column:
    """``lines`` without the ascending 0-based positions ``dropped``, in linear time."""
    ends = F.concat(dropped, F.array(F.size(lines)))
    return let(F.struct(lines.alias("lines"), ends.alias("ends")), lambda x: F.flatten(F.transform(
        x["ends"], lambda end, i: let(
            F.when(i == 0, 0).otherwise(F.get(x["ends"], i - 1) + 1),
            lambda start: F.slice(x["lines"], start + 1, end - start)))))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    Lines are compared without blanks at both ends and with A-Z in lower case;
    those of fewer than ``min_chars`` characters always stay. A shared line stays,
    with all its repeats, in the document with the smallest doc_id that holds it.

    Returns all columns of ``docs``, with ``text`` reduced, and n_lines (before) and
    n_dropped, which replace columns of these names. A null text stays null and
    counts as one empty line. Rows with a null doc_id are returned as they are and
    not counted; rows that share a doc_id are parts of one document. An empty table
    gives an empty table.
    """
    # Rows are told apart by id and text, as positions belong to one text.
    found = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line")
    ).select("doc_id", "text_key", "pos", lower_ascii(F.btrim("line", F.lit(BLANKS))).alias("key")) \
        .filter(F.char_length("key") >= min_chars) \
        .select("doc_id", "text_key", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    shared = stored(
        found.select("h1", "h2", "doc_id").distinct().groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs).select("h1", "h2", "keeper"), "shared_lines")
    dropped = found.join(shared, ["h1", "h2"]).filter(F.col("doc_id") != F.col("keeper")) \
        .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))

    d_id, d_key, d_pos = (fresh(docs, c) for c in ("line_doc_id", "line_text_key", "line_positions"))
    dropped = dropped.toDF(d_id, d_key, d_pos)
    joined = docs.join(
        dropped, (docs["doc_id"] == dropped[d_id]) & (F.xxhash64(docs["text"]) == dropped[d_key]), "left")
    text = F.when(F.col(d_pos).isNull(), F.col("text")).otherwise(
        F.array_join(_kept(lines_of(F.col("text")), F.col(d_pos)), "\n"))
    n_lines = F.coalesce(F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"))), F.lit(0)) + 1
    return joined.withColumns({
        "n_lines": n_lines.cast("long"),
        "n_dropped": F.when(F.col(d_pos).isNull(), 0).otherwise(F.size(d_pos)).cast("long"),
        "text": text,
    }).drop(d_id, d_key, d_pos)


def shared_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines before dropping shared ones, lines dropped, SHA-256 of the text that stays."""
    out = drop_shared_lines(documents(spark, source_dir).select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped",
                      F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


#: The report of ``shared_line_report`` in DuckDB's SQL, over a view ``documents``.
SHARED_LINE_REPORT_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
shared AS (
  SELECT key, min(doc_id) AS keeper FROM keyed WHERE length(key) >= 10
  GROUP BY key HAVING count(DISTINCT doc_id) >= 2),
marked AS (
  SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS dropped
  FROM keyed k LEFT JOIN shared s ON k.key = s.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
