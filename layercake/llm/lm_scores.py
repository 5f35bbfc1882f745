"""Scoring documents with a word-pair language model of the whole corpus (stupid backoff).

A word scores count(previous, word) / count(previous), as the model has every pair of the
corpus; only the first word of a text has none and scores ``backoff`` times count(word) /
all words. In logarithms, a document's score is the sum over its pairs less the sum over
the words that they start with. The logarithm of a pair that occurs once is zero, so such
pairs count in full without being stored. Words and pairs are joined to their tables one
after the other, each in a single join on a 64-bit hash, and only sums per document are
kept in between.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.tables import BLANKS, documents, let, stored


def _word_hashes(text: Column) -> Column:
    """A hash for each word of the text, in order."""
    for blank in BLANKS[1:]:  # a split at one character needs no regular expression
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), ""), lambda w: F.xxhash64(w))


def _pair_hashes(text: Column) -> Column:
    """A hash for each two neighbouring words of the text."""
    return let(_word_hashes(text), lambda h: F.transform(
        F.slice(h, 2, F.size(h)), lambda second, i: F.xxhash64(F.get(h, i), second)))


def _inner_hashes(text: Column) -> Column:
    """The words whose counts don't cancel out: all but the first and the last, or the only one."""
    return let(_word_hashes(text), lambda h: F.when(F.size(h) == 1, h).otherwise(
        F.slice(h, 2, F.greatest(F.size(h) - 2, F.lit(0)))))


def word_model(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs``: (word, n), words as hashes."""
    return stored(docs.select(F.explode(_word_hashes(F.col("text"))).alias("word"))
                  .groupBy("word").agg(F.count("*").alias("n")), "word_counts")


def pair_model(docs: DataFrame, least: int = 1) -> DataFrame:
    """How often each pair that occurs ``least`` times does so in ``docs``: (pair, n), pairs as hashes."""
    return stored(docs.select(F.explode(_pair_hashes(F.col("text"))).alias("pair"))
                  .groupBy("pair").agg(F.count("*").alias("n")).filter(F.col("n") >= least), "pair_counts")


def score(docs: DataFrame, backoff: float = 0.4) -> DataFrame:
    """Mean log probability per word of every document of ``docs`` (doc_id, text) under their own model.

    Returns doc_id, n_words, n_known_pairs (pairs that the model has) and score, the mean
    natural logarithm; the first word counts as one without a known pair. Rows that share
    a doc_id, null too, are one document whose parts do not touch. A text without words
    has a null score; other columns are ignored; an empty table gives an empty result.
    """
    words, pairs = word_model(docs), pair_model(docs, least=2)  # the logarithm of one is zero
    total = words.agg(F.sum("n")).first()[0] or 0

    # The counts have one row per word or pair, so a task can hold its share of them and need not sort the texts' words.
    # The first word's own count is a factor of its score and a divisor of the next word's.
    trimmed = F.btrim("text", F.lit(BLANKS))
    several = trimmed.rlike(r"[\x20\x09-\x0D]")
    sign = F.when(several, -1).otherwise(1)
    each = docs.withColumn("sign", sign).select("doc_id", "sign", F.explode(_inner_hashes(F.col("text"))).alias("word"))
    by_word = stored(each.join(words.hint("shuffle_hash"), "word").groupBy("doc_id").agg(
        F.sum(F.col("sign") * F.ln("n")).alias("log_words"), F.count("*").alias("n_inner")), "word_scores")
    each = docs.select("doc_id", F.explode(_pair_hashes(F.col("text"))).alias("pair"))
    by_pair = stored(each.join(pairs.hint("shuffle_hash"), "pair").groupBy("doc_id").agg(F.sum(F.ln("n")).alias("log_pairs")), "pair_scores")

    # The first and the last word of a text of several are not among its inner ones.
    ids = docs.groupBy("doc_id").agg(F.count_if(several).alias("n_several"), F.count_if(trimmed != "").alias("n_first"))
    word_id, pair_id = by_word.withColumnRenamed("doc_id", "w"), by_pair.withColumnRenamed("doc_id", "p")
    logs = F.col("n_first") * (math.log(backoff) - math.log(max(total, 1))) \
        + F.coalesce("log_words", F.lit(0.0)) + F.coalesce("log_pairs", F.lit(0.0))
    return ids.join(word_id, F.col("doc_id").eqNullSafe(F.col("w")), "left") \
        .join(pair_id, F.col("doc_id").eqNullSafe(F.col("p")), "left") \
        .withColumn("n_words", F.coalesce("n_inner", F.lit(0)) + 2 * F.col("n_several")).select(
            "doc_id", "n_words", (F.col("n_words") - F.col("n_first")).alias("n_known_pairs"),
            F.when(F.col("n_words") > 0, logs / F.col("n_words")).alias("score"))


def score_with(docs: DataFrame, words: DataFrame, pairs: DataFrame, backoff: float = 0.4) -> DataFrame:
    """Scores as ``score`` gives them, under a model counted on other documents (``word_model`` and ``pair_model``).

    A pair that the model lacks scores ``backoff`` times the share of its second word. A word that it
    lacks counts as one that occurs once.
    """
    total = words.agg(F.sum("n")).first()[0] or 1
    places = docs.select("doc_id", F.posexplode(let(_word_hashes(F.col("text")), lambda h: F.transform(h, lambda w, i: F.struct(
        w.alias("word"), F.when(i > 0, F.get(h, i - 1)).alias("before"))))).alias("i", "w")).select("doc_id", "w.*")
    known = places.withColumn("pair", F.when(F.col("before").isNotNull(), F.xxhash64("before", "word"))) \
        .join(pairs.withColumnRenamed("n", "both"), "pair", "left")
    # A known pair is divided by the count of its first word; otherwise the word's own count is needed.
    looked_up = known.select("doc_id", "both", F.when(F.col("both").isNull(), F.col("word")).otherwise(F.col("before")).alias("word")) \
        .join(words, "word", "left").withColumn("n", F.coalesce("n", F.lit(1)))
    each = F.when(F.col("both").isNull(), F.ln(F.lit(backoff)) + F.ln("n") - math.log(total)).otherwise(F.ln("both") - F.ln("n"))
    scored = looked_up.groupBy("doc_id").agg(F.count("*").alias("n_words"), F.count("both").alias("n_known_pairs"), F.avg(each).alias("score"))
    ids, zero = docs.select(F.col("doc_id").alias("of")).distinct(), F.lit(0)
    return ids.join(scored, F.col("of").eqNullSafe(F.col("doc_id")), "left").select(
        F.col("of").alias("doc_id"), F.coalesce("n_words", zero).alias("n_words"), F.coalesce("n_known_pairs", zero).alias("n_known_pairs"), "score")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model score of every document under a model of all documents."""
    return score(documents(spark, source_dir))
