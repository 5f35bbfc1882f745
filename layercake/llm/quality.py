"""Judging documents by rules that vote, weighed by how reliable each proves to be.

Every rule looks at one measure of a text and votes good, bad or not at all. No rule
has the last word: expectation-maximisation over all documents' votes estimates how
often each rule errs for good and for bad documents, without any labels, and Bayes'
rule turns a document's votes into a probability of being good. There are only so many
patterns of votes, so the estimation works on their counts.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.tables import BLANKS, documents, stored

# The tasks' functions travel with the job, so that workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?\"'()"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_distinct_words", "n_symbol_words", "n_plain_words")


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; all 0 for null, except for its one empty line."""
    text = text or ""
    words = text.encode().split()
    counts = Counter(words)
    marked = sum(n for w, n in counts.items() if len(w.translate(None, SYMBOLS.encode())) < len(w))
    plain = sum(n for w, n in counts.items() if w.decode().strip(PUNCTUATION).isalpha())
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    repeated = 0
    if len(found) < len(windows):
        again = np.zeros(len(words), dtype=bool)
        starts = np.fromiter((found[w] > 1 for w in windows), dtype=bool, count=len(windows))
        for i in range(3):
            again[i:i + len(windows)] |= starts
        repeated = int(again.sum())
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, text.count("\n") + 1,
            sum(map(str.isupper, text)) if text.upper() != text else sum(map(str.isalpha, text)), len(counts), marked, plain)


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([measure(t.as_py()) for t in batch.column(1)], dtype=np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T)], names=["doc_id", *MEASURES])


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else not at all."""

    name: str
    bad: Column
    good: Column


def standard_rules() -> list[Rule]:
    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    symbols, length = share("n_symbols", "word_chars"), share("word_chars", "n_words")
    repeats, lines = share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines")
    capitals, variety = share("n_capitals", "word_chars"), share("n_distinct_words", "n_words")
    marked, plain = share("n_symbol_words", "n_words"), share("n_plain_words", "n_words")
    return [
        Rule("symbols", symbols > 0.1, symbols < 0.02),
        Rule("symbol_words", marked > 0.2, marked < 0.05),
        Rule("plain_words", plain < 0.7, plain > 0.85),
        Rule("word_length", ~length.between(3, 12), length.between(3.5, 9)),
        Rule("repeats", repeats > 0.3, repeats < 0.1),
        Rule("lines", lines > 0.5, lines < 0.15),
        Rule("capitals", capitals > 0.4, capitals < 0.15),
        Rule("variety", variety < 0.2, variety > 0.35),
    ]


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100, prior: float = 20.0,
             most_false: float = 0.03, least_found: float = 0.3) -> np.ndarray:
    """Probability of being good for each pattern of ``votes`` (1 good, 0 bad, -1 none), found ``counts`` times.

    ``prior`` is the weight, in documents, of the starting belief that nine in ten documents
    are good and that a rule calls nine in ten bad documents bad, and one in fifty good ones.
    Documents are bad in different ways. So that one way doesn't take the others for good, a
    rule never counts as wrong about more than ``most_false`` of the good documents, nor as
    finding less than ``least_found`` of the bad ones.
    """
    said_bad, spoke = votes == 0, votes >= 0
    good, bad_if_bad, bad_if_good = 0.9, np.full(votes.shape[1], 0.9), np.full(votes.shape[1], 0.02)
    for _ in range(rounds):
        def likelihood(p: np.ndarray) -> np.ndarray:
            return np.where(spoke, np.where(said_bad, np.log(p), np.log1p(-p)), 0.0).sum(axis=1)

        odds = np.log(good / (1 - good)) + likelihood(bad_if_good) - likelihood(bad_if_bad)
        is_good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        g, b = counts * is_good, counts * (1 - is_good)
        good = (g.sum() + 0.9 * prior) / (counts.sum() + prior)
        bad_if_good = np.minimum((g @ said_bad + 0.02 * prior) / (g @ spoke + prior), most_false)
        bad_if_bad = np.maximum((b @ said_bad + 0.9 * prior) / (b @ spoke + prior), least_found)
    return is_good


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Measures, votes and ``quality`` (the probability of being good) of every document (doc_id, text).

    Returns doc_id, the ``MEASURES``, ``votes`` (in the order of the rules: 1 good, 0 bad,
    -1 none) and quality. A null text counts as empty; there no standard rule votes, which
    leaves the share of good documents. Repeated rows and null ids are judged like others;
    other columns are ignored; an empty table gives an empty result.
    """
    rules = rules or standard_rules()
    schema = ", ".join(["doc_id long", *(f"{m} long" for m in MEASURES)])
    measured = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_measures, schema)
    votes = F.array(*(F.when(r.bad, 0).when(r.good, 1).otherwise(-1) for r in rules))
    measured = stored(measured.withColumn("votes", votes), "text_measures")
    patterns = measured.groupBy("votes").agg(F.count("*").alias("n")).collect()  # 3 ** len(rules) at most
    if not patterns:
        return measured.withColumn("quality", F.lit(None).cast("double"))
    good = estimate(np.array([p["votes"] for p in patterns]), np.array([p["n"] for p in patterns], dtype=float))
    table = measured.sparkSession.createDataFrame(
        [(p["votes"], float(q)) for p, q in zip(patterns, good)], "votes array<int>, quality double")
    return measured.join(F.broadcast(table), "votes").select("doc_id", *MEASURES, "votes", "quality")


def quality_verdicts(spark: SparkSession, source_dir: str, least: float = 0.5) -> DataFrame:
    """Which documents to keep: long and varied enough, and more likely good than bad by the rules' votes."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(documents(spark, source_dir)).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= least)).alias("kept"), "quality", "votes")
