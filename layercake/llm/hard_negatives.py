"""Hard negatives: for an anchor and each of its positives, near rows of another label.

Scores are inner products. Anchors are compared with all rows, one bounded set of anchors
after the other, and every task keeps only what can still be part of the result: first the
best rows of the anchor's own label, then, as the positives are known, the best others in
each positive's range of scores. These pairs are packed into keys of anchor, descending
score and id and sorted in the shuffle. A task then reads an anchor's pairs from the best
score down: a positive opens a range, and the rows that follow are given out to the open
ranges. It never holds more than an anchor's positives.
"""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.tables import stored

# The tasks' functions travel with the job, so that workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_SCHEMA = "anchor_id long, score long, id long"
RESULT_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
SIGN = 1 << 63


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class _Best:
    """The ``n`` best (score, id) of each of some slots, ties by smaller id."""

    def __init__(self, slots: int, n: int):
        self.n, self.score = n, np.full((slots, n), -np.inf)
        self.id = np.zeros((slots, n), dtype=np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        touched = np.unique(slot)
        slot = np.concatenate([slot, np.repeat(touched, self.n)])
        score = np.concatenate([score, self.score[touched].ravel()])
        row_id = np.concatenate([row_id, self.id[touched].ravel()])
        order = np.lexsort((row_id, -score, slot))
        slot, score, row_id = slot[order], score[order], row_id[order]
        nth = np.arange(len(slot)) - np.searchsorted(slot, slot, "left")
        kept = nth < self.n
        self.score[slot[kept], nth[kept]], self.id[slot[kept], nth[kept]] = score[kept], row_id[kept]

    def rows(self, anchor_of_slot: np.ndarray) -> pa.RecordBatch:
        slot, nth = np.nonzero(np.isfinite(self.score))
        return pa.RecordBatch.from_arrays([pa.array(anchor_of_slot[slot]), pa.array(self.score[slot, nth].astype(np.int64)),
                                           pa.array(self.id[slot, nth])], names=["anchor_id", "score", "id"])


def _best_pairs(anchors, width: int, n: int, ranges: tuple[np.ndarray, np.ndarray, np.ndarray] | None, tile: int):
    """The ``n`` best rows of each anchor with its own label, or of each range with another label.

    ``anchors`` is a broadcast (ids, labels, matrix); ``ranges`` has the anchor's position, and the lowest and
    highest score, of each range.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = anchors.value
        of, low, high = ranges or (np.arange(len(ids)), np.full(len(ids), -np.inf), np.full(len(ids), np.inf))
        best = _Best(len(of), n)
        for batch in batches:
            row_ids, row_labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            rows = _matrix(batch.column(2), width).T
            for start in range(0, len(of), tile):
                some = slice(start, start + tile)
                at = of[some]
                scores = vectors[at] @ rows
                fit = (scores >= np.maximum(low[some], best.score[some, -1])[:, None]) & (scores <= high[some][:, None])
                slot, row = np.nonzero(fit)
                same = labels[at][slot] == row_labels[row]
                kept = ~same if ranges else same & (ids[at][slot] != row_ids[row])
                if kept.any():
                    slot, row = slot[kept], row[kept]
                    best.add(slot + start, scores[slot, row], row_ids[row])
        yield best.rows(ids[of])
    return run


def _key(anchor: int, score: int, positive: bool, row_id: int) -> bytes:
    """Sorts by anchor, then from the best score down, positives first, then by id."""
    return struct.pack(">QQ?Q", anchor + SIGN, SIGN - 1 - score, not positive, row_id + SIGN)


def _negatives(n: int, low: int, high: int) -> Callable:
    def run(pairs: Iterator[tuple[bytes, None]]) -> Iterator[tuple]:
        anchor, opened = None, []
        for key, _ in pairs:
            own, score, negative, row_id = struct.unpack(">QQ?Q", key)
            score, row_id = SIGN - 1 - score, row_id - SIGN
            if own != anchor:
                anchor, opened, last = own, [], None
            if not negative:
                opened.append([row_id, score, 0])
            elif (score, row_id) != last:  # a row may be near several positives
                last = score, row_id
                opened = [p for p in opened if p[2] < n and 100 * score >= low * p[1]]
                for p in opened:
                    if 100 * score <= high * p[1]:
                        p[2] += 1
                        yield own - SIGN, p[0], p[2], row_id, p[1], score
    return run


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         anchors_at_once: int = 16_384, tile: int = 256) -> DataFrame:
    """Hard negatives from ``rows`` (id long, label, vector array<long>) for those where ``is_anchor`` holds.

    An anchor's positives are its ``positives`` best other rows of the same label. For each of
    them, its negatives are the ``negatives`` best rows of another label that score between
    ``low`` and ``high`` percent of the positive; ties go to the smaller id. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a null in any column, or within the vector, take no part. Rows that share an id
    count once (the smallest label, then vector). A shorter vector ends in zeros. Scores are
    exact up to 2^53. Other columns are ignored; an empty table gives an empty result.
    """
    spark = rows.sparkSession
    whole = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                        & ~F.exists("vector", lambda x: x.isNull())).withColumn("is_anchor", is_anchor)
    table = stored(whole.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r")).select(
        "id", F.col("r.label").cast("long").alias("label"), "r.vector", "r.is_anchor"), "vectors")
    about = table.agg(F.max(F.size("vector")).alias("width"), F.count_if("is_anchor").alias("anchors")).first()
    parts = -(-about["anchors"] // (anchors_at_once // 2)) or 1  # by hash, so a part stays well below its bound
    compared = table.select("id", "label", "vector")
    pairs = []
    for part in range(parts):
        own = table.filter(F.col("is_anchor") & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part)).orderBy("id").toArrow()
        ids, labels = (own.column(c).to_numpy() for c in ("id", "label"))
        if not len(ids):
            continue
        anchors = spark.sparkContext.broadcast((ids, labels, _matrix(own.column("vector").combine_chunks(), about["width"])))
        near = compared.mapInArrow(_best_pairs(anchors, about["width"], positives, None, tile), PAIRS_SCHEMA)
        nth = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
        near = stored(near.withColumn("nth", nth).filter(F.col("nth") <= positives).drop("nth"), "positive_pairs")
        found = near.select("anchor_id", "score").distinct().toArrow()  # ``positives`` for each of these anchors at most
        score = found.column("score").to_numpy()
        ranges = np.searchsorted(ids, found.column("anchor_id").to_numpy()), np.ceil(low * score / 100), np.floor(high * score / 100)
        others = compared.mapInArrow(_best_pairs(anchors, about["width"], negatives, ranges, tile), PAIRS_SCHEMA)
        pairs += [near.withColumn("positive", F.lit(True)), stored(others, "negative_pairs").withColumn("positive", F.lit(False))]
    if not pairs:
        return spark.createDataFrame([], RESULT_SCHEMA)
    every = pairs[0]
    for more in pairs[1:]:
        every = every.unionByName(more)
    keyed = every.rdd.map(lambda r: (_key(r["anchor_id"], r["score"], r["positive"], r["id"]), None))
    in_order = keyed.repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: zlib.crc32(key[:8]))
    return spark.createDataFrame(in_order.mapPartitions(_negatives(negatives, low, high)), RESULT_SCHEMA, verifySchema=False)


def in_steps(embedding: Column, steps: int = 256) -> Column:
    """Components as whole numbers of ``steps`` to the unit; null for an embedding with one that is not finite."""
    wide = F.transform(embedding, lambda x: x.cast("double"))
    odd = F.exists(wide, lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(F.coalesce(odd, F.lit(False)), None).otherwise(F.transform(wide, lambda x: F.floor(x * steps)))
