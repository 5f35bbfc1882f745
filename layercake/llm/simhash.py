"""Near-duplicates by SimHash: every pair of fingerprints within a few bits, compared exactly.

Two fingerprints that differ in at most r bits agree in at least one of r + 1 blocks
of bits, so fingerprints meet once for each block. Those that meet are sorted by
population count and compared in tiles with exclusive-or and bit counts; tiles whose
population counts differ by more than r are skipped, as no pair in them can be close.
Blocks that very many fingerprints share are spread over several tasks, one for each
pair of tiles. A task returns a star for each group that it finds, never all pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.components import components
from layercake.llm.tables import documents, stored

# The tasks' functions travel with the job, so that workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42


def simhash(text: str | None, shingle: int, chunk: int = 1 << 16) -> int:
    """64 bits, each set if it is set in over half the XXH64 values of the text's word shingles."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle + 1, 1)
    spans = list(zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist()))
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, n, chunk):
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans[i:i + chunk]], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def _simhashes(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints, batch.column(2)], names=["doc_id", "print", "text_hash"])
    return run


def stars(prints: np.ndarray, radius: int, tile: int = 256) -> np.ndarray:
    """For each fingerprint the position of one that it is linked to, directly or over others.

    All members of a group get the same position; one without links gets its own.
    """
    counts = np.bitwise_count(prints)
    order = np.argsort(counts, kind="stable")
    prints, counts = prints[order], counts[order].astype(np.int64)
    root, free = np.arange(len(prints)), np.ones(len(prints), dtype=bool)
    for seed in range(len(prints)):
        if not free[seed]:
            continue
        free[seed] = False
        reached = np.array([seed])
        while reached.size:
            some, reached = reached[:tile], reached[tile:]
            low = np.searchsorted(counts, counts[some].min() - radius, "left")
            high = np.searchsorted(counts, counts[some].max() + radius, "right")
            rest = low + np.flatnonzero(free[low:high])
            if rest.size:
                near = np.bitwise_count(prints[some][:, None] ^ prints[rest]) <= radius
                found = rest[near.any(axis=0)]
                root[found], free[found] = seed, False
                reached = np.concatenate([reached, found])
    out = np.empty(len(prints), dtype=np.int64)
    out[order] = order[root]
    return out


def _stars_of_tasks(radius: int):
    """Rows (task, print), sorted by task, to links (a, b) between fingerprints."""
    def links(task: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(task)) + 1
        bounds = np.concatenate([[0], cuts, [len(task)]])
        a, b = [], []
        for i in np.flatnonzero(np.diff(bounds) > 1):
            own = slice(bounds[i], bounds[i + 1])
            root = stars(prints[own].view(np.uint64), radius)
            tied = root != np.arange(len(root))
            a.append(prints[own][tied])
            b.append(prints[own][root[tied]])
        none = np.empty(0, dtype=np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *x])) for x in (a, b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            last = np.searchsorted(rows[0], rows[0][-1:], "left")[0] if len(rows[0]) else 0
            if last:  # the last task may go on in the next batch
                yield links(*(x[:last] for x in rows))
            held = [x[last:] for x in rows]
        if held is not None and len(held[0]):
            yield links(*held)
    return run


def _meetings(prints: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Which of the distinct fingerprints are compared in which task, as (task, print)."""
    bounds = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = F.array(*(F.xxhash64(F.lit(i), F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)))
                       for i, (lo, hi) in enumerate(zip(bounds, bounds[1:]))))
    met = prints.select("print", F.explode(blocks).alias("block"), F.bit_count("print").alias("ones"))
    # Tiles of a block hold fingerprints with the same population count, about tile_rows at most.
    tiles = F.ceil(F.col("n") / tile_rows).cast("int").alias("tiles")
    shared = stored(met.groupBy("block", "ones").agg(F.count("*").alias("n")).groupBy("block").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("ones", tiles)).alias("sizes")).filter("n > 1"), "shared_blocks")
    whole = met.join(shared.filter(F.col("n") <= tile_rows).select("block"), "block").select(
        F.col("block").alias("task"), "print")

    sizes = shared.filter(F.col("n") > tile_rows).select("block", F.inline("sizes"))
    one = sizes.select("block", "ones", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("nth"))
    other = one.toDF("of", "other_ones", "other_nth")
    close = (F.col("other_ones") - F.col("ones")).between(0, radius) \
        & ((F.col("other_ones") > F.col("ones")) | (F.col("other_nth") >= F.col("nth")))
    pairs = one.join(other, (F.col("block") == F.col("of")) & close) \
        .withColumn("task", F.xxhash64("block", "ones", "nth", "other_ones", "other_nth"))
    sides = F.array_distinct(F.array(F.struct("ones", "nth"), F.struct(
        F.col("other_ones").alias("ones"), F.col("other_nth").alias("nth"))))
    pairs = stored(pairs.select("block", "task", F.inline(sides)), "tile_pairs")
    split = met.join(stored(sizes, "tile_counts"), ["block", "ones"]) \
        .withColumn("nth", F.pmod(F.xxhash64("print"), "tiles").cast("int")) \
        .join(pairs, ["block", "ones", "nth"]).select("task", "print")
    return whole.unionByName(split)


def text_hash(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, tile_rows: int = 1024) -> DataFrame:
    """SimHash and group of every document of ``docs`` (doc_id, text).

    Words are split at blanks, with A-Z in lower case; a shingle is ``shingle`` words, or
    all words of a shorter text. Documents are linked if their 64 bits differ in at most
    ``radius``; a group is all that links reach. Returns doc_id, fingerprint (16
    hexadecimal digits), component_id, the smallest doc_id of the group, and ``text_hash``,
    which tells apart rows that share a doc_id.

    Null, empty and blank texts have fingerprint zero and are linked like others. Every
    row is a document, also if rows share a doc_id. Null ids are never a group's smallest,
    unless it has no others. Other columns are ignored; an empty table gives an empty result.
    """
    prints = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_hash(F.col("text")).alias("text_hash"))
                    .mapInArrow(_simhashes(shingle), "doc_id long, print long, text_hash long"), "simhashes")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("smallest")), "distinct_simhashes")
    links = _meetings(distinct, radius, tile_rows).repartition("task").sortWithinPartitions("task") \
        .mapInArrow(_stars_of_tasks(radius), "a long, b long")
    groups = components(links)
    linked = distinct.join(groups, distinct["print"] == groups["id"])
    first = stored(linked.groupBy("component").agg(F.min("smallest").alias("component_id")), "group_ids")
    of_print = stored(distinct.join(groups, distinct["print"] == groups["id"], "left").join(first, "component", "left")
                      .select("print", F.coalesce("component_id", "smallest").alias("component_id")), "simhash_groups")
    return prints.join(of_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash over three-word shingles, and the group linked at two differing bits, of every document."""
    return near_duplicates(documents(spark, source_dir)).drop("text_hash")
