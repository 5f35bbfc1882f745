"""Which tokens of two vocabularies cover the same text, for texts encoded by both.

Every token has a byte range. Looked up as of its start, a token finds the one of the other
side that covers it; both directions together give all overlaps. Where tokens of both sides
end at the same byte, a group ends: the shortest stretches that both sides write in whole
tokens. Counts of overlaps over the whole corpus then tell which ids go together.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.tables import documents, stored
from layercake.llm.vocabulary import CUT, ByteVocabulary, PieceVocabulary, WordIds, kept_in_worker, parts

# The tasks' functions travel with the job, so that workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALIGNED_SCHEMA = ("row long, doc_id long, n_a long, n_b long, n_groups long, groups string, "
                  "links array<struct<a: int, b: int, n: int>>")


class _Side:
    """Byte length of each id of a vocabulary, and each id in decimal before a comma or ``end``."""

    def __init__(self, vocabulary, end: str):
        self.dtype, self.size = vocabulary.dtype, len(vocabulary.bytes)
        self.length = np.array([len(b) for b in vocabulary.bytes], dtype=np.int64)
        self.written = np.array([f"{i}{sign}".encode() for sign in (",", end) for i in range(self.size)])


class _Aligner:
    def __init__(self, byte_path: str, piece_path: str, max_words: int):
        a, b = ByteVocabulary(byte_path, plain_specials=True), PieceVocabulary(piece_path)
        self.a, self.b = _Side(a, "|"), _Side(b, ";")

        def both(words: list[str]) -> list[tuple[bytes, bytes]]:
            # Words whose pieces don't give their bytes again have no pieces; their documents are found by that.
            pieces = [ids if b"".join(b.bytes[i] for i in np.frombuffer(ids, b.dtype)) == b" " + w.encode() else b""
                      for w, ids in zip(words, b.words(words))]
            return list(zip(a.words(words), pieces))

        self.words = WordIds(both, max_words)

    def tokens(self, part: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides; None if they don't write the same bytes."""
        a, b = (np.frombuffer(b"".join(ids), side.dtype) for ids, side in zip(zip(*self.words(CUT.split(part))), (self.a, self.b)))
        return (a, b) if self.a.length[a].sum() == self.b.length[b].sum() else None

    def align(self, found: list[tuple[np.ndarray, np.ndarray]], of: np.ndarray):
        """Groups as text and their number, for each part, and the links of all parts as (document, a, b, n).

        ``of`` has the document of each part. Parts lie end to end, so places rise over all of them.
        """
        a, b = (np.concatenate(ids).astype(np.int64) for ids in zip(*found))
        end_a, end_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        of_a, of_b = (np.repeat(of, [len(ids) for ids in side]) for side in zip(*found))
        left = pd.DataFrame({"doc": of_a, "start": end_a - self.a.length[a], "a": np.arange(len(a))})
        right = pd.DataFrame({"doc": of_b, "start": end_b - self.b.length[b], "b": np.arange(len(b))})
        covering_b = pd.merge_asof(left, right, on="start", by="doc")
        covering_a = pd.merge_asof(right, left, on="start", by="doc")
        # Tokens with the same start find each other twice.
        later = covering_a["start"].to_numpy() != left["start"].to_numpy()[covering_a["a"].to_numpy()]
        covering_a = covering_a[later]
        links = [np.concatenate([covering_b[c].to_numpy(), covering_a[c].to_numpy()]) for c in ("doc", "a", "b")]
        codes, n = np.unique((links[0] * self.a.size + a[links[1]]) * self.b.size + b[links[2]], return_counts=True)
        doc, pair = np.divmod(codes, self.a.size * self.b.size)

        ends_a, ends_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        before_a, before_b = (np.concatenate([[0], np.cumsum(np.bincount(g))]) for g in (group_a, group_b))
        text = np.empty(len(a) + len(b), dtype=max(self.a.written.dtype, self.b.written.dtype))
        text[np.arange(len(a)) + before_b[group_a]] = self.a.written[a + ends_a * self.a.size]
        text[np.arange(len(b)) + before_a[group_b + 1]] = self.b.written[b + ends_b * self.b.size]
        cuts = np.cumsum([len(x) + len(y) for x, y in found])
        texts = [text[i:j].tobytes().replace(b"\0", b"") for i, j in zip([0, *cuts], cuts)]
        groups = np.diff(np.cumsum(ends_a)[np.cumsum([len(x) for x, _ in found]) - 1], prepend=0)
        return texts, groups, (doc, pair // self.b.size, pair % self.b.size, n)


def _aligned(byte_path: str, piece_path: str, max_words: int, batch_chars: int):
    def of_texts(aligner: _Aligner, texts: list[str]) -> tuple[np.ndarray, list[bytes], pa.Array]:
        """(n_a, n_b, n_groups) of each text, its groups as text, and its links."""
        numbers, written, links = np.zeros((len(texts), 3), dtype=np.int64), [[] for _ in texts], [np.empty((4, 0), np.int64)]

        def add(held: list, of: list[int]) -> None:
            if held:
                groups_of, n_groups, found = aligner.align(held, np.array(of))
                links.append(np.stack(found))
                for i, (a, b), groups, n in zip(of, held, groups_of, n_groups):
                    numbers[i] += (len(a), len(b), n)
                    written[i].append(groups)

        held, of, size, broken = [], [], 0, set()
        for i, text in enumerate(texts):
            for part in parts(text, batch_chars) if text else ():
                tokens = aligner.tokens(part)
                if tokens is None:
                    broken.add(i)
                    break
                held.append(tokens)
                of.append(i)
                size += len(part)
                if size > batch_chars:
                    add(held, of)
                    held, of, size = [], [], 0
        add(held, of)
        for i in broken:
            numbers[i], written[i] = 0, []
        doc, a, b, n = np.concatenate(links, axis=1)
        if len(links) > 2:  # a text of several parts may have a pair in each
            order = np.lexsort((b, a, doc))
            doc, a, b, n = (x[order] for x in (doc, a, b, n))
            first = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)]))
            doc, a, b, n = doc[first], a[first], b[first], np.add.reduceat(n, first)
        kept = ~np.isin(doc, list(broken))
        doc, a, b, n = (x[kept] for x in (doc, a, b, n))
        places = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (a, b, n)], names=["a", "b", "n"])
        return numbers, [b"".join(w)[:-1] for w in written], pa.ListArray.from_arrays(pa.array(places), pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_in_worker(f"aligner_{byte_path}_{piece_path}", lambda: _Aligner(byte_path, piece_path, max_words))
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts, size, at = [], 0, 0
            for i in range(batch.num_rows):
                texts.append(batch.column(1)[i].as_py() or "")
                size += len(texts[-1])
                if size > batch_chars or i == batch.num_rows - 1:
                    numbers, written, links = of_texts(aligner, texts)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.arange(row, row + len(texts))), batch.column(0).slice(at, len(texts)),
                        *map(pa.array, numbers.T.copy()), pa.array(written, pa.binary()).cast(pa.string()), links],
                        names=["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
                    row, at, texts, size = row + len(texts), i + 1, [], 0
    return run


def align(docs: DataFrame, byte_path: str, piece_path: str, max_words: int = 500_000, batch_chars: int = 1 << 19) -> DataFrame:
    """Aligned tokens of every text of ``docs`` (doc_id, text), encoded with a blank in front.

    Side a is the byte-level vocabulary of the tokenizers library at ``byte_path``, side b the
    sentencepiece vocabulary at ``piece_path``. Strings of special tokens are plain text.
    Returns row (a number of its own for each row), doc_id, n_a and n_b (tokens), n_groups,
    ``groups`` as text (ids of a, a bar, ids of b; a semicolon between groups) and ``links``:
    each pair of ids that overlap, with how often they do.

    A null or empty text has no tokens, nor has one that side b can't write without loss.
    Repeated rows and null ids are kept, other columns ignored, and an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _aligned(byte_path, piece_path, max_words, batch_chars), ALIGNED_SCHEMA)


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids overlaps in all texts: a, b, total, and whether no other a goes with b more often."""
    counts = stored(links.groupBy("a", "b").agg(F.sum("n").alias("total")), "pair_counts")
    most = counts.groupBy("b").agg(F.max("total").alias("most"))
    return stored(counts.join(most, "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best")), "best_pairs")


def with_pair_counts(aligned: DataFrame, common: int = 1 << 16) -> DataFrame:
    """Adds to stored ``align`` rows n_links, n_best (links whose pair is its b's most frequent) and count_sum.

    The ``common`` most frequent pairs make up most links of every text. They travel to all
    tasks as a table of that size at most; only links of rarer pairs are joined by a shuffle.
    """
    links = aligned.select("row", F.inline("links"))
    counts = pair_counts(links)
    top = counts.orderBy(F.desc("total"), "a", "b").limit(common)
    found = links.join(F.broadcast(stored(top, "common_pairs")), ["a", "b"], "left")
    rare = found.filter(F.col("total").isNull()).drop("total", "best").join(counts, ["a", "b"])
    sums = [F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("total")).alias("count_sum")]
    each = found.filter(F.col("total").isNotNull()).groupBy("row").agg(*sums).unionByName(rare.groupBy("row").agg(*sums))
    names = ["n_links", "n_best", "count_sum"]
    per_row = each.groupBy("row").agg(*(F.sum(c).alias(c) for c in names))
    return aligned.drop("links").join(per_row, "row", "left").fillna(0, names)


def alignment_report(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens, groups and overlaps of two vocabularies, and a digest of its groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align(documents(spark, source_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_pair_counts(stored(aligned.withColumn("groups", digest), "aligned_tokens")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
