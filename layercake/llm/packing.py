"""Packing tokenised documents into training sequences of a fixed length.

All documents are laid end to end and cut every ``length`` tokens. The first pass
tokenises and notes, per task, where each document starts within the task and the
task's total; a running sum over those totals (one row per task) then gives every
document its place in the whole stream. The second pass cuts each document where
windows end. Its pieces are the boundary records: sequence, offset and length.
"""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.llm.tables import documents, stored
from layercake.llm.vocabulary import parts

# The tasks' functions travel with the job, so that workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENS_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids binary"


def _worker_vocabulary(path: str) -> types.ModuleType:
    """The tokenizer and the ids of words it has met, kept for the life of a worker process."""
    name = f"_layercake_vocabulary_{path}"
    if name not in sys.modules:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        kept = types.ModuleType(name)
        kept.tokenizer, kept.ids = Tokenizer.from_file(path), {}
        kept.mark = kept.tokenizer.encode("\x01", add_special_tokens=False).ids
        sys.modules[name] = kept
    return sys.modules[name]


def _tokenise(path: str, end_id: int, max_words: int, batch_chars: int):
    """Texts to token ids. Words are looked up; the tokenizer sees each new word once.

    The vocabulary must treat blanks only as separators, as those with word ends do.
    """
    import numpy as np

    end, mark = np.array([end_id], dtype="<u4").tobytes(), b"\x01"

    def learn(vocabulary, words: list[bytes]) -> None:
        """Ids of new words. Many are encoded as one text, with a mark between them to cut it at."""
        joined = [w for w in words if mark not in w] if len(vocabulary.mark) == 1 else []
        groups = [joined[i:i + 256] for i in range(0, len(joined), 256)] + [[w] for w in words if mark in w or not joined]
        texts = [(b" %b " % mark).join(g).decode() for g in groups]
        for group, found in zip(groups, vocabulary.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, dtype="<u4")
            cuts = np.flatnonzero(ids == vocabulary.mark[0]).tolist() if len(group) > 1 else []
            data = ids.tobytes()
            for word, start, stop in zip(group, [0, *(c + 1 for c in cuts)], [*cuts, len(ids)]):
                vocabulary.ids[word] = data[4 * start:4 * stop]

    def ids_of(vocabulary, texts: list[str]) -> Iterator[bytes]:
        if len(texts) > 1:
            yield from ids_of_group(vocabulary, texts)
        else:  # may be long
            yield b"".join(b"".join(ids_of_group(vocabulary, [p])) for p in parts(texts[0], batch_chars))

    def ids_of_group(vocabulary, texts: list[str]) -> Iterator[bytes]:
        # The tokenizer folds A-Z itself, but tells its special tokens apart by case.
        split = [(data if b"<|" in data else data.lower()).split() for data in map(str.encode, texts)]
        if len(vocabulary.ids) > max_words:
            vocabulary.ids.clear()
        learn(vocabulary, [w for w in set().union(*split) if w not in vocabulary.ids])
        for words in split:
            yield b"".join([vocabulary.ids[w] for w in words])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        vocabulary = _worker_vocabulary(path)
        schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()),
                            ("n_tokens", pa.int64()), ("ids", pa.binary())])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            ids_held, texts, held = [], [], 0
            for i, (doc_id, text) in enumerate(zip(batch.column(0), batch.column(1)), 1):
                ids_held.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                ahead = len(batch.column(1)[i].as_py() or "") if i < batch.num_rows else batch_chars
                if held + ahead > batch_chars:  # so a long text is alone
                    rows = []
                    for own, ids in zip(ids_held, ids_of(vocabulary, texts)):
                        n = len(ids) // 4 + 1
                        rows.append((own, part, at, n, ids + end))
                        at += n
                    yield batch_of(rows)
                    ids_held, texts, held = [], [], 0

    return run


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
         max_words: int = 800_000, batch_chars: int = 1 << 20) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text) that fill sequences of ``length`` tokens without gaps.

    Each document's ids, followed by ``end_id``, are cut only where a sequence ends;
    only the last sequence of all may be short. Returns per piece doc_id, start (the
    document's ids before it), length, ids (unsigned 32-bit, little-endian),
    doc_tokens, sequence_id and offset within the sequence.

    A null or empty text is just ``end_id``. Repeated rows are packed as often as they
    come, a null doc_id is kept, other columns are ignored, and an empty table gives no
    pieces. ``tokenizer_path`` names a file of the tokenizers library that every
    executor has, whose vocabulary treats blanks as separators only; a worker remembers
    the ids of up to ``max_words`` words.
    """
    tokens = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _tokenise(tokenizer_path, end_id, max_words, batch_chars), TOKENS_SCHEMA), "tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task. Stored first, so that Spark knows how small it is and needs not shuffle the tokens to join it.
    totals = stored(tokens.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start")), "task_totals")

    at, end = F.col("at"), F.col("at") + F.col("n_tokens")

    def piece(w):
        start, stop = F.greatest(w * length, at), F.least((w + 1) * length, end)
        return F.struct(
            (start - at).alias("start"), (stop - start).alias("length"),
            F.substr("ids", ((start - at) * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("ids"),
            w.alias("sequence_id"), (start - w * length).alias("offset"))

    windows = F.sequence(F.floor(at / length), F.floor((end - 1) / length))
    return tokens.join(totals, "part").withColumn("at", F.col("part_start") + F.col("start_in_part")) \
        .select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.explode(F.transform(windows, piece)).alias("p")) \
        .select("doc_id", "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences (sequence_id, ids) from the pieces of ``pack``; a group is one sequence long at most."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))


def packed_pieces(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every token of every document lies in sequences of 2048, with a checksum of each piece's ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(documents(spark, source_dir), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
