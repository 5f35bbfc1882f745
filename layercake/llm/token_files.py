"""Tokenised documents as flat binary files that training jobs can map into memory.

A folder holds, for every part, ``<part>.tokens``, the ids of its documents one after the
other as unsigned 16- or 32-bit integers, and ``<part>.index``, two rows of 64-bit integers:
where each document starts in that file (and where the last one ends), and the documents'
ids. The table ``parts`` lists the files in order. A running sum over their totals gives
each part its place among all tokens, so tasks write their files without knowing each other.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.llm.tables import documents
from layercake.llm.vocabulary import CUT, ByteVocabulary, WordTable, kept_in_worker, parts
from layercake.storage import new_run_root

# The tasks' functions travel with the job, so that workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Stands for a null doc_id in an index.
NO_ID = -1 << 63
PARTS_SCHEMA = "part int, documents long, tokens long, width int"


class _Folder:
    """A folder in a store that pyarrow can open: mounted, or one such as hdfs:// or s3://."""

    def __init__(self, path: str):
        from pyarrow import fs

        self.store, self.path = fs.FileSystem.from_uri(path)
        self.mounted = isinstance(self.store, fs.LocalFileSystem)

    def write(self, name: str):
        self.store.create_dir(self.path, recursive=True)
        return self.store.open_output_stream(f"{self.path}/{name}")

    def rename(self, name: str, to: str) -> None:
        self.store.move(f"{self.path}/{name}", f"{self.path}/{to}")

    def read(self, name: str):
        """The file mapped into memory, or opened for reads by place if the store is not mounted."""
        path = f"{self.path}/{name}"
        return pa.memory_map(path) if self.mounted else self.store.open_input_file(path)


def _encoded(vocabulary: ByteVocabulary, words: WordTable, texts: list[str], most: int) -> Iterator[tuple[int, bytes]]:
    """The ids of ``texts``, in order, as (position in the list, ids of the text's next part)."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for j, part in enumerate(parts(text, most)):
            # Only the first word of a text has no blank in front.
            opener, rest = (None, part) if j else (*CUT.split(part, 1), None)[:2]
            held.append((i, opener, rest))
            size += len(part)
            if size > most:
                yield from _ids_of(vocabulary, words, held)
                held, size = [], 0
    if held:
        yield from _ids_of(vocabulary, words, held)


def _ids_of(vocabulary: ByteVocabulary, words: WordTable, held: list[tuple[int, str | None, str | None]]):
    first = iter(vocabulary.texts([opener for _, opener, _ in held if opener is not None]))
    ids, ends = words([rest for *_, rest in held])
    for (i, opener, _), start, end in zip(held, [0, *ends], ends):
        yield i, (b"" if opener is None else next(first).tobytes()) + ids[start:end].tobytes()


def _write_part(tokenizer_path: str, folder_path: str, end_id: int, max_words: int, batch_chars: int):
    """Writes the rows of a task to a pair of files; returns one row about them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, attempt, folder = TaskContext.get().partitionId(), uuid.uuid4().hex, _Folder(folder_path)
        vocabulary = kept_in_worker(f"bytes_{tokenizer_path}", lambda: ByteVocabulary(tokenizer_path))
        words = kept_in_worker(f"words_{tokenizer_path}", lambda: WordTable(vocabulary, max_words))
        width = vocabulary.dtype.itemsize if end_id < 1 << 16 else 4
        end = end_id.to_bytes(width, "little")
        sizes, doc_ids, out = [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or folder.write(f"{attempt}.tokens")
            doc_ids.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
            own, last = np.ones(batch.num_rows, dtype=np.int64), 0
            for i, ids in _encoded(vocabulary, words, [t.as_py() or "" for t in batch.column(1)], batch_chars):
                out.write(end * (i - last))
                last = i
                out.write(ids if width == vocabulary.dtype.itemsize else np.frombuffer(ids, "<u2").astype("<u4").tobytes())
                own[i] += len(ids) // vocabulary.dtype.itemsize
            out.write(end)
            sizes.append(own)
        if out is None:
            return
        out.close()
        starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype("<i8")
        with folder.write(f"{attempt}.index") as index:
            index.write(starts.tobytes())
            index.write(np.concatenate(doc_ids).astype("<i8").tobytes())
        # A task that runs again writes the same content, so whichever attempt comes last may stay.
        for kind in ("tokens", "index"):
            folder.rename(f"{attempt}.{kind}", f"{part:06d}.{kind}")
        row = [part, len(starts) - 1, int(starts[-1]), width]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int64(), pa.int64(), pa.int32()))],
                                         names=["part", "documents", "tokens", "width"])
    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, max_words: int = 800_000,
                 batch_chars: int = 1 << 23) -> DataFrame:
    """Write the token ids of ``docs`` (doc_id, text), in ascending doc_id order, to files in ``folder``.

    Each text is encoded as a whole and ends with ``end_id``; a null or empty text is just
    that. Null ids come first, rows that share an id are ordered by text, and other columns are ignored. An empty
    table gives no files. ``folder`` must be new and in a store that all executors reach;
    ``tokenizer_path`` names a byte-level vocabulary of the tokenizers library that they all have.
    Returns ``part_places`` of the folder.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_write_part(tokenizer_path, folder, end_id, max_words, batch_chars), PARTS_SCHEMA) \
        .write.parquet(f"{folder}/parts")
    return part_places(docs.sparkSession, folder)


def part_places(spark: SparkSession, folder: str) -> DataFrame:
    """The files in ``folder``: part, documents, tokens, width (bytes of an id) and start, the tokens before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return spark.read.schema(PARTS_SCHEMA).parquet(f"{folder}/parts").withColumn(
        "start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read_part(folder_path: str, batch_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = _Folder(folder_path)
        for row in (r for b in batches for r in b.to_pylist()):
            n, width = row["documents"], row["width"]
            index = np.frombuffer(folder.read(f"{row['part']:06d}.index").read_buffer(), "<i8")
            starts, doc_ids = index[:n + 1], index[n + 1:]
            tokens, at = folder.read(f"{row['part']:06d}.tokens"), 0
            while at < n:
                to = max(int(np.searchsorted(starts, starts[at] + batch_tokens, "right")) - 1, at + 1)
                tokens.seek(int(starts[at]) * width)
                ids = np.frombuffer(tokens.read_buffer(int(starts[to] - starts[at]) * width), f"<u{width}").astype("<u4")
                places = ((starts[at:to + 1] - starts[at]) * 4).astype(np.int32)
                own = doc_ids[at:to]
                yield pa.RecordBatch.from_arrays([
                    pa.array(own, mask=own == NO_ID), pa.array(starts[at:to] + row["start"]), pa.array(np.diff(starts[at:to + 1])),
                    pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(places), pa.py_buffer(ids)])],
                    names=["doc_id", "start", "n_tokens", "ids"])
                at = to
    return run


def read_tokens(spark: SparkSession, folder: str, batch_tokens: int = 1 << 20) -> DataFrame:
    """The documents in the files of ``folder``: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned 32-bit
    integers, little-endian. Files are mapped into memory and read a few documents at a time.
    """
    places = part_places(spark, folder)
    files = spark.read.parquet(f"{folder}/parts").count()
    return places.repartition(max(files, 1)).mapInArrow(
        _read_part(folder, batch_tokens), "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents to token files and read them back: place, length and checksum of each."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_run_root(spark, "token_files")
    write_tokens(documents(spark, source_dir), folder, path)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
