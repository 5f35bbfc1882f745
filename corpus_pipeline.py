"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, source_dir) that calls one operator and puts its
decisions into effect. ``run`` stores what a stage returns and hands it to the next, so a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm import language, line_dedup, mixing, packing, simhash
from layercake.llm.tables import documents, put_back, set_aside, stored


USED = ("doc_id", "text", "lang", "source")


def _own(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the ``USED`` ones out of the way, whatever their names."""
    return set_aside(docs, *(c for c in USED if c in docs.columns))


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """What a stage made of ``_own(docs)``, as columns of ``docs``, with n_chars (if there) counted anew."""
    changed = changed.select(*(f"`{c}`" for c in changed.columns if c in USED or c.startswith("aside:")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("aside:n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return put_back(changed, docs)


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str, least: float = 0.4) -> DataFrame:
    """Documents with a clear language: without letters, or no language with ``least`` of the words, they go.

    A missing ``lang`` is filled in. If no document has a ``lang`` to learn from, all stay.
    """
    model = language.train(docs.filter(~language.held_out(F.col("doc_id"))))
    if model is None:
        return docs
    found = language.identify(_own(docs), model)
    return _as_documents(found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= least))
                         .withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document has too."""
    return _as_documents(line_dedup.drop_shared_lines(_own(docs)), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id.

    Equal rows count as one. Documents without a doc_id stay, and so does a text that is no
    copy, if another row with its doc_id is one.
    """
    found = simhash.near_duplicates(docs)
    copies = found.filter(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash")).distinct()
    is_copy = (F.col("doc_id") == F.col("copy_id")) & (simhash.text_hash(F.col("text")) == F.col("copy_hash"))
    return _as_documents(_own(docs).join(copies, is_copy, "left_anti").dropDuplicates(["doc_id", "text"]), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, those at the edge of a block in part."""
    return _as_documents(mixing.mixed_texts(mixing.mix(_own(docs), mixing.cycled_weights(docs))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token pieces of all documents that fill sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_identified),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``source_dir``."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), "pipeline_documents")
    return STAGES[-1][1](spark, docs, source_dir)
