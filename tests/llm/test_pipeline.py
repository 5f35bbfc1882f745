"""The corpus pipeline, stage by stage and whole, on a small table made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from layercake.llm import language, packing

WORDS = {"en": "the river stone walks over green hills while old clocks sing about winter bread".split(),
         "de": "der fluss stein geht durch hohe felder und alte uhren singen im winter lieder".split()}
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size int, target string, taken string, "
          "piece string, copy_id long, score string")


def _text(seed, lang, n=60):
    draw = np.random.default_rng(seed)
    return " ".join(WORDS[lang][i] for i in draw.integers(0, len(WORDS[lang]), n))


@pytest.fixture(scope="module")
def docs(spark):
    notice = "this line is in every third document"
    rows = [(i, _text(i, lang) + (f"\n{notice}" if i % 3 == 0 else ""), lang) for i, lang in
            ((i, ("en", "de")[i % 2]) for i in range(120))]
    rows += [(200, rows[4][1], "en"), (201, _text(7, "en"), None), (202, None, None), (203, "123 456", None), (204, "", "en")]
    own = [(i, t, lang, "ab"[i % 2], len(t or ""), i, f"t{i}", f"k{i}", f"p{i}", -i, f"s{i}") for i, t, lang in rows]
    return spark.createDataFrame(own, SCHEMA).cache()


def _own_columns_kept(out):
    assert all((r["size"], r["target"], r["taken"], r["piece"], r["copy_id"], r["score"]) == (
        r.doc_id, f"t{r.doc_id}", f"k{r.doc_id}", f"p{r.doc_id}", -r.doc_id, f"s{r.doc_id}") for r in out)
    assert all(r.n_chars == len(r.text or "") for r in out)


def test_every_stage_keeps_columns_of_any_name(spark, docs):
    names = [name for name, _ in corpus_pipeline.STAGES]
    identify, lines, copies, mix, pack = (stage for _, stage in corpus_pipeline.STAGES)
    assert len(names) == len(set(names)) == 5
    out = identify(spark, docs, "")
    rows = out.collect()
    _own_columns_kept(rows)
    assert out.columns == docs.columns and {r.doc_id for r in rows} == {*range(120), 200, 201}
    assert [r.lang for r in rows if r.doc_id == 201] == ["en"]

    rows = lines(spark, out, "").collect()
    _own_columns_kept(rows)
    assert [r.doc_id for r in rows if "every third" in r.text] == [0] and len(rows) == 122

    rows = copies(spark, out, "").collect()
    _own_columns_kept(rows)
    assert {r.doc_id for r in rows} == {*range(120), 201}

    mixed = mix(spark, out, "")
    rows = mixed.collect()
    assert mixed.columns == docs.columns and {r.target for r in rows} <= {f"t{r.doc_id}" for r in docs.collect()}
    words = Counter()
    for r in rows:
        words[r.source] += len(r.text.split())
    assert words["b"] == pytest.approx(2 * words["a"], rel=0.05)  # sources weigh 1 and 2
    assert pack(spark, docs, "").agg(F.countDistinct("doc_id")).first()[0] == docs.count()


def test_whole_pipeline(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {200, 202, 203, 204}.isdisjoint({r.doc_id for r in pieces})
    ends = {r.sequence_id: 0 for r in pieces}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert all(n == 2048 for i, n in ends.items() if i != max(ends))


def test_long_texts_are_taken_in_parts(spark):
    long = " \n ".join([_text(1, "en", 3000), _text(2, "de", 2000)])
    docs = spark.createDataFrame([(1, long, None), (2, _text(3, "de"), None), (3, "x" * 5000, None)], "doc_id long, text string, lang string")
    known = spark.createDataFrame([(i, _text(i, lang), lang) for i, lang in enumerate(["en", "de"] * 40)],
                                  "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(known), group=1000).collect()}
    assert found[1].lang_pred == "en" and found[1].score == pytest.approx(0.6, abs=0.02) and found[2].lang_pred == "de"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    small, large = (Counter((r.doc_id, r.start, bytes(r.ids)) for r in packing.pack(docs, path, batch_chars=n).collect())
                    for n in (500, 1 << 20))
    assert small == large
