"""Token files and token alignment against the tokenizers themselves, on small texts made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from layercake.llm import alignment, token_files, vocabulary

TEXTS = ["", None, " ", "one", "  a  b\n\nc ", "é́ 漢字 \x1c a \x85 b", "'s it's 's", "a<|endoftext|> b <|endoftext|>", "a ▁ b",
         "over the green hills " * 40, "nospaces" * 50, "a   b\tc  \n d", "ab\x00 z", "over the green hills " * 40]


@pytest.fixture(scope="module")
def byte_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_every_text_in_order(spark, tmp_path, byte_path):
    from tokenizers import Tokenizer

    rows = [(100 - i, t, "own", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", "own", 1), (90, "again", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, part int").repartition(3)
    # Parts of 30 characters, so that texts are cut and joined again.
    token_files.write_tokens(docs, f"{tmp_path}/files", byte_path, batch_chars=30)
    got = token_files.read_tokens(spark, f"{tmp_path}/files", batch_tokens=50).collect()
    tokenizer = Tokenizer.from_file(byte_path)
    want = [(i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])) for i, t, *_ in rows]
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == Counter(want)
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids == [None, *sorted(i for i in ids if i is not None)]


def test_no_documents_give_no_files(spark, tmp_path, byte_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.write_tokens(empty, f"{tmp_path}/none", byte_path).count() == 0
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_wide_ids(spark, tmp_path, byte_path):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    token_files.write_tokens(docs, f"{tmp_path}/wide", byte_path, end_id=70_000)
    assert np.frombuffer(token_files.read_tokens(spark, f"{tmp_path}/wide").first().ids, "<u4").tolist() == [505, 734, 70_000]


def test_words_give_the_ids_of_whole_texts(byte_path):
    a = vocabulary.ByteVocabulary(byte_path, plain_specials=True)
    b = vocabulary.PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [t for t in TEXTS if t]
    for voc, whole in ((a, a.texts([" " + t for t in texts])), (b, b.texts(texts))):
        words = vocabulary.WordIds(voc.words, most=5)
        for text, ids in zip(texts, whole):
            split = [w for part in vocabulary.parts(text, 40) for w in vocabulary.CUT.split(part)]
            assert b"".join(words(split)) == ids.tobytes()


def test_word_table_encodes_each_new_word_once(byte_path, monkeypatch):
    voc = vocabulary.ByteVocabulary(byte_path)
    table, seen = vocabulary.WordTable(voc, most=50), []
    encode = voc.word_ids
    monkeypatch.setattr(voc, "word_ids", lambda words: seen.extend(words.to_pylist()) or encode(words))
    texts = [*TEXTS, "x\u2003 y \u00a0z", " <|endoftext|> "]
    for _ in range(2):
        ids, ends = table(texts)
        for text, start, end in zip(texts, [0, *ends], ends):
            want = [i for w in (vocabulary.CUT.split(text) if text is not None else []) for i in voc.texts([" " + w])[0]]
            assert ids[start:end].tolist() == want
    kept = [w for w in seen if len(w) <= vocabulary.LONGEST_KEPT]
    assert len(kept) == len(set(kept))
    # A full table forgets words, but none of the texts just seen.
    table([" ".join(f"w{i}" for i in range(30)), "over the hills"])
    seen.clear()
    table(["over the hills w1 w29"])
    assert seen == []


def _ranges(tokens: list[bytes]):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return [(e - len(t), e) for t, e in zip(tokens, ends)]


@pytest.mark.parametrize("common, batch_chars", [(1 << 16, 1 << 19), (3, 25)])
def test_alignment_matches_all_pairs_of_ranges(spark, byte_path, common, batch_chars):
    from sentencepiece import SentencePieceProcessor

    piece_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    a, b = vocabulary.ByteVocabulary(byte_path, plain_specials=True), SentencePieceProcessor(model_file=piece_path)
    pieces = vocabulary.PieceVocabulary(piece_path).bytes
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (3, "one", None)]
    want, total, linked = [], Counter(), []
    for i, text, _ in rows:
        left = a.texts([" " + text])[0].tolist() if text else []
        right = b.encode(text) if text else []
        if b"".join(a.bytes[x] for x in left) != b"".join(pieces[x] for x in right):
            left = right = []
        one, two = _ranges([a.bytes[x] for x in left]), _ranges([pieces[x] for x in right])
        links = [(x, y) for x, (s, e) in zip(left, one) for y, (t, f) in zip(right, two) if s < f and t < e]
        ends = sorted({e for _, e in one} & {e for _, e in two})
        groups = [(",".join(str(x) for x, (s, e) in zip(left, one) if lo <= s and e <= hi) + "|"
                   + ",".join(str(x) for x, (s, e) in zip(right, two) if lo <= s and e <= hi)) for lo, hi in zip([0, *ends], ends)]
        total.update(links)
        linked.append(links)
        want.append((i, len(left), len(right), len(groups), ";".join(groups), len(links)))
    most = {}
    for (_, y), n in total.items():
        most[y] = max(n, most.get(y, 0))
    want = [(*w, sum(total[p] == most[p[1]] for p in links), sum(total[p] for p in links)) for w, links in zip(want, linked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string")
    aligned = alignment.align(docs, byte_path, piece_path, batch_chars=batch_chars).checkpoint()
    got = alignment.with_pair_counts(aligned, common).select(
        "doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert alignment.with_pair_counts(alignment.align(docs.limit(0), byte_path, piece_path)).count() == 0
