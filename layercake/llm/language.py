"""Language of documents, word by word, with a linear-chain conditional random field.

Texts may switch between languages, so every word gets its own label. Its features are
its prefixes, suffixes and inner n-grams and the word itself (the lexicon); learned
transitions say how readily one language follows another. Forward-backward gives the
probability of each label for each word, and a document's language is the one with the
largest share of all its words.

The model is small and is fitted on a bounded sample; labelling covers whole texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layercake.llm.tables import documents, stored
from layercake.llm.vocabulary import parts

# The tasks' functions travel with the job, so that workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
SLOTS = 1 << 18
LONGEST = 4  # characters of an n-gram, in bytes, word ends included
PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class Model:
    """``labels``, a weight for each feature slot and label, and one for each transition."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray


class Features:
    """Feature slots of a list of words: those of word i start at ``starts[i]``."""

    def __init__(self, words: list[str]):
        marked = [b"\x02%b\x03" % w.lower().strip(PUNCTUATION).encode() for w in words]
        sizes = np.array([len(m) for m in marked], dtype=np.int64)
        letters = np.frombuffer(b"".join(marked), dtype=np.uint8).astype(np.uint64)
        first = np.cumsum(sizes) - sizes
        left = np.repeat(first + sizes, sizes) - np.arange(len(letters))  # bytes up to the word's end
        self.word = np.repeat(np.arange(len(words)), sizes)
        code, slots, of = np.zeros(len(letters), dtype=np.uint64), [], []
        for k in range(1, LONGEST + 1):
            ahead = np.zeros_like(letters)
            ahead[:len(letters) - k + 1] = letters[k - 1:]
            code = code * np.uint64(1_000_003) + ahead + np.uint64(k)
            slots.append(code[left >= k])
            of.append(self.word[left >= k])
        place = np.arange(len(letters)) - np.repeat(first, sizes)
        whole = (letters + np.uint64(7)) * (np.uint64(0x9E3779B97F4A7C15) ** (place % 64 + 1).astype(np.uint64))
        slots.append(np.add.reduceat(whole, first) if len(words) else whole)
        of.append(np.arange(len(words)))
        mixed = np.concatenate(slots) * np.uint64(0x9E3779B97F4A7C15)
        self.slots = (mixed >> np.uint64(46)).astype(np.int64)  # the upper 18 bits
        self.word, self.n = np.concatenate(of), len(words)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.word, w[self.slots], self.n) for w in weights.T], axis=1)

    def gradient(self, of_words: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.slots, g[self.word], SLOTS) for g in of_words.T], axis=1)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected transitions, of chains that lie end to end.

    ``scores`` has a row for each word, ``sizes`` the number of words (1 at least) of each chain.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
    step = np.exp(transitions)
    near = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead, out = np.empty_like(near), np.empty_like(near)
    longest = int(lengths[0]) if len(lengths) else 0
    active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(longest)]  # chains longer than t
    for t in range(longest):
        at = starts[:active[t]] + t
        now = near[at] if t == 0 else (ahead[at - 1] @ step) * near[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    expected, back = np.zeros_like(step), np.ones((len(starts), step.shape[0]))
    for t in reversed(range(longest)):
        at = starts[:active[t]] + t
        both = ahead[at] * back[:active[t]]
        out[at] = both / both.sum(axis=1, keepdims=True)
        if t:
            come = near[at] * back[:active[t]]
            before = ahead[at - 1]
            total = ((before @ step) * come).sum(axis=1, keepdims=True)
            expected += step * (before.T @ (come / total))
            now = come @ step.T
            back[:active[t]] = now / now.sum(axis=1, keepdims=True)
    return out, expected


def fit(samples: list[tuple[str, list[str]]], rounds: int = 60, rate: float = 0.3, decay: float = 1e-6) -> Model:
    """A model from ``samples``: (language, words), all words in that language.

    Every other sample is joined with the next one, so that the model meets switches.
    """
    labels = sorted({lang for lang, _ in samples})
    known, words, truth, sizes = {}, [], [], []
    for i, (lang, text) in enumerate(samples):
        words += [known.setdefault(w, len(known)) for w in text]
        truth += [labels.index(lang)] * len(text)
        if i % 4 == 1:
            sizes[-1] += len(text)
        else:
            sizes.append(len(text))
    words, truth, sizes = np.array(words), np.array(truth), np.array(sizes)
    features, n = Features(list(known)), len(labels)
    goal = np.eye(n)[truth]
    inner = np.ones(len(words), dtype=bool)
    inner[np.cumsum(sizes) - sizes] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(truth[at - 1] * n + truth[at], minlength=n * n).reshape(n, n)
    weights, transitions = np.zeros((SLOTS, n)), np.zeros((n, n))
    past, past_steps = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(rounds):
        found, expected = forward_backward(features.scores(weights)[words], transitions, sizes)
        miss = np.stack([np.bincount(words, m, len(known)) for m in (goal - found).T], axis=1)
        up = features.gradient(miss) / len(words) - decay * weights
        steps = (seen - expected) / len(words) - decay * transitions
        past += up ** 2
        past_steps += steps ** 2
        weights += rate * up / np.sqrt(past)
        transitions += rate * steps / np.sqrt(past_steps)
    return Model(labels, weights.astype(np.float32), transitions)


def _labelled(model: Model, chain: int, group: int, text_at: int, kept: list[int]):
    """Adds language and score to the columns ``kept``. A longer text is several chains of ``chain`` words."""
    def shares(pieces: list[str], of_piece: list[int], n: int) -> np.ndarray:
        """How many words of each of ``n`` texts are in each language; ``of_piece`` has the text of each piece."""
        known, words, sizes, of = {}, [], [], []
        for i, piece in zip(of_piece, pieces):
            own = [known.setdefault(w, len(known)) for w in piece.encode().split()]
            sizes += [min(chain, len(own) - c) for c in range(0, len(own), chain)]
            of += [i] * len(own)
            words += own
        if not words:
            return np.zeros((n, len(model.labels)))
        distinct, words, of = [w.decode() for w in known], np.array(words), np.array(of)
        found, _ = forward_backward(Features(distinct).scores(model.weights)[words], model.transitions, np.array(sizes))
        found *= np.array([any(map(str.isalpha, w)) for w in distinct])[words, None]
        return np.stack([np.bincount(of, f, n) for f in found.T], axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share, pieces, of, held = np.zeros((batch.num_rows, len(model.labels))), [], [], 0
            for i, text in enumerate(batch.column(text_at)):
                for piece in parts(text.as_py() or "", group):
                    pieces.append(piece)
                    of.append(i)
                    held += len(piece)
                    if held > group:
                        share[of[0]:i + 1] += shares(pieces, [j - of[0] for j in of], i + 1 - of[0])
                        pieces, of, held = [], [], 0
            if of:
                share[of[0]:] += shares(pieces, [j - of[0] for j in of], batch.num_rows - of[0])
            total, best = share.sum(axis=1), share.argmax(axis=1)
            score = np.clip(share[np.arange(len(share)), best] / np.where(total > 0, total, 1), 0, 1)
            langs = [model.labels[b] if t > 0 else UNDETERMINED for b, t in zip(best, total)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(langs, pa.string()), pa.array(score, pa.float64())],
                names=[*(batch.schema.names[i] for i in kept), "lang_pred", "score"])
    return run


def train(docs: DataFrame, max_docs: int = 4000, window: int = 50, seed: int = 42, least: int = 50) -> Model | None:
    """A model from a sample of ``docs`` (doc_id, text, lang): ``window`` words of each sampled document.

    Every language in ``docs`` is learned, however rare: ``max_docs`` are shared out evenly, and
    each language gets ``least`` documents at least, or all that it has. They are drawn by a
    seeded hash from all rows that have a language and a text; None if there are none. Each
    document's words start at a place that depends on the seed.
    """
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    known = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")) \
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    draws = stored(known.select("lang", "draw"), "language_draws")
    # Up to 1000 rows of a group are picked out before the shuffle, so a common language is no burden.
    each = min(max(max_docs // max(draws.select("lang").distinct().count(), 1), least), 1000)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    last = stored(draws.withColumn("nth", nth).filter(F.col("nth") <= each).groupBy("lang").agg(
        F.max("draw").alias("last")), "last_draws")
    first = F.pmod("draw", F.greatest(F.size("words") - window, F.lit(0)) + 1) + 1
    drawn = known.join(last, "lang").filter(F.col("draw") <= F.col("last")).select("lang", "draw", words.alias("words")) \
        .select("lang", "draw", F.slice("words", first.cast("int"), window).alias("words")) \
        .dropDuplicates(["lang", "draw"])  # equal rows have equal hashes
    rows = sorted(drawn.collect(), key=lambda r: (r["draw"], r["lang"]))  # the fit depends on their order
    samples = [(r["lang"], r["words"]) for r in rows if r["words"]]
    return fit(samples) if samples else None


def identify(docs: DataFrame, model: Model | None, keep: tuple[str, ...] | None = None, chain: int = 512,
             group: int = 1 << 18) -> DataFrame:
    """Language of every document: lang_pred and score, the share of its words in that language.

    Returns the columns ``keep`` of ``docs`` (all by default) and these two, which replace
    columns of their names. ``und`` with score 0 stands for a null text, one without letters,
    and any text if there is no model. Repeated rows and null ids are labelled like others.
    """
    docs = docs.drop("lang_pred", "score")
    keep = [c for c in docs.columns if keep is None or c in keep]
    if model is None:
        return docs.select(*keep).withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    schema = StructType([docs.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    places = [docs.columns.index(c) for c in keep]
    return docs.mapInArrow(_labelled(model, chain, group, docs.columns.index("text"), places), schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, from a model of the documents that aren't held out."""
    docs = documents(spark, source_dir)
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model, keep=("doc_id",)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
