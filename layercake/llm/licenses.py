"""Finding licence notices, paragraph by paragraph.

A logistic regression on hashed words and word pairs tells licence families apart, and
all of them from other text. It judges every paragraph in overlapping windows of a few
words, as a notice may stand inside a longer one. It learns from ``TERMS`` and ``NAMES``
and from a bounded sample of the corpus as the unknown class, whose probability is
calibrated on windows held out of the fit. A prediction counts only if a template
confirms it: either the family's name stands where a licence is declared, or a sentence
of its terms is there for the most part. Where two families have overlapping templates,
the one that fits better counts.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.tables import documents, sample

# The tasks' functions travel with the job, so that workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Sentences of standard licence texts and notices that no other family has, by family.
TERMS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER "
        "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE "
        "OR OTHER DEALINGS IN THE SOFTWARE.",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED.",
        "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
        "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
        "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER "
        "IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
        "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
        "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
        "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties "
        "to whom the Software is furnished to do so, all subject to the following:",),
    "CC0": (
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and "
        "related or neighboring rights to this work.",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
}
#: The names by which notices declare a licence, with identifiers of SPDX, by family.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License", "Apache 2.0", "Apache-2.0"),
    "MIT": ("MIT License", "MIT"),
    "BSD": ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause", "BSD"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3", "GPL-2.0", "GPL-2.0-only",
            "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL", "LGPLv2.1", "LGPLv3",
             "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "MPL-2.0": ("Mozilla Public License", "MPL 2.0", "MPL-2.0"),
    "EPL": ("Eclipse Public License", "EPL 2.0", "EPL-1.0", "EPL-2.0"),
    "ISC": ("ISC License", "ISC"),
    "BSL-1.0": ("Boost Software License", "BSL-1.0"),
    "CC0": ("CC0", "CC0 1.0", "CC0-1.0", "Creative Commons Zero", "Creative Commons CC0"),
    "Unlicense": ("The Unlicense", "Unlicense"),
} | {f"CC-{code}": (*(f"Creative Commons {terms} {v}" for v in ("4.0", "3.0", "2.0", "International", "License")),
                    *(f"CC {code} {v}" for v in ("4.0", "3.0", "2.0")), f"CC {code}", *(f"CC-{code}-{v}" for v in ("4.0", "3.0", "2.0")))
     for code, terms in {
         "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
         "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()}
UNKNOWN = "unknown"
#: Words ahead of a licence's name where it is declared, and words that may stand between.
LEADS = ("under", "by", "copy of", "spdx-license-identifier", "license")
FILLERS = "the a an of and or either both terms conditions version same permissive free open source".split()
SLOTS = 1 << 16
WINDOW, STEP = 12, 6  # words that are judged together, and from one window to the next
PIECE, OVERLAP = 1 << 18, 1 << 12  # characters of a long paragraph that are worked on at once, and that two pieces share
WORDS = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")


@dataclass(frozen=True)
class Model:
    """Families (the last is unknown), a weight per slot and family, biases, and the scale and shift of calibration."""

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def windows(self, paragraphs: list[list[str]], at_once: int = 4096) -> Iterator[tuple[np.ndarray, ...]]:
        """All windows of the paragraphs, ``at_once`` at a time: paragraph, first word, and a probability for each family."""
        sizes = np.array([len(p) for p in paragraphs], dtype=np.int64)
        count = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW) // STEP), 0) + 1, 0)
        of = np.repeat(np.arange(len(paragraphs)), count)
        first = (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)) * STEP
        begin = (np.cumsum(sizes) - sizes)[of]
        start, stop = begin + first, begin + np.minimum(first + WINDOW, sizes[of])
        codes = _codes(paragraphs)
        for i in range(0, len(of), at_once):
            a, b = start[i:i + at_once], stop[i:i + at_once]
            low, high = a[0], b[-1]
            words, pairs = _slots(codes[low:high])
            pair = np.concatenate([np.zeros((1, len(self.bias))), self.weights[pairs]])  # with the word before
            sums = np.concatenate([np.zeros((1, len(self.bias))), np.cumsum(self.weights[words] + pair, axis=0)])
            total = sums[b - low] - sums[a - low] - pair[a - low]
            yield of[i:i + at_once], first[i:i + at_once], self.probabilities(total / (2 * (b - a) - 1)[:, None])

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        logits = (means + self.bias) * self.scale
        logits[:, -1] += self.shift
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def _codes(paragraphs: list[list[str]]) -> np.ndarray:
    """A hash for each word of all paragraphs."""
    from zlib import crc32

    known: dict[str, int] = {}
    words = np.fromiter((known.setdefault(w, len(known)) for p in paragraphs for w in p), dtype=np.int64)
    return np.array([crc32(w.encode()) for w in known], dtype=np.uint64)[words]


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the words, and of each two neighbouring ones."""
    mix = np.uint64(0x9E3779B97F4A7C15)
    return tuple((c * mix >> np.uint64(48)).astype(np.int64) for c in (codes, codes[:-1] * mix + codes[1:]))


def words_of(paragraph: str) -> list[str]:
    return WORDS.findall(paragraph.lower())


def triples(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(words, words[1:], words[2:]))


class Templates:
    """``TERMS`` and ``NAMES``, to be found in paragraphs."""

    def __init__(self, overlap: float):
        self.overlap = overlap
        self.families = {f: set().union(*(triples(words_of(t)) for t in ts)) for f, ts in TERMS.items()}
        self.sentences, self.having = [], {}
        for family, terms in TERMS.items():
            for words in map(words_of, terms):
                for gram in triples(words):
                    self.having.setdefault(gram, []).append(len(self.sentences))
                self.sentences.append((family, len(triples(words)), len(words) * 3 // 2 + 2))
        names = {f: sorted((" ".join(words_of(n)) for n in ns), key=len, reverse=True) for f, ns in NAMES.items()}
        self.titles = {n: f for f, ns in names.items() for n in ns}
        every = "|".join(map(re.escape, sorted(self.titles, key=len, reverse=True)))
        # In "under the MIT or Apache license" the first name stands between the lead and the second.
        lead = rf"(?<!\S)(?:{'|'.join(LEADS)}) (?:(?:{'|'.join(FILLERS)}|{every}) ){{0,8}}?"
        self.declared = {f: re.compile(rf"{lead}({'|'.join(map(re.escape, ns))})(?!\S)") for f, ns in names.items()}

    def find(self, words: list[str], families: set[str]) -> Iterator[tuple[str, int, int, float]]:
        """(family, start, stop, share) of what confirms the ``families``: a declared name, a sentence, or the whole paragraph."""
        text = " ".join(words)
        title = self.titles.get(text)
        if title in families:
            yield title, 0, len(words), 1.0
        for family in families:
            for m in self.declared[family].finditer(text):
                yield family, text.count(" ", 0, m.start(1)), text.count(" ", 0, m.end(1)) + 1, 1.0
        own = triples(words)
        for family in families & self.families.keys():
            share = len(own & self.families[family]) / max(len(own), 4)
            if share >= self.overlap:
                within = [i for i, gram in enumerate(zip(words, words[1:], words[2:])) if gram in self.families[family]]
                yield family, within[0], within[-1] + 3, share
        places: dict[int, list] = {}
        for place, gram in enumerate(zip(words, words[1:], words[2:])):
            for sentence in self.having.get(gram, ()):
                if self.sentences[sentence][0] in families:
                    places.setdefault(sentence, []).append((place, gram))
        for sentence, found in places.items():
            family, size, width = self.sentences[sentence]
            near, first, best = Counter(), 0, (0, 0, 0)
            for place, gram in found:
                near[gram] += 1
                while place - found[first][0] > width:
                    gone = found[first][1]
                    near[gone] -= 1
                    if not near[gone]:
                        del near[gone]
                    first += 1
                best = max(best, (len(near), -found[first][0], place + len(gram)))
            if best[0] >= self.overlap * size:
                yield family, -best[1], best[2], best[0] / size

    def known(self, words: list[str]) -> bool:
        """True if anything of a template is among the words."""
        text = " ".join(words)
        return not self.having.keys().isdisjoint(triples(words)) or any(r.search(text) for r in self.declared.values())


def _examples(others: list[list[str]], draw: np.random.Generator, copies: int) -> Iterator[tuple[str, list[str]]]:
    """Windows with a part of a notice of each family, some words lost, and other text around short ones."""
    for family in NAMES:
        names = [words_of(n) for n in NAMES[family]]
        terms = [words_of(t) for t in TERMS.get(family, ())]
        for i in range(copies):
            if terms and i % 2:
                words = terms[draw.integers(len(terms))]
                at = draw.integers(max(len(words) - WINDOW // 2, 1))
                words = [w for w in words[at:at + WINDOW] if draw.random() >= 0.1] or words
            else:
                lead = LEADS[draw.integers(len(LEADS))].split() + [w for w in ("the", "terms", "of", "the") if draw.random() < 0.4]
                words = (lead if i % 8 else []) + names[draw.integers(len(names))]
            around = others[draw.integers(len(others))] if others else []
            room = int(draw.integers(max(WINDOW - len(words), 0) + 1))
            before = int(draw.integers(room + 1))
            yield family, around[:before] + words + around[before:room]


def fit(others: list[str], seed: int = 42, copies: int = 400, rounds: int = 150, rate: float = 1.0) -> Model:
    """A model that tells the families of ``NAMES`` from each other and from the paragraphs ``others``."""
    draw, templates = np.random.default_rng(seed), Templates(0.5)
    plain = []
    for words in map(words_of, others):
        at = int(draw.integers(max(len(words) - WINDOW, 0) + 1))
        if words and not templates.known(words[at:at + WINDOW]):
            plain.append(words[at:at + WINDOW])
    made = list(_examples(plain, draw, copies))
    texts, families = [w for _, w in made] + plain, [*NAMES, UNKNOWN]
    goal = np.eye(len(families))[[families.index(f) for f, _ in made] + [len(families) - 1] * len(plain)]
    held = np.arange(len(texts)) % 5 == 0
    seen = [t for t, h in zip(texts, held) if not h]
    sizes = np.array([len(t) for t in seen])
    of = np.repeat(np.arange(len(seen)), sizes)
    words, pairs = _slots(_codes(seen))
    same = of[1:] == of[:-1]
    slots, of = np.concatenate([words, pairs[same]]), np.concatenate([of, of[1:][same]])
    used, slots = np.unique(slots, return_inverse=True)  # all other weights stay zero
    weight = 1 / np.maximum(goal[~held].sum(axis=0), 1) @ goal[~held].T  # families count alike
    weight /= weight.sum()
    n = 2 * sizes - 1
    weights, bias = np.zeros((len(used), len(families))), np.zeros(len(families))
    past, past_bias = np.full_like(weights, 1e-8), np.full_like(bias, 1e-8)
    for _ in range(rounds):
        logits = np.stack([np.bincount(of, w[slots], len(seen)) / n for w in weights.T], axis=1) + bias
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        miss = (goal[~held] - e / e.sum(axis=1, keepdims=True)) * weight[:, None]
        up = np.stack([np.bincount(slots, (m / n)[of], len(used)) for m in miss.T], axis=1) - 1e-7 * weights
        past += up ** 2
        past_bias += miss.sum(axis=0) ** 2
        weights += rate * up / np.sqrt(past)
        bias += rate * miss.sum(axis=0) / np.sqrt(past_bias)
    whole = np.zeros((SLOTS, len(families)))
    whole[used] = weights
    model = Model(families, whole, bias)

    def loss(m: Model) -> float:
        found = np.concatenate([p for _, _, p in m.windows([t[:WINDOW] for t, h in zip(texts, held) if h])])
        return -np.log(np.maximum(found[goal[held] > 0], 1e-12)).mean()

    return min((replace(model, scale=a, shift=b) for a in (0.5, 0.7, 1.0, 1.4, 2.0) for b in (-1.0, 0.0, 1.0, 2.0)), key=loss)


def _pieces(text: str) -> Iterator[tuple[int, int, str]]:
    """(paragraph, place, text) of all paragraphs, long ones in overlapping pieces."""
    start, number = 0, 0
    while start <= len(text):
        gap = BLANK_LINE.search(text, start)
        stop = gap.start() if gap else len(text)
        at = start
        while stop - at > PIECE:
            yield number, at, text[at:at + PIECE]
            at += PIECE - OVERLAP
        yield number, at, text[at:stop]
        if not gap:
            return
        start, number = gap.end(), number + 1


def _notices_of(model: Model, least: float, overlap: float):
    """Texts to findings (doc_id, paragraph, line, family, probability, shared)."""
    templates = Templates(overlap)

    def findings(group: list[tuple[int, str, int, int, str]]) -> Iterator[tuple]:
        words = [words_of(piece) for *_, piece in group]
        likely: dict[int, list[tuple[int, str, float]]] = {}
        for of, first, chances in model.windows(words):
            for window, family in zip(*np.nonzero(chances[:, :-1] >= least)):
                likely.setdefault(int(of[window]), []).append((int(first[window]), model.families[family], float(chances[window, family])))
        for i, windows in likely.items():
            found = []
            for family, start, stop, share in templates.find(words[i], {f for _, f, _ in windows}):
                chance = max((c for at, f, c in windows if f == family and at < stop and start < at + WINDOW), default=0.0)
                if chance:
                    found.append((share, chance, family, start, stop))
            row, text, paragraph, at, piece = group[i]
            for share, chance, family, start, stop in found:
                if not any(f != family and a < stop and start < b and (s, c) > (share, chance) for s, c, f, a, b in found):
                    place = next(m.start() for k, m in enumerate(WORDS.finditer(piece)) if k == start)
                    yield row, paragraph, family, text.count("\n", 0, at + place), chance, share

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple, tuple] = {}

            def settle(group: list) -> None:
                for row, paragraph, family, line, chance, share in findings(group):
                    old = best.get((row, paragraph, family), (line, 0.0, 0.0))
                    best[row, paragraph, family] = min(old[0], line), max(old[1], chance), max(old[2], share)

            group, size = [], 0
            for row, text in enumerate(batch.column(1)):
                text = (text.as_py() or "").lower()
                for paragraph, at, piece in _pieces(text):
                    group.append((row, text, paragraph, at, piece))
                    size += len(piece)
                    if size >= PIECE:
                        settle(group)
                        group, size = [], 0
            settle(group)
            rows = [(batch.column(0)[row].as_py(), paragraph, line, family, chance, share)
                    for (row, paragraph, family), (line, chance, share) in best.items()]
            columns = list(zip(*rows)) or [[]] * 6
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "paragraph", "line", "family", "probability", "shared"])
    return run


def scan(docs: DataFrame, max_sample: int = 4000, least: float = 0.2, overlap: float = 0.5, seed: int = 42) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text): doc_id, paragraph, line, family, probability, shared.

    Blank lines part paragraphs. A paragraph has a row for each family that it names; ``line`` is
    where the first notice begins. ``probability``, at least ``least``, is the classifier's.
    ``shared``, at least ``overlap``, is how much of a template is there: 1 for a declared name,
    else the share of a sentence (in word triples) or of the paragraph. The unknown class is fitted on one line of each of at
    most ``max_sample`` documents, drawn by a seeded hash. Null and empty texts have no
    notices, repeated rows repeat theirs, null ids are kept, other columns are ignored.
    """
    lines = F.split("text", "\n")
    drawn = sample(docs.select("doc_id", "text").filter(F.col("text").isNotNull()), max_sample, seed) \
        .select("draw", F.get(lines, F.pmod("draw", F.size(lines)).cast("int")).alias("line"))
    model = fit([r["line"] for r in sorted(drawn.collect())], seed)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _notices_of(model, least, overlap), "doc_id long, paragraph int, line int, family string, probability double, shared double")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return scan(documents(spark, source_dir))
