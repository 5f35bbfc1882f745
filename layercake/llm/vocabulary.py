"""Token ids of words, so that a tokenizer sees every word once and not at each place.

Both kinds of vocabulary here let a token start with a blank but never hold one between
other characters. So a text may be cut before any single blank between two words, and its
ids are those of its pieces, one after the other.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# The tasks' functions travel with the job, so that workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A blank between two characters that are no white space: where a text can be cut.
CUT = re.compile(r" (?=\S)(?<!\s )(?<!\A )")
#: Finds texts with other blanks than those: at an end or next to white space.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
UNEVEN = f"^ | $|{_SPACE} | {_SPACE}"
#: Longer pieces, such as texts without blanks, are encoded each time.
LONGEST_KEPT = 40


def kept_in_worker(name: str, make: Callable):
    """``make()``, called once in the life of a worker process."""
    name = f"_layercake_{name}"
    if name not in sys.modules:
        holder = types.ModuleType(name)
        holder.value = make()
        sys.modules[name] = holder
    return sys.modules[name].value


def parts(text: str, most: int) -> Iterator[str]:
    """``text`` in parts of about ``most`` characters, cut at blanks that ``CUT`` finds and that are left out."""
    at = 0
    while len(text) - at > most:
        cut = CUT.search(text, at + most)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.end()
    yield text[at:]


def split_texts(texts: list[str | None]) -> pa.ListArray:
    """The pieces of each text between the blanks that ``CUT`` finds; null for null."""
    column = pa.array(texts, pa.string())
    uneven = np.flatnonzero(pc.match_substring_regex(column, UNEVEN).fill_null(False).to_numpy(zero_copy_only=False))
    if not len(uneven):
        return pc.split_pattern(column, " ")
    even = np.delete(np.arange(len(texts)), uneven)
    pieces = pa.concat_arrays([pc.split_pattern(column.take(pa.array(even)), " "),
                               pa.array([CUT.split(texts[i]) for i in uneven], pa.list_(pa.string()))])
    return pieces.take(pa.array(np.argsort(np.concatenate([even, uneven]))))


class WordIds:
    """Ids of words, as bytes, that ``encode`` gives them, remembered for up to ``most`` words."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int):
        self.encode, self.most, self.known = encode, most, {}

    def __call__(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        if None not in found:
            return found
        new = list({w for w, ids in zip(words, found) if ids is None})
        learned = dict(zip(new, self.encode(new)))
        found = [learned[w] if ids is None else ids for w, ids in zip(words, found)]
        if len(self.known) > self.most:
            self.known.clear()
        self.known |= {w: ids for w, ids in learned.items() if len(w) <= LONGEST_KEPT}
        return found


def _joinable(word: str, blank: str) -> bool:
    return blank not in word and " " not in word and word != "" and not word[0].isspace() and not word[-1].isspace()


def _in_groups(words: list[str], blank: str, opens: np.ndarray, encode: Callable[[list[str]], list[np.ndarray]],
               size: int = 64) -> list[bytes]:
    """Ids of each of ``words`` behind a blank. Many are encoded as one text and cut at ids that open a word."""
    joined = [w for w in words if _joinable(w, blank)]
    groups = [joined[i:i + size] for i in range(0, len(joined), size)]
    out = {}
    for group, ids in zip(groups, encode([" ".join(g) for g in groups])):
        cuts = (np.flatnonzero(opens[ids]) * ids.itemsize).tolist()
        if len(cuts) == len(group):
            data = ids.tobytes()
            out |= zip(group, [data[i:j] for i, j in zip(cuts, [*cuts[1:], len(data)])])
    alone = [w for w in words if w not in out]
    out |= zip(alone, [ids.tobytes() for ids in encode(alone)])
    return [out[w] for w in words]


def _ranges(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The parts of ``ids`` that have these starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    return ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]


class WordTable:
    """Ids of words behind a blank, in flat arrays, remembered for up to ``most`` words.

    Texts are split, numbered and put together as columns: no word becomes an object of its
    own, and only new ones reach the tokenizer.
    """

    def __init__(self, vocabulary: ByteVocabulary, most: int):
        self.vocabulary, self.most = vocabulary, most
        self.known = pa.array([], pa.string())
        self.ids, self.starts, self.sizes = np.array([], vocabulary.dtype), np.array([], np.int64), np.array([], np.int64)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, list[int]]:
        """The ids of all words of ``texts`` one after the other, and where those of each text end."""
        split = split_texts(texts)
        # Known words come first, so they keep their numbers and new ones get those that follow.
        coded = pa.concat_arrays([self.known, split.flatten()]).dictionary_encode()
        words, places = coded.dictionary, coded.indices.to_numpy()[len(self.known):]
        ids, starts, sizes = self.vocabulary.word_ids(words[len(self.known):])
        starts = np.concatenate([self.starts, starts + len(self.ids)])
        ids, sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        found, ends = _ranges(ids, starts[places], sizes[places]), np.concatenate([[0], np.cumsum(sizes[places])])
        self._keep(words, ids, starts, sizes, places)
        return found, ends[np.cumsum(pc.list_value_length(split).fill_null(0).to_numpy())].tolist()

    def _keep(self, words: pa.Array, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> None:
        keep = pc.less_equal(pc.utf8_length(words), LONGEST_KEPT).to_numpy(zero_copy_only=False)
        if len(words) > self.most:  # then only those of the last texts
            keep = keep & (np.bincount(places, minlength=len(words)) > 0)
        if not keep.all():
            chosen = np.flatnonzero(keep)[:self.most]
            words, starts, sizes = words.take(pa.array(chosen)), starts[chosen], sizes[chosen]
            ids, starts = _ranges(ids, starts, sizes), np.cumsum(sizes) - sizes
        self.known, self.ids, self.starts, self.sizes = words, ids, starts, sizes


class ByteVocabulary:
    """A byte-level vocabulary of the tokenizers library, read from ``path``.

    ``plain_specials`` makes the strings of special tokens ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        # Byte-level vocabularies write each byte as a letter: printable ones as they are, the others from 256 on.
        letters = sorted(ByteLevel.alphabet())
        shown = [b for b in range(256) if chr(b) in letters]
        code = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        size = self.tokenizer.get_vocab_size()
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.bytes = [special[i].encode() if i in special else bytes(code[c] for c in self.tokenizer.id_to_token(i) or "")
                      for i in range(size)]
        self.opens = np.array([b.startswith(b" ") for b in self.bytes])
        self.dtype = np.dtype("<u2" if len(self.bytes) <= 1 << 16 else "<u4")

    def texts(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a blank in front."""
        return _in_groups(words, " ", self.opens, lambda texts: self.texts([" " + t for t in texts]))

    def word_ids(self, words: pa.Array, size: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different words, each with a blank in front: all ids, where those of each word start, and how many they are.

        Many words are encoded as one text and cut at ids that open a word.
        """
        odd = pc.match_substring_regex(words, f"^$| |^{_SPACE}|{_SPACE}$").to_numpy(zero_copy_only=False)
        joined, alone = np.flatnonzero(~odd), [np.flatnonzero(odd)]
        order, found, sizes = [], [np.array([], self.dtype)], np.zeros(len(words), np.int64)
        for at in range(0, len(joined), size * 64):  # encodings take far more memory than ids
            some = joined[at:at + size * 64]
            bounds = np.append(np.arange(0, len(some), size), len(some)).astype(np.int32)
            groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), words.take(pa.array(some))), " ").to_pylist()
            for i, ids in enumerate(self.texts([" " + g for g in groups])):
                group, cuts = some[i * size:(i + 1) * size], np.flatnonzero(self.opens[ids])
                if len(cuts) == len(group):
                    sizes[group] = np.diff(cuts, append=len(ids))
                    order.append(group)
                    found.append(ids)
                else:
                    alone.append(group)
        alone = np.concatenate(alone)
        each = self.texts([" " + w for w in words.take(pa.array(alone)).to_pylist()])
        sizes[alone] = [len(ids) for ids in each]
        order, starts = np.concatenate([*order, alone]), np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate([*found, *each]), starts, sizes


class PieceVocabulary:
    """A sentencepiece vocabulary, read from ``path``, that puts a blank in front of a text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]
        self.opens = np.array([b.startswith(b" ") for b in self.bytes])
        self.dtype = np.dtype("<u2" if len(self.bytes) <= 1 << 16 else "<u4")

    def texts(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype=self.dtype) for ids in self.model.encode(texts, num_threads=1)]

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a blank in front."""
        return _in_groups(words, "▁", self.opens, self.texts)
