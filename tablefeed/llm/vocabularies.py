"""Encoding texts with given tokenizers, each distinct word only once.

A corpus repeats its words far more often than it brings new ones, and a
tokenizer never joins what white space separates. So a worker keeps the ids of
the words it has met and puts texts together from them. The results are those of
the tokenizer on the whole text.

Vocabulary files are read once by the job and travel with its tasks (a few MB),
so workers need no copy of them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

from tablefeed.llm.texts import Texts, Words, ragged

#: Words that a worker keeps before it starts afresh.
KEPT_WORDS = 1 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that the environment
    variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Ragged:
    """Rows of numbers of varying length; rows are only ever added."""

    def __init__(self, dtype: type):
        self.values, self.ends, self.rows = np.zeros(1 << 12, dtype), np.zeros(1 << 12, np.int64), 0

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        used = int(self.ends[self.rows])
        self.values = _with_room(self.values, used + len(values))
        self.ends = _with_room(self.ends, self.rows + len(lengths) + 1)
        self.values[used : used + len(values)] = values
        self.ends[self.rows + 1 : self.rows + len(lengths) + 1] = used + np.cumsum(lengths)
        self.rows += len(lengths)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``rows`` one after another, and each row's length."""
        first = self.ends[rows]
        lengths = self.ends[rows + 1] - first
        return self.values[ragged(first, lengths)], lengths


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    out = np.zeros(max(size, 2 * len(values)), values.dtype)
    out[: len(values)] = values
    return out


class Known:
    """Numbers words in the order in which they are first met. ``learn`` gets the
    places, in the caller's arrays, of those that are new."""

    def __init__(self) -> None:
        self.number: dict[int, int] = {}

    def numbers(self, hashes: np.ndarray, learn: Callable[[np.ndarray], None]) -> np.ndarray:
        distinct, place, back = np.unique(hashes, return_index=True, return_inverse=True)
        found = [self.number.get(h, -1) for h in distinct.tolist()]
        out = np.array(found, np.int64)
        new = np.flatnonzero(out < 0)
        if len(new):
            learn(place[new])
            out[new] = np.arange(len(self.number), len(self.number) + len(new))
            self.number.update(zip(distinct[new].tolist(), out[new].tolist()))
        return out[back]


#: Marks that a letter before them never belongs to.
STOPS = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))
_LETTERS = np.isin(np.arange(256) & 0xDF, np.arange(65, 91)) & (np.arange(256) < 128)


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to the letters A-Z, a-z and U+00C0 to U+00FF."""
    out = _LETTERS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[~np.isin(data[lead + 1], (0x97, 0xB7))]  # the signs for times and divided by
    out[lead] = out[lead + 1] = True
    return out


class WordVocabulary:
    """A tokenizer that drops white space, ignores case and marks the last token
    of each word with ``</w>``.

    Such a tokenizer parts letters from the stops after them, so "end" and "end."
    share their ids. New words that are letters only are encoded many at a time,
    since the marks tell where each one ends."""

    RUN = 1000

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = Known(), Ragged(np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str], plain: np.ndarray) -> None:
        lengths = np.zeros(len(words), np.int64)
        letters = [words[i] for i in np.flatnonzero(plain)]
        runs = self._encode([" ".join(letters[i : i + self.RUN]) for i in range(0, len(letters), self.RUN)])
        odd = self._encode([words[i] for i in np.flatnonzero(~plain)])
        ids = np.fromiter(chain.from_iterable(runs), np.uint32)
        lengths[plain] = np.diff(np.flatnonzero(self.last[ids]), prepend=-1)
        lengths[~plain] = [len(x) for x in odd]
        # Ids lie in the order in which they were made; rows must follow the words' order.
        made = np.concatenate([ids, np.fromiter(chain.from_iterable(odd), np.uint32)])
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        first = np.empty(len(words), np.int64)
        first[order] = np.cumsum(lengths[order]) - lengths[order]
        self.ids.add(made[ragged(first, lengths)], lengths)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and where each text's
        ids start and end."""
        if len(self.known.number) > KEPT_WORDS:
            self._forget()
        # A special token's name counts only as it is written.
        texts = texts if (texts.data == ord("|")).any() else texts.lowered()
        words, letters = texts.words(), letter_bytes(texts.data)
        if not len(words.starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        inner = np.flatnonzero(letters[:-1] & STOPS[texts.data[1:]]) + 1
        inner = inner[~np.isin(inner, texts.offsets)]
        starts, ends = np.sort(np.concatenate([words.starts, inner])), np.sort(np.concatenate([words.ends, inner]))
        words = Words(texts, starts, ends, np.searchsorted(starts, texts.offsets))
        n_letters = np.concatenate([[0], np.cumsum(letters)])
        plain = n_letters[ends] - n_letters[starts] == ends - starts
        raw = texts.data.tobytes()

        def learn(places: np.ndarray) -> None:
            spans = zip(starts[places].tolist(), ends[places].tolist())
            self._learn([raw[a:b].decode() for a, b in spans], plain[places])

        ids, lengths = self.ids.take(self.known.numbers(words.hashes(), learn))
        return ids, np.concatenate([[0], np.cumsum(lengths)])[words.rows]


@lru_cache(maxsize=2)
def word_vocabulary(definition: str) -> WordVocabulary:
    return WordVocabulary(definition)
