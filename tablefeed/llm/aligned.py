"""Two tokenizers side by side: which of their tokens share bytes.

Where tokens of both end at the same byte, a group of tokens ends. White space after other
text always starts a new token in both tokenizers, and so does a full stop or comma after a
letter. So a text falls into segments that are encoded and aligned apart. A worker keeps what it
has found for a segment, and texts are put together from that.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np

from tablefeed.llm.texts import BYTE_VALUES, SPACE, Texts, mixed, prefix_hashes, ragged, span_hashes
from tablefeed.llm.vocabularies import STOPS, Known, Ragged, letter_bytes

#: A link's number is the first tokenizer's id times this plus the second one's.
PAIR = 1 << 16
#: Segments that are encoded, or put together, at once.
RUN = 1 << 10
_STEP = 1 << 15
#: Segments, and bytes about them, that a worker keeps before it starts afresh.
KEPT_SEGMENTS, KEPT_BYTES = 1 << 19, 1 << 27


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself
    where it is printable in Latin-1, else the next free one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _bytes_of(tokens: list[bytes]) -> Ragged:
    out = Ragged(np.uint8)
    out.add(np.frombuffer(b"".join(tokens), np.uint8), np.fromiter(map(len, tokens), np.int64, len(tokens)))
    return out


class AlignedVocabularies:
    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        symbols, vocabulary = _byte_symbols(), self.a.get_vocab()
        a_tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a_tokens[i] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_tokens = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.tokens = _bytes_of(a_tokens), _bytes_of(b_tokens)
        # Stops that no token of the second kind joins to a letter before them.
        joined = np.frombuffer(b" ".join(b_tokens), np.uint8)
        self.stops = STOPS.copy()
        self.stops[joined[1:][letter_bytes(joined)[:-1]]] = False
        self.decimals = _bytes_of([b"%d," % i for i in range(max(len(a_tokens), len(b_tokens)))])
        self._forget()

    def _forget(self) -> None:
        self.known = Known()
        #: For each segment: tokens of either kind, groups, links, and whether its bytes came back.
        self.counts = Ragged(np.int64)
        self.pairs, self.times, self.groups = Ragged(np.uint32), Ragged(np.int64), Ragged(np.uint8)

    def _encode(self, runs: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        # A letter before the white space keeps it as it is inside a text; its own token is dropped.
        texts = ["x" + run.decode() for run in runs]
        a = [np.array(x.ids[1:], np.int64) for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        return list(zip(a, [np.array(x[1:], np.int64) for x in self.b.encode(texts, num_threads=1)]))

    def _learn(self, segments: list[bytes]) -> None:
        """Encodes new segments. Those that begin with white space and don't end with it may follow one another."""
        inner = [s[0] in b" \n" and not SPACE[s[-1]] for s in segments]
        alone = [i for i, ok in enumerate(inner) if not ok]
        others = [i for i, ok in enumerate(inner) if ok]
        runs = [others[k : k + RUN] for k in range(0, len(others), RUN)] + [[i] for i in alone]
        order, parts = [], []
        while runs:
            again = []
            for run, (a, b) in zip(runs, self._encode([b"".join(segments[i] for i in run) for run in runs])):
                whole = np.frombuffer(b"".join(segments[i] for i in run), np.uint8)
                same = all(np.array_equal(kind.take(ids)[0], whole) for kind, ids in zip(self.tokens, (a, b)))
                if not same and len(run) > 1:
                    again += [[i] for i in run]
                    continue
                order += run
                parts.append((np.array([len(segments[i]) for i in run]), a if same else a[:0], b if same else b[:0]))
            runs = again
        # What was found follows the order of encoding; rows must follow that of the segments.
        found = [self._aligned(*part) for part in parts]
        place = np.argsort(np.array(order))
        for held, k in ((self.counts, 0), (self.pairs, 1), (self.times, 2), (self.groups, 3)):
            made = Ragged(held.values.dtype)
            for part in found:
                made.add(*part[k])
            held.add(*made.take(place))

    def _aligned(self, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For consecutive segments of the given sizes: counts, links, how often each occurs, and the groups as text."""
        n = len(sizes)
        ends = [np.cumsum(np.diff(kind.ends[: kind.rows + 1])[ids]) for kind, ids in zip(self.tokens, (a, b))]
        cuts = np.intersect1d(*ends, assume_unique=True)
        segment = np.searchsorted(np.cumsum(sizes), cuts)
        group_a, group_b = (np.searchsorted(cuts, e) for e in ends)
        n_a, n_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        totals = [np.bincount(segment, x, n).astype(np.int64) for x in (n_a, n_b, np.ones(len(cuts)), n_a * n_b)]
        good = np.full(n, len(cuts) > 0, np.int64)
        # Links: each distinct id of one kind in a group with each one of the other.
        one, one_times = np.unique(group_a << 32 | a, return_counts=True)
        two, two_times = np.unique(group_b << 32 | b, return_counts=True)
        first = np.searchsorted(two >> 32, np.arange(len(cuts) + 1))
        partners = np.diff(first)[one >> 32]
        left, right = np.repeat(np.arange(len(one)), partners), ragged(first[one >> 32], partners)
        links = ((one[left] & 0xFFFFFFFF) * PAIR + (two[right] & 0xFFFFFFFF)).astype(np.uint32)
        n_links = np.bincount(segment[one[left] >> 32], minlength=n)
        # Text: ids with commas, a bar after a group's first kind, a semicolon after the group.
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        text, length = self.decimals.take(np.concatenate([a, b])[order])
        stop = np.cumsum(length)
        last = np.cumsum(np.stack([n_a, n_b], 1).ravel()) - 1
        text[stop[last[0::2]] - 1], text[stop[last[1::2]] - 1] = ord("|"), ord(";")
        sizes_of_text = np.bincount(np.repeat(segment, n_a + n_b), length, n).astype(np.int64)
        return [
            (np.stack([*totals, good], 1).ravel(), np.full(n, 5)),
            (links, n_links),
            (one_times[left] * two_times[right], n_links),
            (text, sizes_of_text),
        ]

    def segments(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the segments of all texts, each taken with a blank before it, and
        where each text's segments start and end. An empty text has none."""
        held = sum(x.values.nbytes for x in (self.counts, self.pairs, self.times, self.groups))
        if len(self.known.number) > KEPT_SEGMENTS or held > KEPT_BYTES:
            self._forget()
        sizes = np.diff(texts.offsets)
        full = np.flatnonzero(sizes)
        data = np.insert(texts.data, texts.offsets[:-1][full], 32)
        begins = texts.offsets[:-1][full] + np.arange(len(full))
        opens = np.zeros(len(data), bool)
        opens[1:] = self._opens(data)
        opens[begins] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        raw = data.tobytes()

        def learn(places: np.ndarray) -> None:
            self._learn([raw[x:y] for x, y in zip(starts[places].tolist(), ends[places].tolist())])

        numbers = self.known.numbers(mixed(span_hashes(prefix_hashes(BYTE_VALUES[data]), starts, ends)), learn)
        edges = np.full(len(texts) + 1, len(starts))
        edges[:-1] = np.searchsorted(starts, texts.offsets[:-1] + np.cumsum(sizes > 0) - (sizes > 0))
        return numbers, edges

    def _opens(self, data: np.ndarray) -> np.ndarray:
        """Whether a segment starts after each byte but the last. Characters beyond ASCII that may
        be white space are told by their last two bytes; text stays together there."""
        before, after = data[:-1], data[1:]
        unsure = np.zeros(len(before), bool)
        unsure[1:] = (before[1:] >= 0x80) & np.isin(before[:-1], (0xC2, 0x80, 0x81, 0x9A))
        return ((after == 32) | (after == 10)) & ~SPACE[before] & ~unsure | letter_bytes(data)[:-1] & self.stops[after]

    def totals(self, numbers: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Each text's tokens of both kinds, groups and links. They are zero where a segment's bytes didn't come back."""
        of_segment = self.counts.take(numbers)[0].reshape(-1, 5)
        sums = np.diff(np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(of_segment, 0)])[edges], axis=0)
        sums[sums[:, 4] < np.diff(edges)] = 0
        return sums[:, :4]

    def digest(self, numbers: np.ndarray) -> str:
        """The SHA-256 of the groups of a text, without the last semicolon."""
        out = hashlib.sha256()
        for k in range(0, len(numbers), _STEP):
            text = self.groups.take(numbers[k : k + _STEP])[0]
            out.update(text[: len(text) - (k + _STEP >= len(numbers))].tobytes())
        return out.hexdigest()


@lru_cache(maxsize=1)
def aligned_vocabularies(definition: str, model: bytes) -> AlignedVocabularies:
    return AlignedVocabularies(definition, model)
