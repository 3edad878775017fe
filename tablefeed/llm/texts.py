"""Texts of an Arrow batch as one byte array, and the array steps on it that
the corpus operators share: words, rolling hashes, columns computed per row.

Texts are UTF-8 bytes. A word is a run of bytes other than blank, tab, line
feed, vertical tab, form feed and carriage return. A null text counts as
empty everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handled at once; array steps take about 60 times as much.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 2048

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: A random odd number for each byte.
BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


class Texts:
    """The texts of some rows: ``data`` holds their bytes one after another,
    row ``i`` has ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = pc.fill_null(column, "").cast(pa.large_string())
        n = len(column)
        if not n:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
        raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
        return cls(raw, at - at[0])

    @classmethod
    def from_list(cls, values: list[bytes]) -> Texts:
        lengths = np.fromiter(map(len, values), np.int64, len(values))
        return cls(np.frombuffer(b"".join(values), np.uint8), np.concatenate([[0], np.cumsum(lengths)]))

    def lowered(self) -> Texts:
        return Texts(LOWER[self.data], self.offsets)

    def words(self) -> Words:
        """Where each word starts and ends, and how many each row has."""
        n = len(self.data)
        inside = np.zeros(n + 1, bool)
        np.logical_not(SPACE[self.data], out=inside[:n])
        first = np.zeros(n + 1, bool)
        first[self.offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | first[1:]
        ends = inside[:-1] & (~inside[1:] | first[1:])
        starts = np.flatnonzero(starts)
        return Words(self, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets))


class Words:
    """Words of :class:`Texts`; row ``i`` has those from ``rows[i]`` up to
    ``rows[i + 1]``."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray):
        self.texts, self.starts, self.ends, self.rows = texts, starts, ends, rows

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return mixed(span_hashes(prefix_hashes(BYTE_VALUES[self.texts.data]), self.starts, self.ends))


def single_spaced(texts: Texts) -> Texts:
    """Each text's words with one blank between them."""
    words = texts.words()
    if not len(words.starts):
        return Texts(np.zeros(0, np.uint8), np.zeros_like(texts.offsets))
    keep = ~SPACE[texts.data]
    # The byte before each word but a text's first becomes the blank.
    first = np.zeros(len(words.starts), bool)
    first[words.rows[:-1][np.diff(words.rows) > 0]] = True
    blanks = words.starts[~first] - 1
    keep[blanks] = True
    data = texts.data.copy()
    data[blanks] = 32
    return Texts(data[keep], np.concatenate([[0], np.cumsum(keep)])[texts.offsets])


def normalized(texts: Texts) -> Texts:
    """A-Z in lower case, white space runs as one blank, none at either end."""
    return single_spaced(texts.lowered())


@lru_cache(maxsize=4)
def _powers(size: int, inverse: bool) -> np.ndarray:
    out = np.full(size, pow(_BASE, -1, 2**64) if inverse else _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers_to(n: int, inverse: bool = False) -> np.ndarray:
    return _powers(1 << max(16, int(n).bit_length()), inverse)


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix of ``values``, modulo 2**64."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_to(len(values))[: len(values)], out=out[1:])
    return out


def byte_prefix_hashes(data: np.ndarray) -> np.ndarray:
    return prefix_hashes(BYTE_VALUES[data])


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[starts, ends)``: equal spans have equal hashes
    wherever they stand."""
    return (prefixes[ends] - prefixes[starts]) * _powers_to(len(prefixes), True)[starts]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit hashes over all of their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def window_hashes(values: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of every window of ``size`` consecutive values that
    lies within one row."""
    n = np.maximum(np.diff(rows) - size + 1, 0)
    starts = ragged(rows[:-1], n)
    return starts, mixed(span_hashes(prefix_hashes(values), starts, starts + size))


def ragged(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``firsts[i], firsts[i] + 1, ...`` for ``counts[i]`` numbers each."""
    total = int(counts.sum())
    shift = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(firsts - shift, counts)


def slices(batch: pa.RecordBatch | pa.Table, text: str) -> Iterator[tuple[pa.RecordBatch | pa.Table, Texts]]:
    """The batch in pieces of bounded size, never splitting a row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(total, total[at] + SLICE_BYTES, "right")) - 1
        end = min(max(end, at + 1), at + SLICE_ROWS, batch.num_rows)
        part = batch.slice(at, end - at)
        yield part, Texts.of(part.column(text))
        at = end


def with_text_columns(docs: DataFrame, schema: str, compute: Callable[[Texts], list], text: str = "text") -> DataFrame:
    """``docs`` with further columns that follow from the text alone. A column
    of ``docs`` whose name, in any case, is among the new ones is replaced."""
    new = T.StructType.fromDDL(schema)
    taken = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in taken]
    given = docs.select(*[F.col(f"`{f.name}`") for f in kept])
    source = text
    if text not in given.columns:  # a text that is kept goes to Python once
        source = "__text"
        given = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text}`").alias(source))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, source):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(texts)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *made], names=[*part.schema.names[: len(kept)], *new.names])

    return given.mapInArrow(run, T.StructType([*kept, *new]))
