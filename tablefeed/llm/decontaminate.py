"""Benchmark decontamination: documents that hold a test item, give or take a
few edits.

An item may differ from its occurrence by an edit distance of up to a
sixteenth of its length. Cut into one piece more than that budget, it must have at
least one piece that occurs unchanged (pigeonhole). A rolling hash finds exact
piece hits in every document; around each hit, Myers' bit-parallel algorithm
computes the true distance.

Texts are compared as UTF-8 bytes, A-Z in lower case, each run of white space as
one blank. Items that are null or blank match nothing; repeated items match
alike. An item shorter than 16 bytes must occur exactly, and not inside a longer word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.llm import tables
from tablefeed.llm.texts import Texts, byte_prefix_hashes, mixed, normalized, slices, span_hashes

#: One edit is allowed for so many bytes of an item.
BYTES_PER_EDIT = 16
#: Items are matched in blocks of about so many bytes, one pass over the documents each.
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 21
#: Bytes of letters and digits; those of characters beyond ASCII count as letters.
_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def edit_distance(pattern: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any substring of
    ``text``, and where that substring ends (Myers 1999, whole columns as integers)."""
    masks: dict[int, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best, at = score, 0
    for j, c in enumerate(text, 1):
        match = masks.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | (~(diagonal | up) & full), up & diagonal
        score += bool(right & top) - bool(left & top)
        right, left = (right << 1) & full, (left << 1) & full
        up, down = left | (~(diagonal | right) & full), right & diagonal
        if score < best:
            best, at = score, j
    return best, at


class Pieces:
    """The pieces of a block of items, ready to be looked up by hash."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = items
        cut = []
        for i, (_, item) in enumerate(items):
            n = len(item) // BYTES_PER_EDIT + 1
            edges = [len(item) * k // n for k in range(n + 1)]
            cut += [(i, a, b) for a, b in zip(edges, edges[1:])]
        self.item, self.start, self.end = np.array(cut, np.int64).reshape(-1, 3).T
        data, offsets = Texts.from_list([x for _, x in items]).data, np.cumsum([0, *[len(x) for _, x in items]])
        prefixes = byte_prefix_hashes(data)
        size = self.end - self.start
        #: Pieces are looked up by their first bytes, as many as the shortest piece of their length class has.
        self.width = np.where(size >= 12, 12, size)
        self.order, self.keys, self.filters = {}, {}, {}
        for w in np.unique(self.width):
            own = np.flatnonzero(self.width == w)
            at = offsets[self.item[own]] + self.start[own]
            keys = mixed(span_hashes(prefixes, at, at + w))
            order = np.argsort(keys, kind="stable")
            self.order[int(w)], self.keys[int(w)] = own[order], keys[order]
            self.filters[int(w)] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[int(w)][keys >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, texts: Texts) -> Iterator[tuple[int, int, int]]:
        """(row, item, where the item would start) for each exact piece hit."""
        prefixes = byte_prefix_hashes(texts.data)
        for w, keys in self.keys.items():
            if len(texts.data) < w:
                continue
            starts = np.arange(len(texts.data) - w + 1)
            h = mixed(span_hashes(prefixes, starts, starts + w))
            at = np.flatnonzero(self.filters[w][h >> np.uint64(64 - _FILTER_BITS)])
            low, high = np.searchsorted(keys, h[at]), np.searchsorted(keys, h[at], "right")
            for p, a, b in zip(at[high > low], low[high > low], high[high > low]):
                row = int(np.searchsorted(texts.offsets, p, "right")) - 1
                for piece in self.order[w][a:b]:
                    start, end = self.start[piece], self.end[piece]
                    want = self.items[self.item[piece]][1][start:end]
                    if p + len(want) <= texts.offsets[row + 1] and texts.data[p : p + len(want)].tobytes() == want:
                        yield row, int(self.item[piece]), int(p - start)

    def matches(self, texts: Texts) -> Iterator[tuple[int, int, int]]:
        """(row, item, distance) for each item that a text holds within its budget."""
        places = defaultdict(set)
        for row, item, start in self.hits(texts):
            places[row, item].add(start)
        for (row, item), starts in places.items():
            text = self.items[item][1]
            budget = len(text) // BYTES_PER_EDIT
            begin, end = int(texts.offsets[row]), int(texts.offsets[row + 1])
            if not budget:
                # Each start is an exact occurrence already.
                if any(_stands_alone(texts.data, start, start + len(text), begin, end) for start in starts):
                    yield row, item, 0
                continue
            best, done = budget + 1, min(starts) - budget
            for start in sorted(starts):
                if start - budget < done:  # lies in the stretch just searched
                    continue
                # Wide enough for all starts up to two budgets further on.
                done = start + budget
                stretch = texts.data[max(begin, start - budget) : min(end, start + len(text) + 3 * budget)]
                best = min(best, edit_distance(text, stretch.tobytes())[0])
            if best <= budget:
                yield row, item, best


def _stands_alone(data: np.ndarray, start: int, stop: int, begin: int, end: int) -> bool:
    """Whether ``data[start:stop]`` is no part of a longer word of the text from ``begin`` to ``end``."""
    joined_before = start > begin and _WORD[data[start - 1]] and _WORD[data[start]]
    joined_after = stop < end and _WORD[data[stop - 1]] and _WORD[data[stop]]
    return not (joined_before or joined_after)


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    items = items.select("item_id", "text").where(F.trim("text") != "").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES)
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        texts = normalized(Texts.from_list([r.text.encode() for r in rows]))
        held = [(r.item_id, texts.data[a:b].tobytes()) for r, a, b in zip(rows, texts.offsets, texts.offsets[1:])]
        yield sorted((x for x in held if x[1]), key=lambda x: (x[0] is not None, x))


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` and item that it holds: ``doc_id``,
    ``item_id`` and the edit ``distance``."""
    schema = T.StructType([docs.select("doc_id").schema[0], items.select("item_id").schema[0], T.StructField("distance", T.LongType())])
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(items):
        out = out.union(_matched(docs, Pieces(block), schema))
    return out


def _matched(docs: DataFrame, pieces: Pieces, schema: T.StructType) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                found = list(shared.value.matches(normalized(texts)))
                if found:
                    rows, items, distances = zip(*found)
                    ids = pa.array([shared.value.items[i][0] for i in items])
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), ids, pa.array(distances, pa.int64())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return contaminated(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that hold no benchmark item. A row is told by its id and its
    text, so clean rows stay whose id is null or that of a row with an item."""
    keyed = docs.select(F.struct(F.col("doc_id").alias("__id"), F.xxhash64("text").alias("__hash")).alias("doc_id"), "text")
    leaks = tables.saved(contaminated(keyed, tables.read(spark, root, "benchmark")).select("doc_id.*").distinct(), "leaks")
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left_anti")
