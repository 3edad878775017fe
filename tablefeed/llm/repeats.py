"""What the two operators that cut repeated passages share.

Both remove every unit (byte or word) that lies in a window of fixed length whose
content also starts elsewhere. The result for a text depends on the text alone,
so copies of a text are worked out once.

:func:`sampled_windows` chooses positions by content, so that equal windows hold
a chosen position at the same place. :func:`text_blocks` gathers distinct
texts in blocks of bounded size. :func:`seen_elsewhere` tells for each key of a
block whether it occurs more than once over all blocks; keys travel as packed
arrays, one per block and range of keys, and the answers as bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.llm import tables
from tablefeed.llm.texts import Texts, mixed, prefix_hashes, ragged, span_hashes

#: Bytes of text in a block, on average.
BLOCK_BYTES = 1 << 20
#: Keys in a range, on average.
RANGE_KEYS = 1 << 20

_PLACE = np.uint64((1 << 30) - 1)


def text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def sampled_windows(values: np.ndarray, rows: np.ndarray, window: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The start of every window of ``window`` values within a row, and the
    position chosen for it: the start of the run of ``span`` values with the least
    hash in the window, the first if several are equal."""
    starts = ragged(rows[:-1], np.maximum(np.diff(rows) - window + 1, 0))
    if not len(starts):
        return starts, starts
    n, w = len(values) - span + 1, window - span + 1
    at = np.arange(n)
    rank = np.full(-(-n // w) * w, np.iinfo(np.uint64).max)
    rank[:n] = mixed(span_hashes(prefix_hashes(values), at, at + span)) & ~_PLACE | at.astype(np.uint64)
    rank = rank.reshape(-1, w)
    # Each run of w positions is the end of one row of `rank` and the start of the next.
    before = np.minimum.accumulate(rank, axis=1).ravel()
    after = np.minimum.accumulate(rank[:, ::-1], axis=1)[:, ::-1].ravel()
    return starts, (np.minimum(after[starts], before[starts + w - 1]) & _PLACE).astype(np.int64)


def text_blocks(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The distinct texts whose key is in ``wanted`` (``key`` and further
    columns), gathered as ``block``, numbered from 0, and ``texts``, a list of structs."""
    keyed = docs.select(text_key().alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # One row speaks for all copies of a text.
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("first"))
    chosen = keyed.join(wanted.join(first, "key"), "key").where(F.col("doc_id").eqNullSafe(F.col("first"))).drop("doc_id", "first")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = F.pmod("key", F.lit(max(1, size // BLOCK_BYTES))).alias("block")
    gathered = chosen.groupBy(blocks).agg(F.collect_list(F.struct(*chosen.columns)).alias("texts"))
    return tables.saved_by(gathered, "text-blocks", "block")


def members(texts: pa.Scalar) -> tuple[pa.StructArray, Texts]:
    """The structs of a block, each key once, and their texts."""
    held = texts.values
    _, once = np.unique(held.field("key").to_numpy(), return_index=True)
    held = held.take(pa.array(once))
    return held, Texts.of(held.field("text"))


def seen_elsewhere(blocks: DataFrame, keys: Callable[[dict], tuple[np.ndarray, np.ndarray]], name: str, key_bytes: int = 1) -> DataFrame:
    """``blocks`` with the column ``name``: bits that tell for the distinct
    keys of a block, in ascending order, whether the key occurs more than once in all
    blocks and at least one occurrence is marked.

    ``keys`` gets a block's columns and returns 64-bit keys and their marks, about
    one for each ``key_bytes`` bytes of text."""
    size = blocks.agg(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda n, t: n + F.octet_length(t["text"])))).first()[0] or 0
    ranges = np.uint64(max(1, size // (key_bytes * RANGE_KEYS)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found, marks = keys({c: batch.column(c)[i] for c in batch.schema.names})
                order = np.argsort(found, kind="stable")
                found, marks = found[order], marks[order]
                first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
                own = found[first]
                more = np.diff(np.append(first, len(found))) > 1
                marked = np.logical_or.reduceat(marks, first) if len(first) else marks
                part = ((own >> np.uint64(32)) * ranges >> np.uint64(32)).astype(np.int32)
                cut = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else np.zeros(0, np.int64)
                spans = list(zip(cut, np.append(cut[1:], len(part))))
                if spans:
                    columns = [
                        pa.array(part[cut]),
                        pa.array([batch.column("block")[i].as_py()] * len(spans), pa.int64()),
                        pa.array([own[a:b].tobytes() for a, b in spans], pa.binary()),
                        pa.array([(more[a:b] + 2 * marked[a:b]).astype(np.uint8).tobytes() for a, b in spans], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "keys", "flags"])

    def match(rows: pa.Table) -> pa.Table:
        held = [np.frombuffer(x, np.uint64) for x in rows.column("keys").to_pylist()]
        flags = np.concatenate([np.frombuffer(x, np.uint8) for x in rows.column("flags").to_pylist()])
        together = np.concatenate(held)
        order = np.argsort(together, kind="stable")
        ordered = together[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        count = np.diff(np.append(first, len(ordered)))
        either = np.bitwise_or.reduceat(flags[order], first)
        answer = np.empty(len(ordered), bool)
        answer[order] = np.repeat(((count > 1) | (either & 1 > 0)) & (either & 2 > 0), count)
        edges = np.cumsum([0, *map(len, held)])
        bits = [answer[a:b].tobytes() for a, b in zip(edges, edges[1:])]
        packed = [np.packbits(np.frombuffer(x, bool)).tobytes() for x in bits]
        return pa.table({"block": rows.column("block"), "part": rows.column("part"), "n": pa.array([len(x) for x in bits], pa.int32()), "bits": pa.array(packed, pa.binary())})

    sent = blocks.mapInArrow(send, "part int, block long, keys binary, flags binary")
    answers = sent.groupBy("part").applyInArrow(match, "block long, part int, n int, bits binary")
    by_block = answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "n", "bits"))).alias(name))
    return blocks.join(by_block, "block", "left")


def answered(found: np.ndarray, answers: pa.Scalar) -> np.ndarray:
    """The answers of :func:`seen_elsewhere` for the keys that were given to it."""
    if not len(found):
        return np.zeros(0, bool)
    parts = [np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=x["n"]) for x in answers.as_py()]
    own, place = np.unique(found, return_inverse=True)
    bits = np.concatenate(parts).astype(bool)
    assert len(bits) == len(own)
    return bits[place]


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` units lie in a window of ``size`` that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=total + size + 1) - np.bincount(starts + size, minlength=total + size + 1)
    return np.cumsum(change[:total]) > 0


def runs(mask: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many runs of true values each row has."""
    begin = mask.copy()
    first = np.zeros(len(mask) + 1, bool)
    first[rows] = True
    begin[1:] &= ~mask[:-1] | first[1 : len(mask)]
    return np.diff(np.concatenate([[0], np.cumsum(begin)])[rows])
