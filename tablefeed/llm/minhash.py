"""Document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once. The leading bits of the hash choose one of
:data:`BINS` bins, and a bin keeps the least of the rest. An empty bin copies the
value of a filled one, found by a hash of the bin and the attempt (optimal
densification, Shrivastava 2017). Only the lowest four bits of each value are
stored. The share of equal values of two fingerprints, corrected for the
sixteenth that agrees by chance, estimates how alike the shingle sets are
(their Jaccard index).

With fewer words than five, all of them are one shingle. Texts without a word
have an empty set and the fingerprint zero. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import tables
from tablefeed.llm.texts import Texts, mixed, ragged, slices, span_hashes, prefix_hashes

SHINGLE_WORDS = 5
BINS = 512
_BIN_BITS = 9
#: Number of stored bits of a bin.
BITS = 4


def signatures(texts: Texts) -> np.ndarray:
    """The low bits of each text's bins, one row per text."""
    words = texts.words()
    n_words = np.diff(words.rows)
    n = np.where(n_words, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    starts = ragged(words.rows[:-1], n)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), n)
    ends = np.minimum(starts + SHINGLE_WORDS, np.repeat(words.rows[1:], n))
    hashes = mixed(span_hashes(prefix_hashes(words.hashes()), starts, ends))
    # Sorted by text, bin and value, the first of each bin is its least value.
    keys = np.sort(row << np.uint64(52) | hashes >> np.uint64(12))
    value_bits = np.uint64(52 - _BIN_BITS)
    place = keys >> value_bits
    least = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(keys) else np.zeros(0, np.int64)
    out = np.zeros(len(texts) * BINS, np.uint8)
    filled = np.zeros(len(texts) * BINS, bool)
    out[place[least]] = (keys[least] & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    filled[place[least]] = True
    out, filled = out.reshape(-1, BINS), filled.reshape(-1, BINS)
    rows, bins = np.nonzero(~filled & (n > 0)[:, None])
    attempt = 0
    while len(rows):
        attempt += 1
        other = (mixed((bins.astype(np.uint64) << np.uint64(32)) + np.uint64(attempt)) >> np.uint64(64 - _BIN_BITS)).astype(np.int64)
        hit = filled[rows, other]
        out[rows[hit], bins[hit]] = out[rows[hit], other[hit]]
        rows, bins = rows[~hit], bins[~hit]
    return out


def packed(values: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, one digit per bin."""
    both = values[:, ::2] << BITS | values[:, 1::2]
    return [x.tobytes().hex() for x in both]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated Jaccard index of fingerprints, row by row."""
    chance = 1 / (1 << BITS)
    return np.clip(((a == b).mean(1) - chance) / (1 - chance), 0, 1)


def with_next(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``) dealt over partitions so that
    each can be compared with the one after it, in ascending order of
    ``doc_id``, nulls first, then ``text``.

    Rows lie in ranges of ids that start at ids which occur. The rows at a
    range's start also go to the range before it, and those with the least id go
    to the last range, marked by ``after``. Within a partition rows are sorted by
    ``part``, ``after``, ``doc_id`` and ``text``."""
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 20 * parts) if parts > 1 else F.array()
    told = docs.agg(cuts.alias("cuts"), F.min("doc_id").alias("least"), F.count_if(F.col("doc_id").isNull()).alias("nulls")).first()
    starts = np.array(sorted({x for x in told.cuts or [] if x != told.least or told.nulls}), np.int64)
    first = None if told.nulls else told.least

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, none = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False)
            part = np.where(none, 0, np.searchsorted(starts, ids, "right"))
            begins = np.flatnonzero(~none & np.isin(ids, starts))
            least = np.flatnonzero(none if first is None else ~none & (ids == first))
            for rows, to, after in ((None, part, 0), (begins, part[begins] - 1, 1), (least, np.full(len(least), len(starts)), 2)):
                if rows is None or len(rows):
                    own = batch if rows is None else batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), pa.array(np.full(len(to), after), pa.int32()), *own.columns], names=["part", "after", "doc_id", "text"])

    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(deal, "part int, after int, doc_id long, text string")
    return dealt.repartition("part").sortWithinPartitions("part", "after", "doc_id", "text")


def _edited(text: str, following: str) -> str:
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, whose last quarter is
    replaced by the start of the next document, and how alike the fingerprints
    of text, edited text and next text are."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part, _ in slices(batch, "text"):
                rows = pa.Table.from_batches([part] if held is None else [held, part])
                held = part.slice(part.num_rows - 1)
                yield from _compared(rows)

    def _compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        part, after = (rows.column(c).to_numpy() for c in ("part", "after"))
        own = np.flatnonzero((after[:-1] == 0) & (part[:-1] == part[1:]))
        if not len(own):
            return
        texts = [x or "" for x in rows.column("text").to_pylist()]
        edited = [_edited(texts[i], texts[i + 1]).encode() for i in own]
        prints = signatures(Texts.from_list([x.encode() for x in texts]))
        changed = signatures(Texts.from_list(edited))
        columns = {
            "doc_id": rows.column("doc_id").combine_chunks().take(pa.array(own)),
            "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in edited]),
            "fingerprint": pa.array(packed(prints[own])),
            "edited_fingerprint": pa.array(packed(changed)),
            "near_edited": pa.array(likeness(prints[own], changed)),
            "near_next": pa.array(likeness(prints[own], prints[own + 1])),
        }
        yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs).mapInArrow(compare, schema)


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, compared with those of its edited text and
    of the next document."""
    return compare_with_next(tables.read(spark, root, "documents"))
