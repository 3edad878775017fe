"""Removal of repeated passages by fixed-block anchors.

A word goes if 35 consecutive words that cover it also start anywhere else, in
another text or in the same one.

Texts are cut into reference blocks of 18 words that don't overlap. Any 35 words
hold one whole block of their text. So if they repeat, a rolling window of 18
words finds that block at the other place. The index of blocks is probed with every
rolling window of the stretches that can repeat at all: those around short runs
of words, chosen by content, that occur more than once. Where a block is hit, it is
extended: the 35-word windows around it are compared as a whole, and those that
repeat join to maximal passages.

Words are compared unchanged and may be apart by any white space. Null and blank texts have no
words. Passages never cross documents and are judged on the input. Repeated rows
are copies of one another, so all of a repeated text of 35 words or more goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import tables
from tablefeed.llm.repeats import answered, covered, members, sampled_windows, seen_elsewhere, text_blocks, text_key
from tablefeed.llm.texts import Words, mixed, prefix_hashes, single_spaced, slices, span_hashes, with_text_columns

PASSAGE_WORDS = 35
#: Any passage holds a whole block: 2 * 18 - 1 = 35.
BLOCK_WORDS = (PASSAGE_WORDS + 1) // 2
#: Bytes of a word with its blank, on average.
WORD_BYTES = 6
#: Length of the runs that tell which stretches can repeat.
RUN_WORDS = 12


def shared_runs(docs: DataFrame) -> DataFrame:
    """For each text (``key``) the ``places`` of its chosen runs that occur elsewhere too."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                words = texts.words()
                values = words.hashes()
                _, chosen = sampled_windows(values, words.rows, PASSAGE_WORDS, RUN_WORDS)
                chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])] if len(chosen) else chosen
                row = np.searchsorted(words.rows, chosen, "right") - 1
                run = mixed(span_hashes(prefix_hashes(values), chosen, chosen + RUN_WORDS)).view(np.int64)
                places = pa.array((chosen - words.rows[row]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(row)), places, pa.array(run)], names=["key", "place", "run"])

    runs = docs.select(text_key().alias("key"), "text").mapInArrow(choose, "key long, place int, run long")
    # Copies of a text have the same places and don't count as different ones.
    spot = F.xxhash64("key", "place")
    shared = runs.groupBy("run").agg(F.min(spot).alias("low"), F.max(spot).alias("high")).where("low < high").select("run")
    # Written first, so that Spark can split the places of a very common run in the join.
    return runs.join(tables.saved(shared, "shared-runs"), "run", "left_semi").groupBy("key").agg(F.collect_set("place").alias("places"))


class _Stretches:
    """The words of a block of texts and the passages in it that can repeat."""

    def __init__(self, texts: pa.Scalar):
        self.held, raw = members(texts)
        self.words: Words = single_spaced(raw).words()
        values = self.words.hashes()
        self.prefixes = prefix_hashes(values)
        rows = self.words.rows
        starts, chosen = sampled_windows(values, rows, PASSAGE_WORDS, RUN_WORDS)
        places = self.held.field("places")
        stays = np.zeros(len(values) + 1, bool)
        stays[places.flatten().to_numpy() + np.repeat(rows[:-1], places.value_lengths().to_numpy())] = True
        self.passages = starts[stays[chosen]]
        # Every rolling window within these passages, and whether it is a reference block.
        self.probes = np.flatnonzero(covered(self.passages, PASSAGE_WORDS - BLOCK_WORDS + 1, len(values)))
        row = np.searchsorted(rows, self.probes, "right") - 1
        self.is_block = (self.probes - rows[row]) % BLOCK_WORDS == 0

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        return mixed(span_hashes(self.prefixes, starts, starts + size))

    def extended(self, hits: pa.Scalar) -> np.ndarray:
        """The passages around the reference blocks that were hit elsewhere."""
        hit = answered(self.hashes(self.probes, BLOCK_WORDS), hits) & self.is_block
        near = np.concatenate([[0], np.cumsum(np.bincount(self.probes[hit], minlength=len(self.prefixes)))])
        return self.passages[near[self.passages + PASSAGE_WORDS - BLOCK_WORDS + 1] > near[self.passages]]


def cut_texts(docs: DataFrame) -> DataFrame:
    """For each distinct text that may hold repeated passages: its ``key``,
    ``n_removed`` words, and the words that are left, ``kept``, joined by blanks."""

    def probe(block: dict) -> tuple[np.ndarray, np.ndarray]:
        found = _Stretches(block["texts"])
        return found.hashes(found.probes, BLOCK_WORDS), found.is_block

    def extend(block: dict) -> tuple[np.ndarray, np.ndarray]:
        found = _Stretches(block["texts"])
        hashes = found.hashes(found.extended(block["hits"]), PASSAGE_WORDS)
        return hashes, np.ones(len(hashes), bool)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, hits, seen in zip(*(batch.column(c) for c in ("texts", "hits", "seen"))):
                found = _Stretches(texts)
                passages = found.extended(hits)
                repeated = passages[answered(found.hashes(passages, PASSAGE_WORDS), seen)]
                words = found.words
                gone = covered(repeated, PASSAGE_WORDS, len(words.starts))
                data, offsets = words.texts.data, words.texts.offsets
                # A word goes with the blank before it; a blank left at a text's start goes last.
                blank = ~np.isin(words.starts, offsets)
                change = np.bincount((words.starts - blank)[gone], minlength=len(data) + 1) - np.bincount(words.ends[gone], minlength=len(data) + 1)
                stays = np.cumsum(change)[: len(data)] <= 0
                kept = [data[a:b][stays[a:b]].tobytes().lstrip(b" ") for a, b in zip(offsets, offsets[1:])]
                n_gone = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.rows])
                yield pa.RecordBatch.from_arrays([found.held.field("key"), pa.array(n_gone), pa.array(kept, pa.binary())], names=["key", "n_removed", "kept"])

    blocks = text_blocks(docs, shared_runs(docs))
    blocks = tables.saved(seen_elsewhere(blocks, probe, "hits", WORD_BYTES), "hit-blocks")
    return seen_elsewhere(blocks, extend, "seen", WORD_BYTES).select("texts", "hits", "seen").mapInArrow(cut, "key long, n_removed long, kept binary")


def cut_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, how many were removed, and a digest of the rest."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    cut = tables.saved(cut_texts(docs).select("key", "n_removed", F.sha2("kept", 256).alias("sha")), "cut-passages")

    def digest(texts) -> list:
        plain = single_spaced(texts)
        whole = [hashlib.sha256(plain.data[a:b].tobytes()).hexdigest() for a, b in zip(plain.offsets, plain.offsets[1:])]
        return [np.diff(texts.words().rows), whole]

    own = with_text_columns(docs.withColumn("key", text_key()), "n_words long, whole string", digest)
    copied = docs.groupBy(text_key().alias("key")).agg(F.count("*").alias("copies"))
    fates = copied.join(cut, "key", "left").where("copies > 1 or n_removed > 0")
    gone = (F.col("copies") > 1) & (F.col("n_words") >= PASSAGE_WORDS)
    return own.join(fates, "key", "left").select(
        "doc_id",
        "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, hashlib.sha256(b"").hexdigest()).otherwise(F.coalesce("sha", "whole")).alias("kept_sha256"),
    )
