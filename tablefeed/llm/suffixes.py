"""Removal of repeated byte strings by distributed prefix doubling.

A byte goes if a string of 400 bytes that covers it also starts anywhere else,
in another text or in the same one.

Suffixes are ranked by ever longer prefixes. The rank of a position for a length
stands for the bytes that follow it; the rank for twice the length comes from the
pair of ranks at the position and at the offset of one length. Equal pairs get
equal ranks, and positions whose rank is unique leave. Ranks up to 128 bytes are
kept only for positions chosen by content: each string of 400 bytes holds one, at
the same place wherever the string occurs. In the last round every position whose
chosen position is still in takes part, with its 400 bytes.

Texts are UTF-8 bytes, matches never cross documents, and strings are judged on
the input. Null and empty texts have nothing to remove. Repeated rows are
copies of one another, so all of a repeated text of 400 bytes or more goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import tables
from tablefeed.llm.repeats import answered, covered, members, runs, sampled_windows, seen_elsewhere, text_blocks, text_key
from tablefeed.llm.texts import BYTE_VALUES, mixed, prefix_hashes, slices, span_hashes

MATCH_BYTES = 400
#: Ranks cover 32 bytes at first, then 64, then 128.
FIRST_BYTES = 32
DOUBLINGS = 2
CHOSEN_BYTES = FIRST_BYTES << DOUBLINGS
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def chosen_positions(docs: DataFrame) -> DataFrame:
    """The chosen positions of each text: ``key`` of the text, ``place`` in it,
    the ``rank`` of its first bytes, and ``next``, the ranks at the offsets that the
    rounds will ask for."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                values = BYTE_VALUES[texts.data]
                _, chosen = sampled_windows(values, texts.offsets, MATCH_BYTES, CHOSEN_BYTES)
                chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])] if len(chosen) else chosen
                prefixes = prefix_hashes(values)
                row = np.searchsorted(texts.offsets, chosen, "right") - 1
                edges = [0, *(FIRST_BYTES << k for k in range(DOUBLINGS + 1))]
                ranks = [mixed(span_hashes(prefixes, chosen + a, chosen + b)).view(np.int64) for a, b in zip(edges, edges[1:])]
                places = pa.array((chosen - texts.offsets[row]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(row)), places, *map(pa.array, ranks)], names=["key", "place", "rank", "next0", "next1"])

    schema = "key long, place int, rank long, next0 long, next1 long"
    return docs.select(text_key().alias("key"), "text").mapInArrow(choose, schema)


def doubled(positions: DataFrame) -> DataFrame:
    """The chosen positions whose 128 bytes also start elsewhere."""
    for turn in range(DOUBLINGS + 1):
        if turn:
            positions = positions.withColumn("rank", F.xxhash64("rank", f"next{turn - 1}")).drop(f"next{turn - 1}")
        # Copies of a text have the same places and don't count as different ones.
        spot = F.xxhash64("key", "place")
        shared = positions.groupBy("rank").agg(F.min(spot).alias("low"), F.max(spot).alias("high")).where("low < high").select("rank")
        # Written first, so that Spark can split the positions of a very common rank in the join.
        positions = tables.saved(positions.join(tables.saved(shared, "shared-ranks"), "rank", "left_semi"), "ranks")
    return positions


def _windows(block: dict) -> tuple:
    """The texts of a block, and the strings of 400 bytes that may repeat: where they start, and their hashes."""
    held, texts = members(block["texts"])
    values = BYTE_VALUES[texts.data]
    starts, chosen = sampled_windows(values, texts.offsets, MATCH_BYTES, CHOSEN_BYTES)
    places = held.field("places")
    stays = np.zeros(len(values) + 1, bool)
    stays[places.flatten().to_numpy() + np.repeat(texts.offsets[:-1], places.value_lengths().to_numpy())] = True
    starts = starts[stays[chosen]]
    return held, texts, starts, mixed(span_hashes(prefix_hashes(values), starts, starts + MATCH_BYTES))


def cut_texts(docs: DataFrame) -> DataFrame:
    """For each distinct text with repeated strings that isn't itself a copy: its ``key``, ``n_removed``
    bytes, ``n_spans`` they lie in, and the text that is left, ``kept``, as binary."""
    places = doubled(chosen_positions(docs)).groupBy("key").agg(F.collect_set("place").alias("places"))
    blocks = text_blocks(docs, places)

    def keys(block: dict) -> tuple[np.ndarray, np.ndarray]:
        hashes = _windows(block)[3]
        return hashes, np.ones(len(hashes), bool)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                held, texts, starts, hashes = _windows({"texts": batch.column("texts")[i]})
                gone = covered(starts[answered(hashes, batch.column("seen")[i])], MATCH_BYTES, len(texts.data))
                n_gone = np.diff(np.concatenate([[0], np.cumsum(gone)])[texts.offsets])
                kept = [texts.data[a:b][~gone[a:b]].tobytes() for a, b in zip(texts.offsets, texts.offsets[1:])]
                columns = [held.field("key"), pa.array(n_gone), pa.array(runs(gone, texts.offsets)), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "n_removed", "n_spans", "kept"])

    return seen_elsewhere(blocks, keys, "seen").select("texts", "seen").mapInArrow(cut, "key long, n_removed long, n_spans long, kept binary")


def cut_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size, what was removed from it, and a digest of the rest."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    cut = tables.saved(cut_texts(docs).select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha")), "cut-texts")
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", text_key().alias("key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    copied = own.groupBy("key").agg(F.count("*").alias("copies"))
    fates = copied.join(cut, "key", "left").where("copies > 1 or n_removed > 0")
    gone = (F.col("copies") > 1) & (F.col("n_bytes") >= MATCH_BYTES)
    return own.join(fates, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, EMPTY_SHA256).otherwise(F.coalesce("sha", "whole")).alias("kept_sha256"),
    )
