"""How the tokens of two tokenizers correspond, over a whole corpus.

Tokens of one text are linked when they lie in the same group, the shortest stretch that
both tokenizers end at the same byte (:mod:`tablefeed.llm.aligned`). The count of a link is the
number of documents that hold it, and tells usual correspondences from chance ones.

A first pass over the texts finds the distinct links of each block of texts. A minimal perfect
hash of all distinct links gives each one a slot in a dense vector of counts; the blocks'
vectors are summed as a tree, some blocks at a time. The second pass aligns the documents
again and looks their links up: each slot also keeps its link, so that the lookup is verified.

Links are dealt into buckets by the first tokenizer's id. A bucket can't outgrow memory, since
the two vocabularies bound its links. Copies of a text are aligned once and counted as often as
they occur. Texts that are null or empty, or whose bytes a tokenizer doesn't give back, have no
tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import tables
from tablefeed.llm.aligned import PAIR, AlignedVocabularies, aligned_vocabularies
from tablefeed.llm.perfect_hash import PerfectHash, build
from tablefeed.llm.repeats import members, text_blocks, text_key
from tablefeed.llm.texts import Texts, slices
from tablefeed.llm.vocabularies import vocabulary_path

A_VOCABULARY, B_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
BUCKETS = 64
#: Blocks whose links or counts are put together at once.
FAN_IN = 64
#: What the alignment tells about a text, besides the digest of its groups.
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _numbers(value: pa.Scalar | bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(value if isinstance(value, bytes) else value.as_py(), dtype)


def _distinct(values: np.ndarray) -> np.ndarray:
    """``np.unique`` by sorting, which is the faster way for many different values."""
    values = np.sort(values)
    return values[np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])]


def _each_slice(texts: pa.Scalar, vocabularies: AlignedVocabularies) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts of a block, some at a time: their rows, segments, where those lie, and the totals."""
    held, _ = members(texts)
    for part, some in slices(pa.RecordBatch.from_struct_array(held), "text"):
        numbers, edges = vocabularies.segments(some)
        yield part, numbers, edges, vocabularies.totals(numbers, edges)


def _summed(links: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct links in ascending order, and the sum of each one's counts."""
    distinct, place = np.unique(np.concatenate([np.zeros(0, np.uint32), *links]), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate([np.zeros(0), *counts]), len(distinct)).astype(np.int64)


def _block_links(texts: pa.Scalar, vocabularies: AlignedVocabularies) -> tuple[np.ndarray, np.ndarray]:
    """The distinct links of a block, and how many documents hold each one."""
    links, counts = [], []
    for part, numbers, edges, totals in _each_slice(texts, vocabularies):
        row = np.repeat(np.arange(len(totals)), np.diff(edges))
        spot = _distinct((row << 32 | numbers)[totals[row, 0] > 0])
        found, times = vocabularies.pairs.take(spot & 0xFFFFFFFF)
        once = _distinct(np.repeat(spot >> 32, times) << 32 | found)
        copies = part.column("copies").to_numpy()
        distinct, n = _summed([(once & 0xFFFFFFFF).astype(np.uint32)], [copies[once >> 32]])
        links.append(distinct)
        counts.append(n)
    return _summed(links, counts)


def _tree(rows: DataFrame, blocks: int, combine: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """One row for each bucket: ``combine`` puts the rows of up to ``FAN_IN`` blocks together, until one is left."""
    while True:
        above = rows.withColumn("block", F.floor(F.col("block") / FAN_IN))
        rows = above.groupBy("bucket", "block").applyInArrow(combine, schema)
        blocks = -(-blocks // FAN_IN)
        if blocks <= 1:
            return rows


def _ends(rows: pa.Table) -> dict[str, pa.Array]:
    return {c: rows.column(c).combine_chunks()[:1] for c in ("bucket", "block")}


def _union(rows: pa.Table) -> pa.Table:
    links = np.unique(np.concatenate([_numbers(x, np.uint32) for x in rows.column("links").to_pylist()]))
    return pa.table({**_ends(rows), "links": pa.array([links.tobytes()], pa.binary())})


def _sum(rows: pa.Table) -> pa.Table:
    total = sum(_numbers(x, np.int64) for x in rows.column("counts").to_pylist())
    return pa.table({**_ends(rows), "counts": pa.array([total.tobytes()], pa.binary())})


def _index(rows: pa.Table) -> pa.Table:
    """The perfect hash of a bucket's links, and the links by slot."""
    links = _numbers(rows.column("links")[0], np.uint32)
    levels = build(links)
    by_slot = np.empty_like(links)
    by_slot[PerfectHash(levels).slots(links)] = links
    return pa.table({"bucket": rows.column("bucket"), "levels": pa.array([levels], pa.list_(pa.binary())), "links": pa.array([by_slot.tobytes()], pa.binary())})


def _dense(rows: pa.Table, index: pa.Table) -> pa.Table:
    """The counts of some blocks as one vector, indexed by slot."""
    slots = PerfectHash(index.column("levels")[0].as_py()).slots
    out = np.zeros(len(_numbers(index.column("links")[0], np.uint32)), np.int64)
    for links, counts in zip(rows.column("links").to_pylist(), rows.column("counts").to_pylist()):
        out[slots(_numbers(links, np.uint32))] += _numbers(counts, np.int64)
    return pa.table({"bucket": index.column("bucket"), "block": index.column("part"), "counts": pa.array([out.tobytes()], pa.binary())})


def _look_up(rows: pa.Table, index: pa.Table) -> pa.Table:
    """For each block, the count of each of its links, negative if its first token has a more frequent one."""
    held, counts = _numbers(index.column("links")[0], np.uint32), _numbers(index.column("counts")[0], np.int64)
    _, first = np.unique(held // PAIR, return_inverse=True)
    most = np.zeros(first.max() + 1, np.int64)
    np.maximum.at(most, first, counts)
    told = np.where(counts == most[first], counts, -counts)
    slots, out = PerfectHash(index.column("levels")[0].as_py()).slots, []
    for asked in rows.column("links").to_pylist():
        asked = _numbers(asked, np.uint32)
        slot = slots(asked)
        out.append(np.where(held[slot] == asked, told[slot], 0).tobytes())
    return pa.table({"block": rows.column("block"), "links": rows.column("links"), "counts": pa.array(out, pa.binary())})


def aligned_texts(docs: DataFrame, a_vocabulary: str, b_vocabulary: str) -> DataFrame:
    """For each distinct text that isn't empty: its ``key``, the columns of :data:`COUNTS`
    and ``groups_sha256``, a digest of its groups of ids.

    ``n_best`` tells how many links are the most frequent ones of their first token, and
    ``count_sum`` adds up the counts of all links. The paths are those of a definition for
    ``tokenizers`` (byte-level) and of a model for ``sentencepiece``."""
    with open(a_vocabulary, encoding="utf-8") as file:
        definition = file.read()
    with open(b_vocabulary, "rb") as file:
        model = file.read()
    copies = docs.where(F.octet_length("text") > 0).groupBy(text_key().alias("key")).agg(F.count("*").alias("copies"))
    blocks = text_blocks(docs, copies)
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = aligned_vocabularies(definition, model)
        for batch in batches:
            for block, texts in zip(batch.column("block"), batch.column("texts")):
                links, counts = _block_links(texts, vocabularies)
                bucket = links // PAIR % BUCKETS
                parts = [(k, bucket == k) for k in np.unique(bucket).tolist()]
                columns = [
                    pa.array([k for k, _ in parts], pa.int32()),
                    pa.array([block.as_py()] * len(parts), pa.int64()),
                    pa.array([links[own].tobytes() for _, own in parts], pa.binary()),
                    pa.array([counts[own].tobytes() for _, own in parts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "block", "links", "counts"])

    sent = tables.saved(blocks.mapInArrow(first_pass, "bucket int, block long, links binary, counts binary"), "links")
    union = _tree(sent.select("bucket", "block", "links"), n_blocks, _union, "bucket int, block long, links binary")
    index = tables.saved(union.groupBy("bucket").applyInArrow(_index, "bucket int, levels array<binary>, links binary"), "link-index")
    parted = sent.withColumn("part", F.floor(F.col("block") / FAN_IN)).groupBy("bucket", "part")

    def beside(held: DataFrame):
        # A copy of each bucket for every FAN_IN blocks.
        return held.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit((n_blocks - 1) // FAN_IN).cast("long")))).groupBy("bucket", "part")

    vectors = beside(index).cogroup(parted).applyInArrow(lambda own, rows: _dense(rows, own), "bucket int, block long, counts binary")
    counted = tables.saved(index.join(_tree(vectors, -(-n_blocks // FAN_IN), _sum, "bucket int, block long, counts binary").drop("block"), "bucket"), "link-counts")
    answers = parted.cogroup(beside(counted)).applyInArrow(lambda rows, own: _look_up(rows, own) if rows.num_rows else _none(), "block long, links binary, counts binary")

    def second_pass(block: pa.Table, told: pa.Table) -> pa.Table:
        links = np.concatenate([np.zeros(0, np.uint32), *[_numbers(x, np.uint32) for x in told.column("links").to_pylist()]])
        counts = np.concatenate([np.zeros(0, np.int64), *[_numbers(x, np.int64) for x in told.column("counts").to_pylist()]])
        order = np.argsort(links)
        return pa.Table.from_batches(_described(block.column("texts")[0], aligned_vocabularies(definition, model), links[order], counts[order]))

    schema = "key long, " + ", ".join(f"{c} long" for c in COUNTS) + ", groups_sha256 string"
    # One block at a time is in memory, with the counts of its links.
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(second_pass, schema)


def _none() -> pa.Table:
    return pa.table({"block": pa.array([], pa.int64()), "links": pa.array([], pa.binary()), "counts": pa.array([], pa.binary())})


def _described(texts: pa.Scalar, vocabularies: AlignedVocabularies, links: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part, numbers, edges, totals in _each_slice(texts, vocabularies):
        good = totals[:, 0] > 0
        distinct, place = np.unique(numbers[np.repeat(good, np.diff(edges))], return_inverse=True)
        found, n = vocabularies.pairs.take(distinct)
        times = vocabularies.times.take(distinct)[0]
        count = counts[np.searchsorted(links, found)] if len(found) else np.zeros(0, np.int64)
        edge = np.concatenate([[0], np.cumsum(n)])
        of_segment = np.zeros((len(numbers), 2), np.int64)
        sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[edge]) for x in (times * (count > 0), times * np.abs(count))]
        of_segment[np.repeat(good, np.diff(edges))] = np.stack(sums, 1)[place]
        of_text = np.diff(np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(of_segment, 0)])[edges], axis=0)
        digests = [vocabularies.digest(numbers[a:b]) if ok else "" for a, b, ok in zip(edges.tolist(), edges[1:].tolist(), good)]
        columns = [part.column("key"), *map(pa.array, totals.T), *map(pa.array, of_text.T), pa.array(digests, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["key", *COUNTS, "groups_sha256"])


def aligned_documents(spark: SparkSession, root: str, a_vocabulary: str | None = None, b_vocabulary: str | None = None) -> DataFrame:
    """Every document's tokens, groups and links, with the corpus-wide counts of its links."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    found = aligned_texts(docs, a_vocabulary or vocabulary_path(A_VOCABULARY), b_vocabulary or vocabulary_path(B_VOCABULARY))
    joined = docs.select("doc_id", text_key().alias("key")).join(tables.saved(found, "aligned-texts"), "key", "left")
    return joined.select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
