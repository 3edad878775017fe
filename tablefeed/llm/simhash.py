"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, the majority vote of the hashes of its
word shingles. Documents are linked when their fingerprints differ in at most
``bits`` bits, and linked documents form groups.

Fingerprints that differ in two bits differ in at most two of their eight bytes,
so they share at least six bytes at the same positions. An inverted index lists
the distinct fingerprints under each choice of six positional bytes. A list
has at most 65,536 of them, since only two bytes are free. Pairs in a list have
the guaranteed number of shared bytes; their bit distance is then verified.
Copies share a fingerprint and never make pairs.

Texts are taken in lower case (A-Z). With fewer words than a shingle needs, all of
them are one shingle; texts that are null or have no word get fingerprint zero.
Rows without an id belong to their fingerprint's group but don't name it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import tables
from tablefeed.llm.components import components
from tablefeed.llm.repeats import text_key
from tablefeed.llm.texts import Texts, normalized, with_text_columns

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def simhashes(texts: Texts, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text, as unsigned 64-bit numbers."""
    words = normalized(texts).words()
    n_words = np.diff(words.rows)
    n = np.where(n_words, np.maximum(n_words - shingle + 1, 1), 0)
    out = np.zeros(len(texts), np.uint64)
    if not n.sum():
        return out
    first = np.cumsum(n) - n
    starts = np.arange(n.sum()) + np.repeat(words.rows[:-1] - first, n)
    last = np.minimum(starts + shingle, np.repeat(words.rows[1:], n)) - 1
    raw, digest = memoryview(words.texts.data.tobytes()), xxhash.xxh64_intdigest
    spans = zip(words.starts[starts].tolist(), words.ends[last].tolist())
    hashes = np.fromiter((digest(raw[a:b], HASH_SEED) for a, b in spans), np.uint64, len(starts))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    full = np.flatnonzero(n)
    votes = np.add.reduceat(bits, first[full], axis=0, dtype=np.int32)
    out[full] = np.packbits(votes * 2 > n[full, None], axis=1).view(">u8").ravel()
    return out


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``fingerprint``, a signed 64-bit number."""
    return with_text_columns(docs, "fingerprint long", lambda texts: [pa.array(simhashes(texts, shingle).view(np.int64))])


def close_pairs(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct numbers in ``fingerprint`` that differ
    in 1 to ``bits`` bits."""
    keys = []
    for free in combinations(range(8), bits):
        mask = (1 << 64) - 1 - sum(0xFF << 8 * byte for byte in free)
        keys.append(F.struct(F.lit(len(keys)).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bytes")))
    index = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("key.*", "fingerprint")
    a, b = index.alias("a"), index.alias("b")
    distance = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    same = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bytes") == F.col("b.bytes"))
    pairs = a.join(tables.shuffled(b), same & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (distance <= bits))
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def _prints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row, and a hash of its text as ``key``."""
    keyed = docs.select("doc_id", text_key().alias("key"), "text")
    return tables.saved(with_fingerprint(keyed, shingle).select("doc_id", "key", "fingerprint"), "fingerprints")


def _linked(prints: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """The ``group`` of each distinct fingerprint, named by its least fingerprint,
    and the ``first`` row of each group: that with the least id, if any has one."""
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    distinct = tables.saved(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "distinct-fingerprints")
    linked = components(close_pairs(distinct.select("fingerprint"), bits))
    found = distinct.join(tables.shuffled(linked), F.col("fingerprint") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("group"), "first")
    return found.select("fingerprint", "group"), found.groupBy("group").agg(F.min("first").alias("first"))


def groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the least ``doc_id`` of
    the group, for every row of ``docs``."""
    prints = _prints(docs, shingle)
    found, firsts = _linked(prints, bits)
    named = found.join(tables.shuffled(firsts), "group").select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return prints.join(tables.shuffled(named), "fingerprint").select("doc_id", "fingerprint", "component_id")


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, as 16 hexadecimal digits, and its group."""
    found = groups(tables.read(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group: the one with the least id, or any if none has
    an id. Different texts with one id are different documents."""
    _, firsts = _linked(_prints(docs, SHINGLE_WORDS), MAX_BITS)
    kept = tables.saved(firsts.select(F.col("first.doc_id").alias("__id"), F.col("first.key").alias("__first")), "kept-documents")
    keyed = docs.withColumn("__key", text_key())
    out = keyed.join(tables.shuffled(kept), F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__first")), "left_semi")
    return out.dropDuplicates(["doc_id", "__key"]).drop("__key")
