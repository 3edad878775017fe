"""Language identification by the nearest centroid.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and
scaled to length one. Every language has several centroids, so that it may hold
different kinds of text. Clustering starts from a bounded sample of labelled texts;
then each centroid becomes the mean of all labelled texts nearest to it. A text gets the language of the centroid with the greatest
cosine, and is rejected when even that one is further away than texts of the
language are.

Cosines grow with the number of different trigrams, so how near is near enough
depends on it. It is learned from all labelled texts kept apart from clustering, whole and
cut to many lengths: their cosines to their own language, and to the nearest other
one, which is what texts of an unknown language get.

Texts that are null or have no letter get ``und``, score 0, and are rejected.
Rows without a language or text teach nothing; if no row teaches, every text is
``und``. Repeated rows get the same answer each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import tables
from tablefeed.llm.texts import LOWER, Texts, ragged, slices, with_text_columns

#: Hash buckets of trigrams.
FEATURES = 4096
#: Texts whose trigrams are counted at once.
COUNTED_ROWS = 128
CLUSTERS = 4
#: The least share of a language's texts that makes a cluster.
LEAST_CLUSTER = 0.02
#: Labelled texts per language from which clustering starts, on average.
SAMPLE_PER_LANGUAGE = 1500
#: For so many clustered texts, one more is kept apart to learn the floors from.
CLUSTERED_PER_HELD = 4
#: Texts are of one size when the binary logarithms of their numbers of different trigrams round to the same.
SIZES = FEATURES.bit_length()
#: Cosines needed to tell the floor of a language and size.
LEAST_COSINES = 50
UNKNOWN = "und"

#: Letters stay, in lower case; everything else in ASCII becomes a blank.
_LETTERS = LOWER.copy()
_LETTERS[:128][~np.isin(np.arange(128), np.r_[65:91, 97:123])] = 32


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray  # one row per centroid, of length one
    owners: np.ndarray  # the language of each centroid
    floors: np.ndarray  # per language and size: the least cosine that isn't rejected
    idf: np.ndarray


def trigram_counts(texts: Texts) -> np.ndarray:
    """Counts of hashed trigrams that hold a letter, one row per text."""
    data = _LETTERS[texts.data].astype(np.uint32)
    n = len(texts)
    if len(data) < 3:
        return np.zeros((n, FEATURES), np.float32)
    code = data[:-2] * np.uint32(0x01000193) + data[1:-1] * np.uint32(0x0001F31D) + data[2:] * np.uint32(0x9E3779B1)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(20)
    row = np.repeat(np.arange(n, dtype=np.int32), np.diff(texts.offsets))
    whole = (row[:-2] == row[2:]) & ((data[:-2] != 32) | (data[1:-1] != 32)) & ((data[1:-1] != 32) | (data[2:] != 32))
    row, code = row[:-2][whole], code[whole].astype(np.int32)
    out = np.empty((n, FEATURES), np.float32)
    for first in range(0, n, COUNTED_ROWS):  # counting takes twice the memory of the counts
        part = out[first : first + COUNTED_ROWS]
        own = slice(*np.searchsorted(row, [first, first + len(part)]))
        part[:] = np.bincount((row[own] - first) * FEATURES + code[own], minlength=part.size).reshape(part.shape)
    return out


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    out = np.log1p(counts)
    out *= idf
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    return out


def _cluster(x: np.ndarray) -> np.ndarray:
    """Spherical k-means, started from texts that are far from one another. Clusters
    of very few texts are left out: they are mostly texts with a wrong label."""
    centers = x[:1]
    while len(centers) < min(CLUSTERS, len(x)):
        centers = np.vstack([centers, x[np.argmin((x @ centers.T).max(1))]])
    for _ in range(12):
        nearest = (x @ centers.T).argmax(1)
        sums = np.stack([x[nearest == k].sum(0) if (nearest == k).any() else c for k, c in enumerate(centers)])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    shares = np.bincount((x @ centers.T).argmax(1), minlength=len(centers)) / len(x)
    return centers[shares >= min(LEAST_CLUSTER, shares.max())].astype(np.float32)


def _sizes(counts: np.ndarray) -> np.ndarray:
    return np.rint(np.log2(np.maximum(np.count_nonzero(counts, axis=1), 1))).astype(np.int64)


def _beginnings(texts: Texts) -> Iterator[tuple[np.ndarray, Texts]]:
    """The texts, and the first 8, 16, 32, ... bytes of those that have more, each
    with the rows that they come from."""
    yield np.arange(len(texts)), texts
    lengths, n = np.diff(texts.offsets), 8
    while len(rows := np.flatnonzero(lengths > n)):
        yield rows, Texts(texts.data[ragged(texts.offsets[rows], np.full(len(rows), n))], np.arange(len(rows) + 1) * n)
        n *= 2


def _means(docs: DataFrame, model: LanguageModel) -> np.ndarray:
    """For each centroid the mean direction of all texts of its language that are nearer
    to it than to the language's others."""
    index, unit = {lang: k for k, lang in enumerate(model.languages)}, 1 << 20

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(model.centroids.shape)
        for batch in batches:
            for part, texts in slices(batch, "text"):
                langs = np.array([index.get(x, -1) for x in part.column("lang").to_pylist()])
                x = _vectors(trigram_counts(texts), model.idf)
                near = np.where(langs[:, None] == model.owners, x @ model.centroids.T, -1)
                chosen = (near.argmax(1)[:, None] == np.arange(len(sums))) & (langs >= 0)[:, None]
                # Whole numbers, so that the order of texts doesn't matter.
                sums += chosen.T.astype(float) @ np.rint(x * unit)
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place].astype(np.int64))], names=["place", "total"])

    found = docs.select("text", "lang").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(model.centroids.size)
    sums[found["place"].to_numpy()] = found["total"].to_numpy()
    sums = sums.reshape(model.centroids.shape)
    lengths = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.where(lengths > 0, sums / np.maximum(lengths, 1), model.centroids).astype(np.float32)


def _floors(held: DataFrame, model: LanguageModel) -> np.ndarray:
    """The least cosine to accept, by language and size, from labelled texts that
    weren't clustered. It lies halfway between what 95 % of texts of other languages
    stay below and what 99 % of the language's own texts reach; where the two
    overlap, as in very short texts, the own texts decide."""
    index = {lang: k for k, lang in enumerate(model.languages)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                langs = np.array([index.get(x, -1) for x in part.column("lang").to_pylist()])
                for rows, cut in _beginnings(texts):
                    counts = trigram_counts(cut)
                    full = counts.any(1)
                    near = _vectors(counts[full], model.idf) @ model.centroids.T
                    lang = langs[rows[full]]
                    own = lang[:, None] == model.owners
                    cosines = [np.where(mask, near, -1).max(1).astype(float) for mask in (own, ~own)]
                    columns = [pa.array(x, mask=x < 0) for x in (lang, *cosines)]
                    yield pa.RecordBatch.from_arrays([columns[0], pa.array(_sizes(counts[full])), *columns[1:]], names=["lang", "size", "own", "other"])

    cosines = held.mapInArrow(compare, "lang long, size long, own double, other double")
    # One row per language and size, and one per size for all languages.
    by_size = cosines.groupingSets([["lang", "size"], ["size"]], "lang", "size").agg(
        F.grouping("lang").alias("all"), F.count("own").alias("n"), F.percentile_approx("own", 0.01, 10000).alias("own"), F.percentile_approx("other", 0.95, 10000).alias("other")
    )
    rows = sorted(by_size.collect(), key=lambda r: r["size"])

    def curve(value: str, lang: int | None) -> np.ndarray | None:
        known = [r for r in rows if r[value] is not None and (r["all"] if lang is None else r.lang == lang and r.n >= LEAST_COSINES)]
        return np.interp(np.arange(SIZES), [r["size"] for r in known], [r[value] for r in known]) if known else None

    every, other = curve("own", None), curve("other", None)
    out = np.zeros((len(model.languages), SIZES))
    for k in range(len(out)):
        own = curve("own", k)
        own = every if own is None else own
        if own is not None:  # else there are too few texts to tell
            out[k] = own if other is None else np.where(other < own, (own + other) / 2, own)
    return out


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """In how many of all texts each trigram occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for _, texts in slices(batch, "text"):
                total[:FEATURES] += (trigram_counts(texts) > 0).sum(0)
                total[FEATURES] += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], names=["feature", "n"])

    rows = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(FEATURES + 1, np.int64)
    for r in rows:  # one row per hash bucket
        out[r.feature] = r.n
    return int(out[FEATURES]), out[:FEATURES]


def fit(docs: DataFrame) -> LanguageModel:
    """Learns from the columns ``text`` and ``lang`` of all rows. A hash of the text
    tells which ones form the centroids and which tell when to reject. Clustering
    starts from about :data:`SAMPLE_PER_LANGUAGE` texts of each language."""
    docs = docs.select("text", "lang").where("text is not null and lang is not null")
    n, df = _document_frequencies(docs)
    idf = np.log((1 + n) / (1 + df)).astype(np.float32) + 0.05
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.lit(1.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, SAMPLE_PER_LANGUAGE * (1 + 1 / CLUSTERED_PER_HELD) / size))).otherwise(share)
    held = F.pmod(F.xxhash64(F.lit("held"), F.col("text")), F.lit(CLUSTERED_PER_HELD + 1)) == 0
    chosen = docs.where(~held & (F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)))

    def cluster(part: pd.DataFrame) -> pd.DataFrame:
        texts = part["text"].sort_values().drop_duplicates()
        counts = (trigram_counts(t) for _, t in slices(pa.table({"text": pa.array(texts, pa.string())}), "text"))
        x = np.vstack([_vectors(c[c.any(1)], idf) for c in counts])
        if not len(x):
            return pd.DataFrame({"lang": [], "centroids": []})
        return pd.DataFrame({"lang": [part["lang"].iloc[0]], "centroids": [_cluster(x).tobytes()]})

    # Copies go before the texts of a language meet in one task.
    found = chosen.distinct().groupBy("lang").applyInPandas(cluster, "lang string, centroids binary").collect()
    found.sort(key=lambda r: r.lang)
    parts = [np.frombuffer(r.centroids, np.float32).reshape(-1, FEATURES) for r in found]
    model = LanguageModel(
        [r.lang for r in found],
        np.vstack(parts) if parts else np.zeros((0, FEATURES), np.float32),
        np.repeat(np.arange(len(parts)), [len(p) for p in parts]) if parts else np.zeros(0, np.int64),
        np.zeros((len(parts), SIZES)),
        idf,
    )
    if not parts:
        return model
    model = replace(model, centroids=_means(docs.where(~held), model))
    return replace(model, floors=_floors(docs.where(held), model))


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    ascii_letter = np.concatenate([[0], np.cumsum((_LETTERS[texts.data] != 32) & (texts.data < 128))])
    out = np.diff(ascii_letter[texts.offsets]) > 0
    for i in np.flatnonzero(~out & (np.diff(texts.offsets) > 0)):
        raw = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
        out[i] = any(map(str.isalpha, raw.tobytes().decode("utf-8", "replace")))
    return out


def nearest(model: LanguageModel, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each text the index of its language, -1 where there is none, and the cosine."""
    owner, score, _ = judged(model, texts)
    return owner, score


def judged(model: LanguageModel, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the index of its language, -1 where there is none, the cosine,
    and whether that is too low."""
    if not model.languages:
        return np.full(len(texts), -1), np.zeros(len(texts)), np.ones(len(texts), bool)
    counts = trigram_counts(texts)
    near = _vectors(counts, model.idf) @ model.centroids.T
    owner, score = model.owners[near.argmax(1)], np.clip(near.max(1), 0, 1).astype(float)
    lettered = has_letter(texts)
    return np.where(lettered, owner, -1), np.where(lettered, score, 0.0), ~lettered | (score < model.floors[owner, _sizes(counts)])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and
    ``rejected``; columns of these names are replaced."""
    names = np.array([*model.languages, UNKNOWN], object)

    def label(texts: Texts) -> list:
        owner, score, rejected = judged(model, texts)
        return [pa.array(names[owner], pa.string()), score, rejected]

    return with_text_columns(docs, "lang_pred string, score double, rejected boolean", label)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = tables.fold(F.col("doc_id"), 5) == 0
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents whose language is recognised."""
    model = fit(docs.where(tables.fold(F.col("doc_id"), 5) != 0))
    # The documents may have columns named like those that are added.
    names = ["text" if name.lower() == "text" else f"__{k}" for k, name in enumerate(docs.columns)]
    told = identify(docs.toDF(*names), model)
    return told.where(~F.col("rejected")).select(*names).toDF(*docs.columns)
