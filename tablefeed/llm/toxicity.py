"""Toxicity of texts by a small convolutional network.

Words become the sum of two hashed embeddings, so two words are only
confused if they collide in both. Filters over one, two and three words in a row
respond to phrases; each filter's greatest response in the text, however long it
is, goes into a logistic output. The first embedding dimension starts from how much more
often a word stands in toxic texts than in others, which shows the filters where to look.

All labelled texts teach. In each epoch every Spark task trains the network on its own
texts, and the changes are averaged. A weight that only some tasks changed, such as that
of a rare word, gets the average of those.

Languages differ in how scores spread, so each has its own threshold, chosen on
a fifth of the labelled texts, which the network doesn't train on. Scores are shifted by it: 0.5 is the threshold in every
language. A text's language is found from the text alone.

Null and empty texts have a score too: that of a text without words. If no labelled
text of both kinds exists, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import language, tables
from tablefeed.llm.texts import Texts, mixed, slices, with_text_columns

#: Labelled texts in a file, on average. A task trains on one file or more.
TEXTS_PER_FILE = 4000
BUCKETS = 1 << 16
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
EPOCHS = 6
#: The network's weights are averaged in so many pieces.
PIECES = 32
#: Steps of a logit in which thresholds are told apart.
LOGIT_STEPS = 200
_PUNCTUATION = np.ones(256, bool)
_PUNCTUATION[np.r_[48:58, 65:91, 97:123, 128:256]] = False


def word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Two hash buckets of each word, and where each text's words begin. Letter
    case and punctuation don't matter."""
    lowered = texts.lowered()
    data = lowered.data.copy()
    data[_PUNCTUATION[data]] = 32
    words = Texts(data, lowered.offsets).words()
    h = mixed(words.hashes() + np.uint64(7))
    return np.stack([h & np.uint64(BUCKETS - 1), h >> np.uint64(48)]).astype(np.int64), words.rows


@dataclass
class Network:
    embeddings: np.ndarray  # two tables: one row per bucket
    filters: dict[int, np.ndarray]  # by width: word, dimension, filter
    biases: dict[int, np.ndarray]
    output: np.ndarray
    offset: float

    def weights(self) -> np.ndarray:
        """All weights in one row."""
        parts = [self.embeddings, *self.filters.values(), *self.biases.values(), self.output, np.array(self.offset)]
        return np.concatenate([x.ravel() for x in parts]).astype(np.float32)

    @classmethod
    def of(cls, weights: np.ndarray) -> Network:
        shapes = [(2, BUCKETS, DIMENSIONS), *[(w, DIMENSIONS, FILTERS) for w in WIDTHS], *[(FILTERS,) for _ in WIDTHS], (len(WIDTHS), FILTERS), (1,)]
        ends = np.cumsum([np.prod(x) for x in shapes])
        parts = [x.reshape(shape).copy() for x, shape in zip(np.split(weights, ends[:-1]), shapes)]
        n = len(WIDTHS)
        return cls(parts[0], dict(zip(WIDTHS, parts[1 : n + 1])), dict(zip(WIDTHS, parts[n + 1 : 2 * n + 1])), parts[-2], float(parts[-1][0]))

    def logits(self, buckets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """One for each text, from what :func:`word_buckets` gives."""
        x = self.embeddings[0][buckets[0]] + self.embeddings[1][buckets[1]]
        out = np.full(len(rows) - 1, self.offset, np.float64)
        for i, width in enumerate(WIDTHS):
            full = np.flatnonzero(np.diff(rows) >= width)
            if not len(full):
                continue
            m = len(x) - width + 1
            response = sum(x[k : k + m] @ self.filters[width][k] for k in range(width)) + self.biases[width]
            for back in range(1, width):  # windows that reach into the next text
                ends = rows[1:] - back
                response[ends[(ends >= 0) & (ends < m)]] = 0
            pooled = np.maximum(np.maximum.reduceat(response, rows[full], axis=0), 0)
            out[full] += pooled @ self.output[i]
        return out

    def learn(self, buckets: np.ndarray, toxic: int, rate: float) -> None:
        """One gradient step on one text."""
        x = self.embeddings[0][buckets[0]] + self.embeddings[1][buckets[1]]
        logit, seen = self.offset, []
        for i, width in enumerate(WIDTHS):
            m = len(x) - width + 1
            if m < 1:
                continue
            response = sum(x[k : k + m] @ self.filters[width][k] for k in range(width)) + self.biases[width]
            at = response.argmax(0)
            top = np.maximum(response[at, np.arange(FILTERS)], 0)
            logit += top @ self.output[i]
            seen.append((i, width, at, top))
        error = rate * (toxic - 1 / (1 + np.exp(-np.clip(logit, -30, 30))))
        self.offset += error
        places, changes = [], []
        for i, width, at, top in seen:
            back = error * self.output[i] * (top > 0)
            self.output[i] += error * top
            self.biases[width] += back
            for k in range(width):
                places.append(at + k)
                changes.append(self.filters[width][k].T * back[:, None])
                self.filters[width][k] += x[at + k].T * back
        if places:
            # Single numbers are added many times faster than rows.
            rows = (buckets[:, np.concatenate(places)].astype(np.int64) + [[0], [BUCKETS]]).ravel()
            change = np.concatenate(changes * 2).astype(np.float32)
            np.add.at(self.embeddings.reshape(-1), (rows[:, None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel(), change.ravel())


def labelled(docs: DataFrame, labels: DataFrame, languages: language.LanguageModel) -> DataFrame:
    """Each labelled text once: its ``key``, ``toxic``, its ``words`` as buckets, whether it is
    ``held`` back for the thresholds, and then its language's index, ``owner``."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    files = max(1, known.count() // TEXTS_PER_FILE)
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                buckets, rows = word_buckets(texts)
                pairs = np.ascontiguousarray(buckets.T, np.uint16)
                words = pa.array([pairs[a:b].tobytes() for a, b in zip(rows, rows[1:])], pa.binary())
                held = part.column("key").to_numpy() % 5 == 4
                owner = np.full(len(texts), -1)
                if held.any():
                    owner[held] = language.nearest(shared.value, Texts.of(part.column("text").filter(pa.array(held))))[0]
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("toxic"), words, pa.array(held), pa.array(owner)], names=["key", "toxic", "words", "held", "owner"])

    # Copies are told by their keys alone, and words, which take more room than their text, are
    # made last: each text moves between machines once.
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("key"))
    first = texts.select("doc_id", "key").join(tables.shuffled(known), "doc_id").groupBy("key", "toxic").agg(F.min("doc_id").alias("doc_id"))
    place = ["doc_id", "key"]
    once = texts.repartition(files, *place).join(tables.shuffled(first.repartition(files, *place)), place).dropDuplicates(place)
    return tables.saved(once.select("key", "toxic", "text").mapInArrow(convert, "key long, toxic int, words binary, held boolean, owner long"), "labelled-texts")


def _buckets(words: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(words.to_pylist()), np.uint16).reshape(-1, 2).T


def _started(texts: DataFrame, sizes: np.ndarray) -> Network:
    """The network before training. Its embeddings hold the log-odds of a bucket among toxic
    texts, by the texts it occurs in; rare ones stay near 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2, BUCKETS), np.int64)
        for batch in batches:
            for toxic, words in zip(batch.column("toxic").to_pylist(), batch.column("words").to_pylist()):
                for k, own in enumerate(np.frombuffer(words, np.uint16).reshape(-1, 2).T):
                    totals[k, toxic, np.unique(own)] += 1
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], names=["place", "n"])

    found = texts.select("toxic", "words").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(4 * BUCKETS, 5.0)
    counts[found["place"].to_numpy()] += found["n"].to_numpy()
    share = counts.reshape(2, 2, BUCKETS) / (sizes[:, None] + 10)
    random = np.random.default_rng(11)
    embeddings = random.normal(0, 0.02, (2, BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, :, 0] = np.log(share[:, 1] / share[:, 0]) / 2
    filters = {w: random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, 0] += 1 / w
    return Network(embeddings, filters, {w: np.full(FILTERS, -0.5, np.float32) for w in WIDTHS}, np.full((len(WIDTHS), FILTERS), 0.1, np.float32), -1.0)


def _average(rows: pa.Table) -> pa.Table:
    """The average change of each weight over the tasks that changed it, by their numbers of texts."""
    total = texts = 0.0
    for row in sorted(rows.to_pylist(), key=lambda r: r["first"]):
        change = np.frombuffer(row["change"], np.float32).astype(float)
        total, texts = total + row["n"] * change, texts + row["n"] * (change != 0)
    change = (total / np.maximum(texts, 1)).astype(np.float32)
    return pa.table({"piece": rows.column("piece")[:1], "change": pa.array([change.tobytes()], pa.binary())})


def train(texts: DataFrame, sizes: np.ndarray) -> Network:
    """Fits the network to all of ``texts``, as :func:`labelled` gives them; ``sizes`` tells how
    many are labelled 0 and 1. Both labels weigh the same, however rare one is."""
    network = _started(texts, sizes)
    weight = sizes.min() / sizes
    for epoch in range(EPOCHS):
        shared = texts.sparkSession.sparkContext.broadcast(network.weights())

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, epoch=epoch) -> Iterator[pa.RecordBatch]:
            found = sorted(((k, t, w) for b in batches for k, t, w in zip(*[b.column(c).to_pylist() for c in ("key", "toxic", "words")])), key=lambda x: x[:2])
            if not found:
                return
            own = Network.of(shared.value)
            for i in np.random.default_rng(epoch).permutation(len(found)):
                _, toxic, words = found[i]
                if words:
                    own.learn(np.frombuffer(words, np.uint16).reshape(-1, 2).T, toxic, weight[toxic] * 0.05 / (1 + epoch))
            changes = [x.tobytes() for x in np.array_split(own.weights() - shared.value, PIECES)]
            columns = [pa.array(range(PIECES), pa.int32()), pa.array([found[0][0]] * PIECES), pa.array([len(found)] * PIECES), pa.array(changes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["piece", "first", "n", "change"])

        changes = texts.select("key", "toxic", "words").mapInArrow(learn, "piece int, first long, n long, change binary")
        pieces = sorted(changes.groupBy("piece").applyInArrow(_average, "piece int, change binary").collect())
        network = Network.of(shared.value + np.concatenate([np.frombuffer(r.change, np.float32) for r in pieces]))
        shared.unpersist()
    return network


def threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut with the fewest wrong answers; of equally good ones, that nearest to 0. ``toxic``
    and ``clean`` count the texts of each of the ascending ``logits``."""
    missed = np.concatenate([[0], np.cumsum(toxic)])
    false = np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    cuts = np.concatenate([[min(0, *logits[:1] - 1)], (logits[1:] + logits[:-1]) / 2, [max(0, *logits[-1:] + 1)]])
    wrong = missed + false
    best = cuts[wrong == wrong.min()]
    return float(best[np.abs(best).argmin()])


def _thresholds(held: DataFrame, network: Network, n_languages: int) -> np.ndarray:
    """The threshold of each language, and last the one of all texts, which also serves
    languages without texts of both labels."""
    shared = held.sparkSession.sparkContext.broadcast(network)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            rows = np.concatenate([[0], np.cumsum([len(w) // 4 for w in words.to_pylist()])]).astype(np.int64)
            steps = np.rint(np.clip(shared.value.logits(_buckets(words), rows), -30, 30) * LOGIT_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("owner"), batch.column("toxic"), pa.array(steps)], names=["owner", "toxic", "step"])

    judged = held.select("owner", "toxic", "words").mapInArrow(judge, "owner long, toxic int, step long")
    # At most 60 * LOGIT_STEPS rows for each language and label.
    found = judged.groupBy("owner", "toxic", "step").agg(F.count("*").alias("n")).toArrow()
    owner, toxic, step, n = (found[c].to_numpy() for c in ("owner", "toxic", "step", "n"))

    def best(chosen: np.ndarray) -> float:
        steps, place = np.unique(step[chosen], return_inverse=True)
        counts = [np.bincount(place, n[chosen] * (toxic[chosen] == label), len(steps)) for label in (1, 0)]
        return threshold(steps / LOGIT_STEPS, *counts)

    out = np.full(n_languages + 1, best(np.ones(len(n), bool)) if len(n) else 0.0)
    for k in range(n_languages):
        if len(set(toxic[owner == k].tolist())) == 2:
            out[k] = best(owner == k)
    return out


@dataclass
class ToxicityModel:
    network: Network | None
    languages: language.LanguageModel
    thresholds: np.ndarray  # one per language, the last for texts without one

    def scores(self, texts: Texts) -> np.ndarray:
        if self.network is None:
            return np.zeros(len(texts))
        owner, _ = language.nearest(self.languages, texts)
        return 1 / (1 + np.exp(np.clip(self.thresholds[owner] - self.network.logits(*word_buckets(texts)), -30, 30)))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from ``docs`` (``doc_id``, ``text``, ``lang``) and ``labels``
    (``doc_id``, ``toxic``). Of documents labelled twice the higher label counts."""
    languages = language.fit(docs)
    texts = labelled(docs, labels, languages)
    known = texts.where("not held")
    sizes = np.zeros(2)
    for toxic, n in known.groupBy("toxic").count().collect():
        sizes[toxic] = n
    if not sizes.all():
        return ToxicityModel(None, languages, np.zeros(1))
    network = train(known, sizes)
    return ToxicityModel(network, languages, _thresholds(texts.where("held"), network, len(languages.languages)))


def rate(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` and ``predicted``; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Texts) -> list:
        scores = shared.value.scores(texts)
        return [scores, pa.array((scores >= 0.5).astype(np.int32))]

    return with_text_columns(docs, "score double, predicted int", score)


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of them."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = tables.fold(F.col("doc_id"), 5) == 0
    model = fit(docs.where(~held_out), tables.read(spark, root, "labels"))
    return rate(docs.select("doc_id", "text", held_out.alias("held_out")), model)
