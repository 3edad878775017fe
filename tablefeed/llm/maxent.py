"""Language-model scores of texts by a hashed maximum-entropy model.

A text's tokens are its words, A-Z in lower case, and one end. The probability of a
token has two factors, each a softmax. The first chooses one of :data:`CLASSES` word classes from
features of the words before: the last word, the last two, and skips over
one word, hashed into :data:`FEATURES` rows of weights. The second chooses the word within
its class. Its features are the word itself and the pair that it forms with the word before, so
the model has the more of them the more text it learns from. After a given word each pair stands
alone, so the best weights follow from the counts of words and pairs (see :func:`followers`).

Everything is learned from all training texts. Word counts are aggregated by
Spark. Classes are clusters of units (frequent words, and word endings for all
others) that follow similar words. The weights are fitted by distributed gradient
updates: every task sums observed and expected feature counts of its texts under the current weights,
Spark adds them up, and the weights take a step. Each training text is in one of
:data:`ROUNDS` such batches.

Scores are sums of base-10 logarithms, so longer texts score lower. Null and
empty texts have one token, the end. Words never seen in training share the
probability that smoothing leaves for one more word in their class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import tables
from tablefeed.llm.repeats import text_key
from tablefeed.llm.texts import Texts, mixed, slices

CLASSES = 32
FEATURES = 4096
ROUNDS = 3
#: Smoothing of word counts.
ALPHA = 0.1
#: Words with at least this share of all tokens have a unit of their own: at most 4096.
UNIT_SHARE = 1 / 4096
#: Words with at least this share have their counts at hand in every task: at most 2**21 words.
COMMON_SHARE = 1 / (1 << 21)
#: Pairs of words that occur twice and have at least this share of all tokens are features: at most 2**20 pairs.
PAIR_SHARE = 1 / (1 << 20)
#: What a pair's count is lowered by, in favour of words that weren't seen after the same word.
DISCOUNT = 0.8
ENDINGS = 4096
CONTEXTS = 64
END_TOKEN = np.uint64(0x5851F42D4C957F2D)
#: Stands before a text's first token.
BEGINNING = np.uint64(0x2545F4914F6CDD1D)
#: A pair's key has the word before and the class in its upper bits, and the word in these. Without them it counts all words of the class.
_WORD_BITS = np.uint64((1 << 26) - 1)
_TOKENS_AT_ONCE = 1 << 21


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, hashes of their endings, and where each text's tokens begin."""
    lowered = texts.lowered()
    words = lowered.words()
    rows = words.rows + np.arange(len(texts) + 1)
    hashes, endings = np.full(rows[-1], END_TOKEN), np.zeros(rows[-1], np.int64)
    at = np.arange(len(words.starts)) + np.repeat(np.arange(len(texts)), np.diff(words.rows))
    hashes[at] = words.hashes()
    last = [np.where(words.ends - k >= words.starts, lowered.data[words.ends - k], 0).astype(np.uint64) for k in (1, 2, 3)]
    endings[at] = (mixed(last[0] | last[1] << np.uint64(8) | last[2] << np.uint64(16)) >> np.uint64(52)).astype(np.int64)
    return hashes, endings, rows


def count_words(docs: DataFrame) -> DataFrame:
    """``token`` (a hash), its ``ending`` and how often it occurs, ``n``."""

    def merged(held: list) -> pa.RecordBatch:
        own, first, n = np.unique(np.concatenate([h for h, _ in held]), return_index=True, return_counts=True)
        endings = np.concatenate([e for _, e in held])[first].astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(endings), pa.array(n)], names=["token", "ending", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, texts in slices(batch, "text"):
                hashes, endings, _ = tokens(texts)
                held.append((hashes, endings.astype(np.int16)))
                size += len(hashes)
                if size >= _TOKENS_AT_ONCE:
                    yield merged(held)
                    held, size = [], 0
        if held:
            yield merged(held)

    rows = docs.select("text").mapInArrow(count, "token long, ending int, n long")
    return rows.groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def pair_keys(hashes: np.ndarray, classes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the key of its class after the word before, and the key of the token itself there."""
    before = np.roll(hashes, 1)
    before[rows[:-1]] = BEGINNING
    after = mixed(mixed(before) + classes.astype(np.uint64)) & ~_WORD_BITS
    return after, after | hashes & _WORD_BITS | np.uint64(1)


def count_pairs(docs: DataFrame, model: MaxEntModel, least: float) -> DataFrame:
    """Every ``key`` of :func:`pair_keys` that occurs at least ``least`` times, and how often, ``n``.
    A word that is rarer itself can't be in such a pair, so it only counts for its class."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def merged(held: list) -> pa.RecordBatch:
        own, n = np.unique(np.concatenate(held), return_counts=True)
        after = own & ~_WORD_BITS
        begin = np.flatnonzero(np.append(True, after[1:] != after[:-1])[: len(own)])
        paired = (own & _WORD_BITS) > 0
        keys = np.concatenate([after[begin], own[paired]])
        n = np.concatenate([np.add.reduceat(n, begin) if len(n) else n, n[paired]])
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, size = shared.value, [], 0
        enough = np.append(now.common_counts >= least, False)
        for batch in batches:
            for _, texts in slices(batch, "text"):
                hashes, endings, rows = tokens(texts)
                after, pairs = pair_keys(hashes, now.classes[now.units(hashes, endings)], rows)
                frequent = enough[now.common.find(hashes)]
                before = np.roll(frequent, 1)
                before[rows[:-1]] = True
                held.append(np.where(frequent, pairs, after)[before])
                size += len(hashes)
                if size >= _TOKENS_AT_ONCE:
                    yield merged(held)
                    held, size = [], 0
        if held:
            yield merged(held)

    rows = docs.select("text").mapInArrow(count, "key long, n long")
    return rows.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def followers(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What the choice of a word needs to know about each of the sorted ``keys``, which occur ``n`` times.

    For a pair it is the probability that its lowered count gives the word after the
    word before, within its class. For a class after a word it is what these leave,
    which all words of the class share by their own counts. With the weights that this
    stands for, the softmax expects each pair as often as its lowered count and that share say.
    """
    whole = (keys & _WORD_BITS) == 0
    # A class after a word is at least as frequent as any pair in it, and its key comes just before theirs.
    group = np.cumsum(whole) - 1
    own = np.where(whole, 0.0, (n - DISCOUNT) / n[whole][group]) if len(keys) else np.zeros(0)
    left = 1 - np.bincount(group, own, whole.sum())
    return np.where(whole, left[group], own) if len(keys) else own


def summed(docs: DataFrame, shape: tuple[int, int], add: Callable[[np.ndarray, Texts], None]) -> np.ndarray:
    """The sum over all texts of what ``add`` adds to a matrix of fixed shape."""
    pieces = 16

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float64)
        for batch in batches:
            for _, texts in slices(batch, "text"):
                add(total, texts)
        parts = [x.astype(np.float32).tobytes() for x in np.array_split(total, pieces)]
        yield pa.RecordBatch.from_arrays([pa.array(range(pieces), pa.int32()), pa.array(parts, pa.binary())], names=["part", "sums"])

    def plus(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) for x in rows.column("sums"))
        return pa.table({"part": rows.column("part")[:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    rows = docs.select("text").mapInArrow(own, "part int, sums binary")
    # In two steps, so that no task adds up what all tasks have made.
    some = rows.groupBy("part", F.pmod(F.xxhash64("sums"), F.lit(64)).alias("salt")).applyInArrow(plus, "part int, sums binary")
    found = {r.part: np.frombuffer(r.sums, np.float32) for r in some.groupBy("part").applyInArrow(plus, "part int, sums binary").collect()}
    return np.concatenate([found[k] for k in range(pieces)]).reshape(shape).astype(np.float64) if found else np.zeros(shape)


class Lookup:
    """Finds 64-bit hashes in a sorted array: their leading bits tell where to begin."""

    BITS = np.uint64(18)

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.padded = np.append(keys, np.iinfo(np.uint64).max)
        self.begin = np.searchsorted(keys >> (np.uint64(64) - self.BITS), np.arange(1 << int(self.BITS), dtype=np.uint64)).astype(np.int32)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Where each value stands, -1 if it doesn't."""
        at = self.begin[wanted >> (np.uint64(64) - self.BITS)]
        later = np.flatnonzero(self.padded[at] < wanted)
        while len(later):
            at[later] += 1
            later = later[self.padded[at[later]] < wanted[later]]
        return np.where((self.padded[at] == wanted) & (at < len(self.keys)), at, -1)


@dataclass
class MaxEntModel:
    total: int  # training tokens
    distinct: int
    common: Lookup
    common_counts: np.ndarray
    frequent: Lookup  # words with a unit of their own
    classes: np.ndarray  # of each unit
    bias: np.ndarray
    weights: np.ndarray
    class_sizes: np.ndarray  # smoothed number of training tokens of each class
    pairs: Lookup
    followers: np.ndarray  # of each key in pairs

    def units(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        own = self.frequent.find(hashes)
        return np.where(own < 0, len(self.frequent) + endings, own)

    def features(self, units: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Four rows of weights for each token."""
        begin = np.repeat(rows[:-1], np.diff(rows))
        at = np.arange(len(units))
        before = [np.where(at - k >= begin, units[np.maximum(at - k, 0)] + 1, 0).astype(np.uint64) for k in (1, 2, 3)]
        one, two, three = before
        kinds = (one, one << np.uint64(16) | two, two, one << np.uint64(16) | three)
        return np.stack([mixed(x + (np.uint64(k + 1) << np.uint64(48))) >> np.uint64(52) for k, x in enumerate(kinds)]).astype(np.int64)

    def class_weights(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exponentials of each token's class weights, and their sums. A few
        clipped steps make the weights, so they can't overflow."""
        logits = self.weights.take(features[0], 0)
        for f in features[1:]:
            logits += self.weights.take(f, 0)
        logits += self.bias
        np.exp(logits, out=logits)
        return logits, logits @ np.ones(CLASSES, np.float32)

    def word_after_word(self, hashes: np.ndarray, classes: np.ndarray, rows: np.ndarray, common: np.ndarray) -> np.ndarray:
        """By how much (log10) the word before changes each token's probability within its
        class. ``common`` tells where the tokens stand among the common words."""
        after, pairs = pair_keys(hashes, classes, rows)
        gain = np.zeros(len(hashes))
        at = self.pairs.find(mixed(after))
        seen = np.flatnonzero(at >= 0)
        left = self.followers[at[seen]]
        gain[seen] = np.log10(left)
        at = np.where(common[seen] >= 0, self.pairs.find(mixed(pairs[seen])), -1)
        paired = np.flatnonzero(at >= 0)
        seen = seen[paired]
        alone = (self.common_counts[common[seen]] + ALPHA) / self.class_sizes[classes[seen]]
        gain[seen] = np.log10(left[paired] + self.followers[at[paired]] / alone)
        return gain


def _word_classes(contexts: np.ndarray) -> np.ndarray:
    """Clusters units by the words that they follow."""
    size = contexts.sum(1)
    prior = contexts.sum(0) + 1
    x = np.sqrt((contexts + 5 * prior / prior.sum()) / (size[:, None] + 5))
    order = np.argsort(-size, kind="stable")
    centers = x[order[:1]]
    frequent = order[: 8 * CLASSES]
    while len(centers) < CLASSES:
        centers = np.vstack([centers, x[frequent[np.argmin((x[frequent] @ centers.T).max(1))]]])
    for _ in range(15):
        nearest = (x @ centers.T).argmax(1)
        for k in range(CLASSES):
            if size[nearest == k].sum():
                centers[k] = (x * size[:, None])[nearest == k].sum(0)
        centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    return (x @ centers.T).argmax(1)


def fit(docs: DataFrame) -> tuple[MaxEntModel, DataFrame]:
    """The model of the texts in ``docs``, and the counts of all words."""
    spark = docs.sparkSession
    counts = tables.saved(count_words(docs), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()

    def above(share: float) -> tuple[Lookup, np.ndarray]:
        rows = counts.where(F.col("n") >= max(1.0, size.n * share)).select("token", "n").toPandas()
        order = np.argsort(own := rows["token"].to_numpy(np.int64).view(np.uint64))
        return Lookup(own[order]), rows["n"].to_numpy(np.int64)[order]

    common, common_counts = above(COMMON_SHARE)
    frequent, _ = above(UNIT_SHARE)
    n_units = len(frequent) + ENDINGS
    model = MaxEntModel(size.n, size.v, common, common_counts, frequent, np.zeros(n_units, np.int64), np.zeros(CLASSES, np.float32), np.zeros((FEATURES, CLASSES), np.float32), np.ones(CLASSES), Lookup(np.zeros(0, np.uint64)), np.zeros(0))

    def contexts(total: np.ndarray, texts: Texts) -> None:
        hashes, endings, rows = tokens(texts)
        units = model.units(hashes, endings)
        inner = np.ones(len(units), bool)
        inner[rows[:-1]] = False
        at = np.flatnonzero(inner)
        before = (mixed(hashes[at - 1]) >> np.uint64(58)).astype(np.int64)
        total += np.bincount(units[at] * CONTEXTS + before, minlength=total.size).reshape(total.shape)

    model.classes = _word_classes(summed(docs, (n_units, CONTEXTS), contexts))

    def class_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            units = model.units(b.column("token").to_numpy().view(np.uint64), b.column("ending").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(model.classes[units]), b.column("n")], names=["class", "n"])

    by_class = counts.mapInArrow(class_of, "class long, n long").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    model.class_sizes = np.full(CLASSES, ALPHA)
    for r in by_class:
        model.class_sizes[r["class"]] = r.n + ALPHA * (r.v + 1)
    model.bias = np.log(model.class_sizes / model.class_sizes.sum()).astype(np.float32)
    for turn in range(ROUNDS):
        batch = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        shared = spark.sparkContext.broadcast(model)

        def gather(total: np.ndarray, texts: Texts) -> None:
            """Adds the observed (above) and expected (below) counts of each class by feature."""
            now = shared.value
            hashes, endings, rows = tokens(texts)
            units = now.units(hashes, endings)
            features, classes = now.features(units, rows), now.classes[units]
            weights, sums = now.class_weights(features)
            # One class after the other in memory, as the counts below read them.
            expected = np.ascontiguousarray((weights / sums[:, None]).T, np.float64)
            for f in features:
                total[:CLASSES] += np.bincount(classes * FEATURES + f, minlength=CLASSES * FEATURES).reshape(CLASSES, FEATURES)
                for k in range(CLASSES):
                    total[CLASSES + k] += np.bincount(f, expected[k], FEATURES)

        seen = summed(batch, (2 * CLASSES, FEATURES), gather).T
        observed, expected = seen[:, :CLASSES], seen[:, CLASSES:]
        spread = expected * (1 - expected / np.maximum(expected.sum(1, keepdims=True), 1e-9))
        step = np.clip((observed - expected) / (spread + 5), -1.5, 1.5)
        model.weights = (model.weights + 0.4 * step).astype(np.float32)
    pairs = count_pairs(docs, model, max(2.0, size.n * PAIR_SHARE)).toPandas()
    order = np.argsort(keys := pairs["key"].to_numpy(np.int64).view(np.uint64))
    found = followers(keys[order], pairs["n"].to_numpy(np.int64)[order])
    # Keys of one context begin alike; for the lookup they are spread.
    spread = np.argsort(keys := mixed(keys[order]))
    model.pairs, model.followers = Lookup(keys[spread]), found[spread]
    return model, counts


def scored(docs: DataFrame, model: MaxEntModel, counts: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (by smoothed word counts alone) and ``score``. ``docs`` needs a
    column ``text``, which is left out of the result, as are columns of these names."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    made = ["__key", "n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c.lower() not in ("text", *made)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shared.value
        for batch in batches:
            for part, texts in slices(batch, "text"):
                hashes, endings, rows = tokens(texts)
                units = now.units(hashes, endings)
                classes = now.classes[units]
                weights, all_weights = now.class_weights(now.features(units, rows))
                chosen = np.log10(weights[np.arange(len(units)), classes] / all_weights)
                at = now.common.find(hashes)
                known = at >= 0
                words = np.where(known, np.log10(now.common_counts[at] + ALPHA), 0.0) if len(now.common) else np.zeros(len(at))
                context = chosen - np.log10(now.class_sizes)[classes] + now.word_after_word(hashes, classes, rows, at)
                sums = [np.add.reduceat(x, rows[:-1]) for x in (known.astype(np.int64), words, context.astype(np.float64))]
                yield pa.RecordBatch.from_arrays([part.column("__key"), part.column("__row"), pa.array(np.diff(rows)), *map(pa.array, sums)], names=["__key", "__row", "n", "common", "words", "context"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value.common
        for batch in batches:
            for part, texts in slices(batch, "text"):
                hashes, _, rows = tokens(texts)
                at = np.flatnonzero(common.find(hashes) < 0)
                row = np.searchsorted(rows, at, "right") - 1
                yield pa.RecordBatch.from_arrays([part.column("__key").take(pa.array(row)), pa.array(hashes[at].view(np.int64))], names=["__key", "token"])

    keyed = docs.select(text_key().alias("__key"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("__row"), "text")
    row_type = keyed.schema["__row"].dataType.simpleString()
    own = tables.saved(keyed.mapInArrow(score, f"__key long, __row {row_type}, n long, common long, words double, context double"), "context-scores")
    # Rare words are looked up by a join. Copies of a text find the same words, once each.
    found = keyed.select("__key", "text").mapInArrow(rare, "__key long, token long").join(counts, "token")
    found = found.groupBy("__key").agg(F.count("*").alias("rare"), F.sum(F.log10(F.col("n") + ALPHA)).alias("rare_words"))
    copies = own.groupBy("__key").agg(F.count("*").alias("copies"))
    found = tables.saved(found.join(copies, "__key").select("__key", (F.col("rare") / F.col("copies")).cast("long").alias("rare"), (F.col("rare_words") / F.col("copies")).alias("rare_words")), "rare-words")
    known = F.col("common") + F.coalesce("rare", F.lit(0))
    words = F.col("words") + F.coalesce("rare_words", F.lit(0.0)) + (F.col("n") - known) * float(np.log10(ALPHA))
    size = float(np.log10(model.total + ALPHA * (model.distinct + 1)))
    return own.join(found, "__key", "left").select(
        "__row.*", F.col("n").alias("n_tokens"), known.alias("n_known"), (words - F.col("n") * size).alias("base_score"), (words + F.col("context")).alias("score")
    )


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The model's and the base probability of every document, learned from nine tenths of them."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    held_out = tables.fold(F.col("doc_id"), 10) == 0
    model, counts = fit(docs.where(~held_out))
    return scored(docs.withColumn("held_out", held_out), model, counts).withColumn("train_tokens", F.lit(model.total).cast("long"))
