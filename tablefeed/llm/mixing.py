"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixture, by characters. A document is
repeated as often as a Poisson variable with mean ``share * total / size of the
source`` says. The variable comes from inverting the distribution at a number
between 0 and 1 that is hashed from the document and a seed, so a rerun or a
retried task makes the same mixture. The copies are then shuffled globally.

A source may be so small that its mean is very high. Such a mean is split into
equal parts, and each part draws its own copies: the sum of Poisson variables is
a Poisson variable whose mean is the sum of theirs.

A null source is a source of its own. Null and empty texts count as one
character, so a source of empty texts has a finite rate. Repeated rows draw the
same number of copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import tables

SEED = 17
#: The greatest mean that is drawn at once; higher ones are drawn in parts.
PART_RATE = 64.0


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The mean number of copies of each source's documents, as columns
    ``source`` and ``rate``. ``weights`` gives relative target shares, 0 for
    sources not named; without it all sources weigh the same. The mixture is
    about as large as the input."""
    sizes = docs.groupBy("source").agg(F.sum(F.greatest(F.coalesce(F.length("text"), F.lit(1)), F.lit(1))).alias("size"))
    weight = F.lit(1.0)
    if weights is not None:
        weight = F.lit(0.0)
        for source, share in weights.items():
            weight = F.when(F.col("source").eqNullSafe(source), F.lit(float(share))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.nullif(F.col("all_weight"), F.lit(0.0)) * F.col("all_size") / F.col("size")
    row = total.first()
    fixed = {"all_size": F.lit(row.all_size), "all_weight": F.lit(row.all_weight)}
    return sizes.withColumns(fixed).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative probabilities of 0, 1, 2, ... copies for a ``rate`` of at most
    :data:`PART_RATE`, as far as doubles can tell them from 1."""
    last = int(PART_RATE + 12 * math.sqrt(PART_RATE) + 12)
    start = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        return F.struct(p.alias("p"), (state["sum"] + p).alias("sum"), F.concat(state["steps"], F.array(state["sum"] + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(last)), start, add, lambda s: s["steps"])


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = SEED) -> DataFrame:
    """The mixture: the rows of ``docs``, each as often as it was drawn, in
    random order."""
    # One narrow row per source, written so that Spark plans the join by its true size.
    parts = F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1))
    steps = tables.saved(
        source_rates(docs, weights).select(F.col("source").alias("__source"), parts.alias("__parts"), poisson_steps(F.col("rate") / parts).alias("__steps")), "source-rates"
    )
    drawn = docs.join(steps, F.col("source").eqNullSafe(F.col("__source")), "left").withColumn("__key", F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")))
    drawn = drawn.withColumn("__part", F.explode(F.sequence(F.lit(1), F.col("__parts"))))
    place = F.pmod(F.xxhash64("__key", "__part"), F.lit(1 << 52)) / float(1 << 52)
    copies = F.size(F.filter("__steps", lambda p: p <= F.col("__place")))
    drawn = drawn.withColumn("__place", place).withColumn("__copies", copies).where("__copies > 0")
    copied = drawn.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    ordered = copied.withColumn("__order", F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("__place"), F.col("__copy")))
    return ordered.repartition("__order").sortWithinPartitions("__order").select(*docs.columns)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, replicated so that every source has the same weight."""
    return mix(tables.read(spark, root, "documents"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mix(docs)
