"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm import tables


def components(links: DataFrame) -> DataFrame:
    """For every node that ``links`` (columns ``a`` and ``b``) join to a smaller
    one: the ``node`` and its ``component``, the least node that it can reach.

    Alternates two steps until nothing changes, as in Kiveris et al., "Connected
    components in MapReduce and beyond": each node links its larger neighbours,
    then its smaller ones, to the least node around it. No neighbourhood is ever
    gathered in one place, and about log(n) turns suffice."""
    edges = tables.saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(tables.shuffled(least), F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(tables.shuffled(least), F.col("a") == F.col("u")).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = tables.saved(small.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
