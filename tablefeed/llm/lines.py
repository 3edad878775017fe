"""Removal of boilerplate lines: lines that many different sites carry.

A line's spread is the number of distinct sites (the column ``source``) that
have it. HyperLogLog sketches per line hash, merged by aggregation, estimate
the spread in fixed space per line. A line clearly above the threshold is
boilerplate, one clearly below is not, and for those in between the distinct
sites are counted exactly. One document, the one with the least id, keeps a
boilerplate line; it goes from all others, so no text is lost from the corpus.

Lines end at line feeds and are compared without blanks at their ends; blank
lines are never removed. A null site is no site, a null text stays null, and
repeated rows are treated alike. Rows without an id share the id null, which
comes after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import tables

#: Distinct sites from which on a line is boilerplate.
MIN_SITES = 8
#: HyperLogLog sketches have 2**9 registers: a standard error of 1.04 / sqrt(2**9) = 4.6 %.
SKETCH_LOG2 = 9
#: Estimates this close to the threshold are settled by exact counts: five standard errors.
NEAR = 0.23


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _document_lines(docs: DataFrame) -> DataFrame:
    """Each document's distinct lines by their hashes."""
    full = F.filter(_lines(F.col("text")), lambda x: F.trim(x) != "")
    return docs.select("doc_id", "source", F.explode(F.array_distinct(F.transform(full, _hash))).alias("line"))


def boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The boilerplate lines: ``line`` (a hash) and ``home``, the least
    ``doc_id`` that has it."""
    lines = _document_lines(docs)
    sketched = lines.groupBy("line").agg(F.hll_sketch_agg("source", SKETCH_LOG2).alias("sites"), F.min("doc_id").alias("home"))
    spread = sketched.select("line", "home", F.hll_sketch_estimate("sites").alias("sites")).where(F.col("sites") >= min_sites * (1 - NEAR))
    spread = tables.saved(spread, "line-spread")
    clear = F.col("sites") > min_sites * (1 + NEAR)
    pairs = lines.select("line", "source").join(spread.where(~clear).select("line"), "line", "left_semi")
    counted = pairs.groupBy("line").agg(F.countDistinct("source").alias("n")).where(F.col("n") >= min_sites)
    return spread.where(clear).select("line", "home").union(spread.join(counted, "line").select("line", "home"))


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and with the
    columns ``n_lines`` (before) and ``n_removed``, which replace columns of
    these names. Other columns stay as they are."""
    shared = tables.saved(boilerplate(docs, min_sites), "boilerplate")
    found = _document_lines(docs).join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("home")))
    drop = found.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("line").alias("__drop"))
    docs = docs.drop("n_lines", "n_removed")
    joined = docs.join(drop, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    lines = _lines(F.col("text"))
    stays = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("__drop", _hash(x)))
    kept = F.when(F.col("__drop").isNull(), lines).otherwise(stays)
    joined = joined.withColumn("__kept", kept)
    text = F.when(F.col("__drop").isNull(), F.col("text")).otherwise(F.array_join("__kept", "\n"))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        n_lines.alias("n_lines"),
        (n_lines - F.coalesce(F.size("__kept"), F.lit(0))).alias("n_removed"),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return without_boilerplate(tables.read(spark, root, "documents").select("doc_id", "source", "text"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without boilerplate lines, ``n_chars`` brought up to date.
    Other columns stay as they are, whatever their names."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("__others")
    out = without_boilerplate(docs.select("doc_id", "source", "text", others))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return out.select(*[changed.get(c, F.col(f"__others.`{c}`")) for c in docs.columns])
