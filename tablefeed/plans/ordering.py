"""Ordering jobs: docid order by typed key values, null placement, collations,
user sort keys and three-way comparison."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.functions.docid_values import sort_parts
from tablefeed.operators import crawl
from tablefeed.operators.positions import with_position
from tablefeed.plans import common, rows
from tablefeed.session import run_folder
from tablefeed.sources import store
from tablefeed.sources.tables import read_table

# Unicode root collation at each strength.
STRENGTHS = {"primary": "UNICODE_CI_AI", "secondary": "UNICODE_CI", "tertiary": "UNICODE"}


def _latest_with_docid(spark: SparkSession, root: str) -> DataFrame:
    spec = common.staff_spec(spark, root)
    rows = common.crawl_pass(spark, root, common.LATEST_PASS)
    return rows.withColumn("docid", crawl.docid(rows, spec))


def order_docid(spark: SparkSession, root: str) -> DataFrame:
    """Position of each latest-pass row ordered by rec_id, then last_name under
    the tertiary collation (null first), then docid."""
    rows = _latest_with_docid(spark, root).select("rec_id", "last_name", "docid")
    order = [
        F.col("rec_id").asc(),
        F.collate(F.col("last_name"), STRENGTHS["tertiary"]).asc_nulls_first(),
        F.col("docid").asc(),
    ]
    return with_position(rows, order).select("pos", "docid")


def docid_order(docids: DataFrame) -> DataFrame:
    """Position ``pos`` of each ``docid`` in one order for all kinds of them: old-style docids
    first, by code point, then typed ones part by part. Typed docids that can't be decoded have no row.

    Docids and then their sort keys are written before they are used. Otherwise Spark puts the
    expression that makes a docid in each of the many places where its sort key reads it."""
    out = run_folder(docids.sparkSession, "docid_order")
    made = store.written(docids.select("docid"), os.path.join(out, "docids"))
    typed = F.contains("docid", F.lit("/"))
    keyed = store.written(made.select("docid", typed.alias("_typed"), F.when(typed, sort_parts(F.col("docid"))).alias("_parts")), os.path.join(out, "keys"))
    known = keyed.where(~F.col("_typed") | F.col("_parts").isNotNull())
    return with_position(known, ["_typed", "_parts", "docid"], keep=["docid"]).select("pos", "docid")


def stored_docid_order(spark: SparkSession, root: str) -> DataFrame:
    """All docids that were asked about, and those of every key type, in one order."""
    asked = read_table(spark, root, "authz_requests").select("docid")
    return docid_order(asked.union(rows.docid_all_types(spark, root).select("docid")).distinct())


LANGUAGES = ("es", "et", "tr")


def language_order(spark: SparkSession, root: str, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Distinct names with their dense rank in the dictionary order of each language."""
    return reduce(
        DataFrame.unionByName,
        [_ranked(spark, root, language).select(F.lit(language).alias("language"), "last_name", "rank") for language in languages],
    )


def order_nulls(spark: SparkSession, root: str, nulls_low: bool = True) -> DataFrame:
    """Position of each latest-pass row by name with nulls first or last."""
    rows = _latest_with_docid(spark, root).select("rec_id", "last_name", "docid")
    name = F.col("last_name").asc_nulls_first() if nulls_low else F.col("last_name").asc_nulls_last()
    return with_position(rows, [name, F.col("rec_id").asc(), F.col("docid").asc()]).select("pos", "docid", "rec_id")


def order_collated(spark: SparkSession, root: str, strength: str = "tertiary") -> DataFrame:
    """Distinct names with their dense rank under the collation at ``strength``."""
    return _ranked(spark, root, STRENGTHS[strength])


def _ranked(spark: SparkSession, root: str, collation: str) -> DataFrame:
    names = common.source(spark, root).where(F.col("last_name").isNotNull()).select("last_name").distinct()
    names = names.withColumn("_ck", F.collate(F.col("last_name"), collation))
    classes = names.select("_ck").distinct()
    ranked = with_position(classes, [F.col("_ck").asc()], "rank")
    return names.join(ranked, "_ck", "inner").select("last_name", "rank")


def order_by_key(df: DataFrame, sort_key: Column | str, ascending: bool = True) -> DataFrame:
    """Order rows by a user-supplied sort-key expression instead of a collation,
    adding ``sort_key`` and a 1-based ``pos`` (ties broken by docid)."""
    key = F.expr(sort_key) if isinstance(sort_key, str) else sort_key
    with_key = df.withColumn("sort_key", key)
    k = F.col("sort_key").asc_nulls_first() if ascending else F.col("sort_key").desc_nulls_last()
    return with_position(with_key, [k, F.col("docid").asc()])


# Default user sort key: names without case or accents.
CUSTOM_SORT_KEY = "translate(lower(last_name), 'àáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'aaaaaaceeeeiiiinooooouuuuyy')"


def order_custom(spark: SparkSession, root: str, sort_key: str = CUSTOM_SORT_KEY, ascending: bool = False) -> DataFrame:
    """Position of each latest-pass row under a user sort-key expression."""
    rows = _latest_with_docid(spark, root).select("rec_id", "last_name", "docid")
    return order_by_key(rows, sort_key, ascending).select("pos", "docid", "last_name", "sort_key")


def compare(a: Column, b: Column, collation: str) -> Column:
    """-1, 0 or 1 as ``a`` sorts before, equal to or after ``b`` under ``collation``."""
    ca, cb = F.collate(a, collation), F.collate(b, collation)
    return F.when(ca < cb, F.lit(-1)).when(ca > cb, F.lit(1)).otherwise(F.lit(0))


def compare_collated(spark: SparkSession, root: str) -> DataFrame:
    """Per record present in both passes, its pass-1 and pass-2 names compared
    at each strength."""
    src = common.source(spark, root)
    p = F.col(common.PASS_COLUMN)
    # One scan and one aggregation: each pass's greatest name per record.
    pairs = src.groupBy("rec_id").agg(
        F.max(F.when(p == common.EARLIER_PASS, F.col("last_name"))).alias("a"),
        F.max(F.when(p == common.LATEST_PASS, F.col("last_name"))).alias("b"),
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    entries = [
        F.struct(F.lit(s).alias("strength"), compare(F.col("a"), F.col("b"), c).alias("cmp"))
        for s, c in STRENGTHS.items()
    ]
    out = pairs.select("rec_id", "a", "b", F.explode(F.array(*entries)).alias("e"))
    return out.select("rec_id", "e.strength", "a", "b", "e.cmp")


def union_distinct(spark: SparkSession, root: str, strength: str = "secondary") -> DataFrame:
    """Names of both passes, one per collation class, shown by its smallest member."""
    src = common.source(spark, root)
    names = src.where(F.col("last_name").isNotNull()).select("last_name")
    return names.groupBy(F.collate(F.col("last_name"), STRENGTHS[strength]).alias("_ck")).agg(
        F.min("last_name").alias("last_name")
    ).select("last_name")
