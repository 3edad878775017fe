"""Paging jobs: offset pages, keyset pages, page numbers, cursors and a
complete keyset traversal of a pass."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.operators import crawl
from tablefeed.operators.keyset import keyset_pages
from tablefeed.operators.positions import with_group_position, with_position
from tablefeed.plans import common
from tablefeed.session import run_folder
from tablefeed.sources import store

PAGE_ROWS = 500
START_CURSOR = -1
# Pages written together by the traversal.
RANGE_PAGES = 1_000_000


def _latest(spark: SparkSession, root: str) -> DataFrame:
    spec = common.staff_spec(spark, root)
    rows = common.crawl_pass(spark, root, common.LATEST_PASS)
    return rows.withColumn("docid", crawl.docid(rows, spec))


def _row_order():
    """Key order of rows: rec_id, then docid.

    The full order breaks remaining ties by body text, but rows tied on
    (rec_id, docid) have equal rec_id and last_name (a docid encodes both), so
    they are alike in every column these jobs return and their order among
    themselves cannot change a result. Leaving the body out keeps large text
    out of the global sort, its shuffle and the checkpoint.
    """
    return [F.col("rec_id").asc(), F.col("docid").asc()]


def page_offset(spark: SparkSession, root: str, skip: int = 1000, size: int = PAGE_ROWS) -> DataFrame:
    """Rows at positions skip+1 .. skip+size of the key order."""
    rows = _latest(spark, root).select("rec_id", "last_name", "docid")
    page = with_position(rows, _row_order()).where((F.col("pos") > skip) & (F.col("pos") <= skip + size))
    return page.select("pos", "rec_id", "last_name")


def page_keyset(spark: SparkSession, root: str, cursor: int = START_CURSOR, size: int = PAGE_ROWS) -> DataFrame:
    """Next keyset page after ``cursor``: the first ``size`` rows by rec_id plus
    any rows sharing the last one's rec_id, and the new cursor."""
    rows = common.crawl_pass(spark, root, common.LATEST_PASS).where(F.col("rec_id") > F.lit(cursor))
    edge = rows.select("rec_id").orderBy("rec_id").limit(size).agg(F.max("rec_id")).scalar()
    page = rows.where(F.col("rec_id") <= edge)
    return page.select("rec_id", "last_name", edge.alias("next_cursor"))


def page_numbers(spark: SparkSession, root: str, size: int = PAGE_ROWS) -> DataFrame:
    """The 0-based page of every row of each pass, in key order."""
    spec = common.staff_spec(spark, root)
    rows = common.source(spark, root)
    rows = rows.withColumn("docid", crawl.docid(rows, spec)).select(common.PASS_COLUMN, "rec_id", "last_name", "docid")
    pos = with_group_position(rows, [common.PASS_COLUMN], _row_order(), "k")
    return pos.select(common.PASS_COLUMN, "rec_id", "last_name", F.floor((F.col("k") - 1) / F.lit(size)).cast("bigint").alias("page"))


def cursor_max(spark: SparkSession, root: str, cursor: int = START_CURSOR) -> DataFrame:
    """Polling cursor per pass: the greatest delivered key, never below the start."""
    rows = common.source(spark, root)
    return rows.groupBy(common.PASS_COLUMN).agg(
        F.greatest(F.lit(cursor).cast("bigint"), F.coalesce(F.max("rec_id"), F.lit(cursor).cast("bigint"))).alias("cursor")
    )


def keyset_traversal(spark: SparkSession, root: str, size: int = PAGE_ROWS, cursor: int = START_CURSOR) -> DataFrame:
    """Page of every latest-pass row when the pass is walked in keyset pages of
    at most ``size`` rows (rows sharing the page's last key join that page)."""
    rows = common.crawl_pass(spark, root, common.LATEST_PASS).where(F.col("rec_id") > F.lit(cursor))
    return keyset_pages(rows.select("rec_id", "last_name"), "rec_id", size)


def run_keyset_traversal(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    size: int = PAGE_ROWS,
    range_pages: int = RANGE_PAGES,
    max_ranges: int | None = None,
) -> DataFrame:
    """Walk the pass in keyset pages and write them under ``out`` (by default a
    new folder), ``range_pages`` pages at a time.

    The pages of all rows above the cursor are assigned in one distributed
    pass; each range is one committed write. The cursor is the greatest key of
    the committed ranges, so after a stop the walk goes on behind the last
    range that was written completely. ``max_ranges`` ends this run early; a
    later run with the same ``out`` continues it.
    """
    out = os.path.join(out or run_folder(spark, "keyset_traversal"), "ranges")
    reached = (F.max("rec_id"), F.max("page"))
    cursor, page = START_CURSOR, 0
    done = store.committed_versions(spark, out)
    if done:
        key, last = store.read_all(spark, out).agg(*reached).first()
        if key is not None:
            cursor, page = key, last + 1
    first = version = max(done, default=0) + 1
    while True:
        rows = keyset_traversal(spark, root, size, cursor).where(F.col("page") < range_pages)
        store.write_version(rows.withColumn("page", (F.col("page") + F.lit(page)).cast("int")), out, version)
        key, last = store.read_version(spark, out, version).agg(*reached).first()
        if key is None or last + 1 < page + range_pages or version + 1 - first == max_ranges:
            return store.read_all(spark, out).drop(store.VERSION_COLUMN)
        cursor, page, version = key, last + 1, version + 1
