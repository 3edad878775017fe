"""What the search index holds against what the source says it should hold."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.operators import crawl, diff
from tablefeed.operators import handles as h
from tablefeed.plans import common, documents, snapshots
from tablefeed.plans.handles import feed_handles
from tablefeed.session import run_folder
from tablefeed.sources import store

MISSING = "missing"
GHOST = "ghost"
DELETE_ACTION = "delete"


def index_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Docids that the index lacks (``missing``) or still holds without a source
    row (``ghost``), and whether a handle in the queue will mend them.

    The index holds the newest stored snapshot, changed by the latest
    acknowledged handle of each docid. Snapshot lines, source rows and handles
    meet in one aggregation by docid, so repeated rows change nothing.
    """
    per, held = _sides(spark, root, F.col("acked_at").isNotNull())
    wanted = F.coalesce("wanted", F.lit(False))
    mends = F.col("last.unsent") & (F.col("last.deletes") == held)
    return per.where(held != wanted).select(
        "docid", F.when(held, F.lit(GHOST)).otherwise(F.lit(MISSING)).alias("problem"), F.coalesce(mends, F.lit(False)).alias("queued")
    )


def _sides(spark: SparkSession, root: str, counts: Column) -> tuple[DataFrame, Column]:
    """Per docid whether the source wants it, and whether the index holds it once the handles
    for which ``counts`` is true have been applied to the newest stored snapshot."""
    stored = snapshots.snapshot_import(spark, root)
    newest = stored.agg(F.max("snap_version")).scalar()
    stored = stored.where(F.col("snap_version") == newest).select("docid", F.lit(True).alias("stored"))

    spec = common.staff_spec(spark, root)
    rows = crawl.accepted(common.crawl_pass(spark, root, common.LATEST_PASS), spec)
    wanted = rows.select(crawl.docid(rows, spec).alias("docid"), F.lit(True).alias("wanted"))

    queue = h.typed(h.with_properties(feed_handles(spark, root)))
    deletes = F.coalesce(F.col("action") == F.lit(DELETE_ACTION), F.lit(False))
    handle = F.struct("queued_at", "handle_id", F.col("acked_at").isNull().alias("unsent"), deletes.alias("deletes"))
    queued = queue.select("docid", handle.alias("last"), F.when(counts, handle).alias("applied"))

    every = stored.unionByName(wanted, allowMissingColumns=True).unionByName(queued, allowMissingColumns=True)
    per = every.groupBy("docid").agg(*[F.max(c).alias(c) for c in ("stored", "wanted", "last", "applied")])
    return per, F.coalesce(~F.col("applied.deletes"), F.col("stored"), F.lit(False))


def index_repair_feed(spark: SparkSession, root: str) -> DataFrame:
    """Documents and deletions that the index needs besides its queue to match the source.

    Once all queued handles are sent, docids that the index holds without a source row are
    deleted, and those that it lacks get their documents. Content is rendered for these only."""
    per, held = _sides(spark, root, F.lit(True))
    wanted = F.coalesce("wanted", F.lit(False))
    # Written once: both parts of the feed start from it.
    wrong = per.where(held != wanted).select("docid", F.when(held, diff.DELETE).otherwise(diff.ADD).alias("action"))
    wrong = spark.read.parquet(store.write_new(wrong, run_folder(spark, "index_repair")))
    deletions = wrong.where(F.col("action") == diff.DELETE).select("docid", F.lit(DELETE_ACTION).alias("action"))
    return documents.row_document_feed(spark, root, wrong).unionByName(deletions, allowMissingColumns=True)


def run_index_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the repairing documents and deletions under ``out`` (by default a new folder), as a
    table and as JSON lines for the queue, and return them."""
    out = out or run_folder(spark, "index_repair_feed")
    feed = spark.read.parquet(store.write_new(index_repair_feed(spark, root), os.path.join(out, "documents")))
    store.write_new(documents.handle_lines(feed).select("handle"), os.path.join(out, documents.LINES), fmt="text")
    return feed
