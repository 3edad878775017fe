"""Crawl jobs over the staff source: snapshots, the change feed between two
passes, and the reports built on it."""

from __future__ import annotations

import contextlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions import keys
from tablefeed.functions.text import value_text
from tablefeed.operators import crawl, diff
from tablefeed.plans import common
from tablefeed.session import run_folder
from tablefeed.sources import store

SNAPSHOTS = "snapshots"
FEEDS = "feeds"
QUARANTINE = "quarantine"
TOTALS = "totals"
TOTALS_SCHEMA = "pass_no int, rows_read long, documents long, pages long"
# Rows per page of the source reader.
PAGE_ROWS = 500
# Snapshots that a feed is being made from, not yet a version.
STAGED = "staged"
# Rows of a pass with their docid and checksum, or the reason why they are rejected.
JUDGED = "judged"


def crawl_snapshot(spark: SparkSession, root: str, pass_no: int = common.LATEST_PASS) -> DataFrame:
    """One (docid, sum) per accepted row of a pass, tagged with the pass as version."""
    spec = common.staff_spec(spark, root)
    rows = common.crawl_pass(spark, root, pass_no)
    return crawl.snapshot(rows, spec).withColumn("snap_version", F.lit(pass_no).cast("int"))


def run_crawl_snapshot(
    spark: SparkSession, root: str, out: str | None = None, pass_no: int = common.LATEST_PASS
) -> DataFrame:
    """Write a pass's snapshot as a new version under ``out`` (by default a new
    folder) and quarantine the rows that cannot be rendered. Earlier versions
    stay in place. The pass is read once: docids, checksums and rejected rows go
    to a narrow table, which is then split, and the totals are counted on the way."""
    out = out or run_folder(spark, "crawl_snapshot")
    spec = common.staff_spec(spark, root)
    rows = common.crawl_pass(spark, root, pass_no)
    seen = Observation()
    judged = crawl.judged(rows, spec, crawl.docid(rows, spec).alias("docid"), crawl.checksum(rows, spec).alias("sum"))
    judged = judged.observe(seen, F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("reason").isNull()).alias("documents"))
    judged = store.written(judged, store.version_path(os.path.join(out, JUDGED), pass_no))
    store.write_version(crawl.set_aside(judged), os.path.join(out, QUARANTINE, "rows"), pass_no)
    snapshot = judged.where(F.col("reason").isNull()).select("docid", "sum", F.lit(pass_no).cast("int").alias("snap_version"))
    store.write_bucketed(snapshot, os.path.join(out, SNAPSHOTS), pass_no, "docid")
    totals = (pass_no, seen.get["rows_read"], seen.get["documents"], -(-seen.get["rows_read"] // PAGE_ROWS))
    store.write_version(spark.createDataFrame([totals], TOTALS_SCHEMA), os.path.join(out, TOTALS), pass_no)
    return store.read_version(spark, os.path.join(out, SNAPSHOTS), pass_no)


def pass_snapshot(
    spark: SparkSession, root: str, pass_no: int, spec: crawl.CrawlSpec | None = None, carry: dict | None = None, keep=()
) -> DataFrame:
    """A pass's snapshot reduced to one row per docid (greatest sum)."""
    spec = spec or common.staff_spec(spark, root)
    snap = crawl.snapshot(common.crawl_pass(spark, root, pass_no), spec, keep=keep)
    return crawl.one_per_docid(snap, carry)


def _tagged(spark: SparkSession, root: str, spec: crawl.CrawlSpec, keep=()) -> DataFrame:
    """Snapshot rows of both passes in one scan, tagged new (latest pass) or old."""
    rows = common.source(spark, root).where(F.col(common.PASS_COLUMN).isin(common.EARLIER_PASS, common.LATEST_PASS))
    snap = crawl.snapshot(rows, spec, keep=[common.PASS_COLUMN, *keep])
    return snap.withColumn(diff.SIDE, F.col(common.PASS_COLUMN) == F.lit(common.LATEST_PASS))


def _feed(spark: SparkSession, root: str, spec: crawl.CrawlSpec | None = None, extra=()) -> DataFrame:
    """The change feed between the passes: one scan and one aggregation."""
    spec = spec or common.staff_spec(spark, root)
    return diff.feed_from_sides(_tagged(spark, root, spec, keep=extra), extra=extra)


def crawl_change_feed(spark: SparkSession, root: str, spec: crawl.CrawlSpec | None = None) -> DataFrame:
    """ADD / UPDATE / DELETE feed that brings the index from pass 1 to pass 2."""
    return diff.feed_columns(_feed(spark, root, spec))


def run_change_feed(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    old_pass: int | None = common.EARLIER_PASS,
    new_pass: int = common.LATEST_PASS,
    max_delete_share: float | None = None,
    on_feed: Callable[[], None] | None = None,
) -> DataFrame:
    """Write the feed of ``new_pass`` against the stored snapshot of ``old_pass``,
    then store the new snapshot, all under ``out`` (by default a new folder).

    The old snapshot is read from the store (written first if this is the
    first run); without an ``old_pass`` the index is taken as empty. See
    :func:`publish` for the order of the writes and what a rerun does.
    """
    out = out or run_folder(spark, "crawl_change_feed")
    if old_pass is not None and not store.is_committed(spark, os.path.join(out, SNAPSHOTS), old_pass):
        run_crawl_snapshot(spark, root, out, old_pass)
    snapshot = crawl_snapshot(spark, root, new_pass)
    return publish(spark, out, snapshot, new_pass, old_pass, max_delete_share, on_feed)


def publish(
    spark: SparkSession,
    out: str,
    snapshot: DataFrame | None,
    version: int,
    previous: int | None,
    max_delete_share: float | None = None,
    on_feed: Callable[[], None] | None = None,
) -> DataFrame:
    """Write the feed from stored snapshot ``previous`` (None: an empty index)
    to ``snapshot``, then store ``snapshot`` as ``version``; return the feed.
    Without a ``snapshot``, the one that lies under ``STAGED`` already is taken.

    The new snapshot is written once, bucketed by docid like the stored one, so
    neither is shuffled for the comparison; it becomes the stored version by a
    change of its folder. The feed is written before the new snapshot version; a
    rerun after a stop finds the committed feed and does not write it again,
    and takes the snapshot that the feed was made from. ``on_feed`` is called
    between the two, to hand the feed on; if it fails, the run stops there.

    Before the feed is written, the share of earlier documents it would
    delete is checked against ``max_delete_share``, if the caller sets one,
    so an empty or broken source cannot wipe the index.
    """
    staged, snaps, feeds = (os.path.join(out, name) for name in (STAGED, SNAPSHOTS, FEEDS))
    if not store.is_committed(spark, feeds, version):
        if snapshot is not None:
            store.write_bucketed(snapshot, staged, version, "docid")
        new = store.read_bucketed(spark, staged, version, "docid")
        old = new.where(F.lit(False)) if previous is None else store.read_bucketed(spark, snaps, previous, "docid")
        feed = diff.feed_columns(diff.stored_change_feed(old, new))
        if max_delete_share is not None:
            _check_delete_share(feed, old, max_delete_share)
        store.write_version(feed, feeds, version)
    if not store.is_committed(spark, snaps, version):
        if on_feed is not None:
            on_feed()
        store.move_version(spark, staged, snaps, version)
    return store.read_version(spark, feeds, version)


def publish_by_value(spark: SparkSession, out: str, old: DataFrame, new: DataFrame, version: int) -> DataFrame:
    """:func:`publish` for a source whose key columns changed their types since snapshot
    ``old``: records are matched by key value, and documents keep the docids by which the
    index knows them, in the feed and in the stored snapshot."""
    snaps, feeds, staged = (os.path.join(out, name) for name in (SNAPSHOTS, FEEDS, STAGED))
    if not store.is_committed(spark, staged, version):
        store.write_version(diff.matched_by_value(old, new), staged, version)
    matched = store.read_version(spark, staged, version)
    if not store.is_committed(spark, feeds, version):
        store.write_version(diff.matched_feed(matched), feeds, version)
    if not store.is_committed(spark, snaps, version):
        kept = matched.where(F.col("new_docid").isNotNull())
        store.write_bucketed(kept.select(F.coalesce("old_docid", "new_docid").alias("docid"), F.col("new_sum").alias("sum")), snaps, version, "docid")
    return store.read_version(spark, feeds, version)


class Stopped(Exception):
    """A run was stopped on purpose between its feed and its snapshot."""


def feeds_after_restarts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every stored feed after each pass's run was stopped between its two
    writes and run again, and the last one once more after its end.

    The index starts empty. A consumer must find each change of each version
    once, as if nothing had been stopped.
    """
    out = out or run_folder(spark, "feeds_after_restarts")

    def stop():
        raise Stopped

    for old_pass, new_pass in ((None, common.EARLIER_PASS), (common.EARLIER_PASS, common.LATEST_PASS)):
        with contextlib.suppress(Stopped):
            run_change_feed(spark, root, out, old_pass, new_pass, on_feed=stop)
        run_change_feed(spark, root, out, old_pass, new_pass)
    run_change_feed(spark, root, out)
    feeds = store.read_all(spark, os.path.join(out, FEEDS))
    return feeds.select(store.VERSION_COLUMN, "docid", "action", "old_sum", "new_sum")


def _check_delete_share(feed: DataFrame, old_snap: DataFrame, limit: float) -> None:
    deletes = feed.where(F.col("action") == diff.DELETE).count()
    before = old_snap.select("docid").distinct().count()
    if before and deletes / before > limit:
        raise RuntimeError(
            f"the feed would delete {deletes} of {before} documents (over {limit:.0%}); "
            "check the source or pass max_delete_share=None"
        )


def diff_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Docids only in the latest pass, with their greatest sum."""
    feed = _feed(spark, root)
    return feed.where(F.col("action") == diff.ADD).select("docid", F.col("new_sum").alias("sum"))


def diff_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Docids gone from the latest pass, with their greatest earlier sum."""
    feed = _feed(spark, root)
    return feed.where(F.col("action") == diff.DELETE).select("docid", F.col("old_sum").alias("sum"))


def diff_updates(spark: SparkSession, root: str) -> DataFrame:
    """Docids in both passes whose greatest sums differ."""
    feed = _feed(spark, root)
    return feed.where(F.col("action") == diff.UPDATE).select("docid", "old_sum", "new_sum")


def diff_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of changes per action between the two passes."""
    return diff.summary(_feed(spark, root))


def changed_docs(spark: SparkSession, root: str) -> DataFrame:
    """Full latest-pass rows of added or updated docids, with docid and action.

    The feed is computed on narrow (docid, sum) pairs; only then are the
    wide rows joined back, so content never travels through the diff.
    """
    spec = common.staff_spec(spark, root)
    rows = common.crawl_pass(spark, root, common.LATEST_PASS)
    rows = rows.withColumn("docid", crawl.docid(rows, spec))
    out = diff.changed_rows(rows, _feed(spark, root, spec))
    source_cols = [c for c in common.source(spark, root).columns]
    return out.select("docid", "action", *source_cols)


def update_causes(spark: SparkSession, root: str) -> DataFrame:
    """The columns whose text differs between the passes, for each updated docid.

    The rows that count are the accepted ones with the greatest sum, as in the feed.
    Only rows of updated docids are shuffled with their values."""
    spec = common.staff_spec(spark, root)
    rows = crawl.accepted(common.source(spark, root), spec)
    rows = rows.withColumn("sum", crawl.checksum(rows, spec)).withColumn("docid", crawl.docid(rows, spec))
    texts = [F.coalesce(value_text(F.col(c), rows.schema[c].dataType), F.lit("")) for c in spec.columns]
    both = diff.changed_rows(rows, crawl_change_feed(spark, root, spec), [diff.UPDATE])
    new, held = F.col(common.PASS_COLUMN) == common.LATEST_PASS, F.array(*texts)
    sides = both.groupBy("docid").agg(
        F.max(F.when(~new, F.struct("sum", held.alias("texts")))).alias("o"), F.max(F.when(new, F.struct("sum", held.alias("texts")))).alias("n")
    )
    names = F.array(*map(F.lit, spec.columns))
    columns = sides.select("docid", F.explode(F.arrays_zip(names.alias("name"), F.col("o.texts").alias("old"), F.col("n.texts").alias("new"))).alias("c"))
    return columns.where("c.old <> c.new").select("docid", F.col("c.name").alias("column_name"), F.col("c.old").alias("old_value"), F.col("c.new").alias("new_value"))


def dept_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Changes per department (as stored) and action."""
    feed = _feed(spark, root, extra=["dept_code"])
    dept = F.when(F.col("action") == diff.DELETE, F.col("old_dept_code")).otherwise(F.col("new_dept_code"))
    return feed.groupBy(dept.alias("dept_code"), "action").agg(F.count(F.lit(1)).alias("changes"))


def late_modifications(spark: SparkSession, root: str) -> DataFrame:
    """Updated docids whose latest last-modified time is missing or older
    than the start of the earlier pass: a time-based crawl misses them."""
    feed = _feed(spark, root, extra=[common.LAST_MODIFIED])
    start = common.crawl_pass(spark, root, common.EARLIER_PASS).agg(F.min(common.EXTRACTED_COLUMN)).scalar()
    lm = F.col(f"new_{common.LAST_MODIFIED}")
    return feed.where((F.col("action") == diff.UPDATE) & (lm.isNull() | (lm < start))).select(
        "docid", lm.alias(common.LAST_MODIFIED)
    )


# Unicode root collation at primary strength: case and accents ignored.
PRIMARY = "UNICODE_CI_AI"


def diff_collated(spark: SparkSession, root: str, collation: str = PRIMARY) -> DataFrame:
    """Feed that matches records by key value under a collation, so a name
    whose case or accents changed is one UPDATE instead of DELETE plus ADD.

    Per pass, rows with the same match key collapse to the greatest docid and,
    for it, the greatest sum; both passes are compared in one aggregation.
    """
    spec = common.staff_spec(spark, root)
    tagged = _tagged(spark, root, spec, keep=list(spec.key))
    match = [F.col(spec.key[0]).alias("_k0")]
    for i, name in enumerate(spec.key[1:], 1):
        c = F.col(name)
        text = c if isinstance(tagged.schema[name].dataType, T.StringType) else c.cast("string")
        match += [c.isNull().alias(f"_n{i}"), F.collate(F.coalesce(text, F.lit("")), collation).alias(f"_k{i}")]
    new = F.col(diff.SIDE)
    best = F.struct("docid", "sum")
    per = tagged.groupBy(*match).agg(
        F.max(F.when(~new, best)).alias("_o"), F.max(F.when(new, best)).alias("_n")
    )
    action = (
        F.when(F.col("_o").isNull(), F.lit(diff.ADD))
        .when(F.col("_n").isNull(), F.lit(diff.DELETE))
        .when(~F.col("_o.sum").eqNullSafe(F.col("_n.sum")), F.lit(diff.UPDATE))
    )
    out = per.select(
        F.coalesce(F.col("_n.docid"), F.col("_o.docid")).alias("docid"),
        action.alias("action"),
        F.col("_o.sum").alias("old_sum"),
        F.col("_n.sum").alias("new_sum"),
    )
    return out.where(F.col("action").isNotNull())


def row_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every row of both passes, accepted or rejected with a reason."""
    spec = common.staff_spec(spark, root)
    rows = common.source(spark, root)
    reason = crawl.reject_reason(rows, spec)
    return rows.select(*spec.key, common.PASS_COLUMN, reason.isNull().alias("accepted"), reason.alias("reason"))


def run_row_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write rejected rows with their reason to the quarantine table under
    ``out`` (by default a new folder), and tell of every row whether it passed.
    The source is read once."""
    out = out or run_folder(spark, "row_rejects")
    spec = common.staff_spec(spark, root)
    found = [*spec.key, common.PASS_COLUMN]
    judged = store.written(crawl.judged(common.source(spark, root), spec, *found), os.path.join(out, JUDGED))
    store.write_partitioned(crawl.set_aside(judged), os.path.join(out, QUARANTINE, "rows_by_pass"), common.PASS_COLUMN)
    return judged.select(*found, F.col("reason").isNull().alias("accepted"), "reason")


def pass_totals(spark: SparkSession, root: str, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Rows read, documents built, distinct docids and pages per pass."""
    spec = common.staff_spec(spark, root)
    rows = common.source(spark, root)
    ok = crawl.reject_reason(rows, spec).isNull()
    did = keys.docid(rows.schema, spec.key)
    per = rows.select(common.PASS_COLUMN, ok.alias("ok"), did.alias("docid")).groupBy(common.PASS_COLUMN).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("ok")).alias("documents"),
        F.count_distinct(F.when(F.col("ok"), F.col("docid"))).alias("distinct_docids"),
    )
    return per.withColumn("pages", F.ceil(F.col("rows_read") / F.lit(page_rows)).cast("bigint"))
