import os

import pytest
from pyspark.sql import functions as F

from tablefeed.operators import crawl, diff
from tablefeed.plans import common
from tablefeed.plans import crawl as jobs
from tablefeed.plans import documents
from tablefeed.sources import store
from tests.conftest import rows_of


def _sql(name):
    with open(os.path.join("tablefeed", "plans", "sql", f"{name}.sql")) as fh:
        return fh.read()


def _duck_rows(duck, name):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in duck.sql(_sql(name)).fetchall())


def test_feed_against_itself_is_empty(spark, sf001):
    spec = common.staff_spec(spark, sf001)
    snap = crawl.one_per_docid(crawl.snapshot(common.crawl_pass(spark, sf001, 2), spec))
    assert diff.change_feed(snap, snap).count() == 0


def test_parts_equal_feed_actions(spark, sf001):
    feed = jobs.crawl_change_feed(spark, sf001)
    adds = feed.where("action = 'ADD'").select("docid", F.col("new_sum").alias("sum"))
    dels = feed.where("action = 'DELETE'").select("docid", F.col("old_sum").alias("sum"))
    ups = feed.where("action = 'UPDATE'").select("docid", "old_sum", "new_sum")
    assert rows_of(jobs.diff_inserts(spark, sf001)) == rows_of(adds)
    assert rows_of(jobs.diff_deletes(spark, sf001)) == rows_of(dels)
    assert rows_of(jobs.diff_updates(spark, sf001)) == rows_of(ups)


def test_add_minus_delete_is_docid_growth(spark, sf001):
    s = {r["action"]: r["changes"] for r in jobs.diff_summary(spark, sf001).collect()}
    old = jobs.pass_snapshot(spark, sf001, 1).count()
    new = jobs.pass_snapshot(spark, sf001, 2).count()
    assert s.get("ADD", 0) - s.get("DELETE", 0) == new - old


def test_feed_plan_is_one_scan_and_one_shuffle(spark, sf001):
    plan = jobs.crawl_change_feed(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pass_filter_reaches_scan(spark, sf001):
    df = jobs.crawl_snapshot(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(pass_no,2)" in text


def test_changed_docs_are_added_or_updated_rows(spark, sf001):
    docs = jobs.changed_docs(spark, sf001)
    feed = jobs.crawl_change_feed(spark, sf001).where("action in ('ADD','UPDATE')")
    assert docs.select("docid").distinct().count() <= feed.count()
    assert docs.join(feed, "docid", "left_anti").count() == 0
    assert docs.where("pass_no <> 2").count() == 0


def test_collated_diff_turns_case_change_into_update(spark, sf001):
    exact = jobs.crawl_change_feed(spark, sf001)
    coll = jobs.diff_collated(spark, sf001)
    n_exact = {r["action"]: r["count"] for r in exact.groupBy("action").count().collect()}
    n_coll = {r["action"]: r["count"] for r in coll.groupBy("action").count().collect()}
    assert n_coll["ADD"] <= n_exact["ADD"] and n_coll["DELETE"] <= n_exact["DELETE"]
    assert n_coll["UPDATE"] >= n_exact["UPDATE"]


def test_run_change_feed_writes_once_and_keeps_versions(spark, sf001, out_dir):
    first = rows_of(jobs.run_change_feed(spark, sf001, out_dir))
    assert first == rows_of(jobs.crawl_change_feed(spark, sf001))
    snaps = os.path.join(out_dir, jobs.SNAPSHOTS)
    assert store.is_committed(spark, snaps, 1) and store.is_committed(spark, snaps, 2)
    again = rows_of(jobs.run_change_feed(spark, sf001, out_dir))
    assert again == first
    assert store.read_version(spark, os.path.join(out_dir, jobs.FEEDS), 2).count() == len(first)


def test_snapshot_is_stored_as_returned(spark, sf001, out_dir):
    stored = jobs.run_crawl_snapshot(spark, sf001, out_dir)
    assert stored.columns == ["docid", "sum", "snap_version"]
    assert rows_of(stored) == rows_of(jobs.crawl_snapshot(spark, sf001))


def test_feed_stopped_before_its_snapshot_is_not_written_again(spark, sf001, out_dir):
    jobs.run_crawl_snapshot(spark, sf001, out_dir, 1)
    snap = jobs.crawl_snapshot(spark, sf001, 2)
    store.write_version(snap, os.path.join(out_dir, jobs.STAGED), 2)
    made = jobs.crawl_change_feed(spark, sf001).limit(3)
    store.write_version(made, os.path.join(out_dir, jobs.FEEDS), 2)
    assert jobs.run_change_feed(spark, sf001, out_dir).count() == 3
    assert rows_of(store.read_version(spark, os.path.join(out_dir, jobs.SNAPSHOTS), 2)) == rows_of(snap)


def test_rejects_are_quarantined(spark, sf001, out_dir):
    jobs.run_row_rejects(spark, sf001, out_dir)
    bad = store.read_latest(spark, os.path.join(out_dir, jobs.QUARANTINE, "rows_by_pass"))
    flags = jobs.row_rejects(spark, sf001)
    assert bad.count() == flags.where("not accepted").count()
    assert flags.count() == common.source(spark, sf001).count()


def test_delete_guard_stops_an_emptied_source(spark, sf001, out_dir, tmp_path):
    jobs.run_crawl_snapshot(spark, sf001, out_dir, 1)
    empty_root = tmp_path / "tables"
    empty_root.mkdir()
    for name in ("crawl_settings", "source_rows"):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "source_rows":
            df = df.where("pass_no = 1")
        df.write.parquet(str(empty_root / f"{name}.parquet"))
    with pytest.raises(RuntimeError, match="would delete"):
        jobs.run_change_feed(spark, str(empty_root), out_dir, max_delete_share=0.5)
    # Without a limit from the caller, the feed is written.
    feed = jobs.run_change_feed(spark, str(empty_root), out_dir)
    assert {r.action for r in feed.select("action").distinct().collect()} == {"DELETE"}


def test_stored_snapshots_are_compared_without_a_shuffle(spark, sf001, out_dir, monkeypatch):
    plans = []
    change_feed = diff.stored_change_feed

    def seen(old, new):
        feed = change_feed(old, new)
        plans.append(feed._jdf.queryExecution().executedPlan().toString())
        return feed

    monkeypatch.setattr(diff, "stored_change_feed", seen)
    assert rows_of(jobs.run_change_feed(spark, sf001, out_dir)) == rows_of(jobs.crawl_change_feed(spark, sf001))
    assert "Bucketed: true" in plans[0] and "Exchange" not in plans[0]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed")]


def test_totals_are_counted_by_the_crawl(spark, sf001, out_dir):
    jobs.run_crawl_snapshot(spark, sf001, out_dir)
    counted = store.read_version(spark, os.path.join(out_dir, jobs.TOTALS), 2)
    want = jobs.pass_totals(spark, sf001).where("pass_no = 2").select(*counted.columns)
    assert rows_of(counted) == rows_of(want)


def test_unchanged_rows_are_filtered_before_the_shuffle(spark, sf001, out_dir):
    path = store.write_new(jobs.crawl_change_feed(spark, sf001), out_dir)
    size = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", size: "0"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = documents.row_document_feed(spark, sf001, spark.read.parquet(path))
        assert "might_contain" in found._jdf.queryExecution().executedPlan().toString()
        docids = rows_of(found, ["docid"])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert docids == rows_of(documents.row_document_feed(spark, sf001), ["docid"])
