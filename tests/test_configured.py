import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tablefeed.plans import attachments, configured, crawl, documents, rows
from tablefeed.sources import store
from tablefeed.sources.tables import read_table


@pytest.fixture(scope="module")
def crawled(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("configured"))
    docs = configured.configured_document_feed(spark, data_dir, out).cache()
    return docs, configured.configured_change_feed(spark, data_dir, out).cache(), out


def test_each_setting_has_its_own_feed(spark, data_dir, crawled):
    _, feed, _ = crawled
    modes = {(r[0], r[1]) for r in feed.select("setting_id", "mode_used").distinct().collect()}
    assert modes == {(1, "noExt"), (2, "url"), (3, "docId"), (4, "lob"), (5, "lob")}
    plain = crawl.crawl_change_feed(spark, data_dir)
    assert rows_of(feed.where("setting_id = 1"), plain.columns) == rows_of(plain)
    sums = attachments.lob_checksum(spark, data_dir).select(F.concat(F.lit("B/"), "att_id").alias("docid"), "sum")
    sums = sums.join(feed.where("setting_id = 4"), "docid")
    assert sums.count() > 0 and sums.where("sum <> new_sum OR action <> 'ADD'").count() == 0


def test_documents_are_built_in_each_mode(spark, data_dir, crawled):
    docs, feed, _ = crawled
    same = ["docid", "action", "feedtype", "mimetype", "content", "displayurl", "lastmodified", "ispublic", "metadata"]
    assert rows_of(docs.where("setting_id = 1 AND action = 'add'"), same) == rows_of(
        documents.row_document_feed(spark, data_dir), same
    )
    kept = feed.where("action <> 'DELETE'")
    for setting, job in ((2, documents.url_document_feed), (3, documents.base_url_document_feed)):
        changed = kept.where(F.col("setting_id") == setting).select("docid")
        want = job(spark, data_dir).join(changed, "docid")
        got = docs.where((F.col("setting_id") == setting) & (F.col("action") == "add"))
        links = rows_of(got, ["docid", "searchurl"])
        assert links and set(links) <= set(rows_of(want, ["docid", "searchurl"]))
    # Setting 3 names no last-modified column, so that column stays metadata.
    assert docs.where("setting_id = 3 AND metadata['modified_at'] IS NOT NULL").count() > 0
    lob = ["docid", "mimetype", "content", "displayurl", "lastmodified", "ispublic", "metadata"]
    assert rows_of(docs.where("setting_id = 4"), lob) == rows_of(attachments.lob_document_feed(spark, data_dir), lob)
    deletes = docs.where("action = 'delete'")
    assert rows_of(deletes, ["setting_id", "docid"]) == rows_of(feed.where("action = 'DELETE'"), ["setting_id", "docid"])
    assert deletes.where("metadata IS NOT NULL OR feedtype IS NOT NULL").count() == 0


def test_document_lines_are_read_back(spark, crawled):
    docs, _, out = crawled
    lines = [json.loads(r[0]) for r in store.read_latest(spark, os.path.join(out, documents.LINES), "text").collect()]
    assert sorted((x["doc:docid"], x["doc:action"]) for x in lines) == sorted(
        (r[0], r[1]) for r in docs.select("docid", "action").collect()
    )
    assert all(set(x) == {"doc:docid", "doc:action"} for x in lines if x["doc:action"] == "delete")


def test_export_follows_each_settings_order(spark, data_dir, out_dir):
    got = configured.ordered_snapshot_export(spark, data_dir, out_dir).collect()
    by = {}
    for r in got:
        by.setdefault(r["setting_id"], []).append(r)
    for rows_ in by.values():
        assert sorted(r["pos"] for r in rows_) == list(range(1, len(rows_) + 1))
    snap = crawl.crawl_snapshot(spark, data_dir)
    assert sorted((r["docid"], r["sum"]) for r in by[1]) == sorted((r[0], r[1]) for r in snap.select("docid", "sum").collect())
    ids = [int(r["docid"].split("/")[1]) for r in sorted(by[3], key=lambda r: r["pos"])]
    assert ids == sorted(ids)
    nulls_first = [r["docid"] for r in sorted(by[1], key=lambda r: r["pos"])]
    assert [int(d.split("/")[1]) for d in nulls_first] == sorted(int(d.split("/")[1]) for d in nulls_first)
    folder = store.latest(spark, os.path.join(out_dir, "setting=1", documents.LINES))
    parts = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    written = [json.loads(line)["doc:docid"] for n in parts for line in open(os.path.join(folder, n), encoding="utf-8")]
    assert written == nulls_first


def test_pass_columns_as_settings_leave_other_settings_alone(spark, sf0001, tmp_path):
    # Made-up settings: a key with the pass number, and the time of extraction as last-modified column.
    settings = read_table(spark, sf0001, "crawl_settings")
    row = settings.where("setting_id = 1")
    by_pass = row.withColumn("setting_id", F.lit(901)).withColumn("key_spec", F.lit("rec_id, pass_no"))
    by_time = row.withColumn("setting_id", F.lit(902)).withColumn("last_modified_column", F.lit("extracted_at"))
    for name in os.listdir(sf0001):
        if name != "crawl_settings.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    settings.union(by_pass).union(by_time).write.parquet(str(tmp_path / "crawl_settings.parquet"))
    found = configured.configured_change_feed(spark, str(tmp_path)).persist()
    assert rows_of(found.where("setting_id < 900")) == rows_of(configured.configured_change_feed(spark, sf0001))
    counts = {r["setting_id"]: r["count"] for r in found.groupBy("setting_id").count().collect()}
    assert counts[901] and counts[902] == counts[1]
    documents = configured.configured_document_feed(spark, str(tmp_path))
    assert {901, 902} <= {r["setting_id"] for r in documents.select("setting_id").distinct().collect()}


def test_sources_are_read_once_for_all_snapshots(spark, sf0001, tmp_path, monkeypatch):
    # Made-up settings: the first one comes twice.
    settings = read_table(spark, sf0001, "crawl_settings")
    for name in os.listdir(sf0001):
        if name != "crawl_settings.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    settings.union(settings.where("setting_id = 1")).write.parquet(str(tmp_path / "crawl_settings.parquet"))
    plans, write = [], store.write_bucketed_versions

    def watched(df, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *rest)

    monkeypatch.setattr(store, "write_bucketed_versions", watched)
    found = rows_of(configured.configured_change_feed(spark, str(tmp_path)))
    # Three configurations crawl two passes of source_rows, two crawl attachments with its media types.
    assert [p.count("FileScan parquet") for p in plans] == [3]
    once = rows_of(configured.configured_change_feed(spark, sf0001))
    assert found == sorted(once + [r for r in once if r[0] == "1"])


def test_stopped_runs_leave_one_feed_per_version(spark, data_dir, out_dir):
    got = crawl.feeds_after_restarts(spark, data_dir, out_dir)
    cols = ["docid", "action", "old_sum", "new_sum"]
    assert rows_of(got.where("version = 2"), cols) == rows_of(crawl.crawl_change_feed(spark, data_dir))
    first = {(r["docid"], r["new_sum"]) for r in got.where("version = 1").collect()}
    assert first == {(r["docid"], r["sum"]) for r in crawl.pass_snapshot(spark, data_dir, 1).collect()}
    assert store.committed_versions(spark, os.path.join(out_dir, crawl.SNAPSHOTS)) == [1, 2]


def test_docids_of_every_type_give_their_values_back(spark, data_dir):
    source = {}
    for r in read_table(spark, data_dir, "source_rows").select("rec_id", "pass_no", "salary", "active", F.unix_seconds("extracted_at").alias("at")).collect():
        clock = datetime.datetime.fromtimestamp(r["at"], datetime.UTC).strftime("%H:%M:%S")
        active = "" if r["active"] is None else str(r["active"]).lower()
        source.setdefault((r["rec_id"], r["pass_no"]), set()).add((str(r["salary"] or ""), clock, active))
    found = rows.docid_all_types(spark, data_dir).collect()
    assert len(found) == read_table(spark, data_dir, "source_rows").count()
    for r in found:
        letters, *parts = r["docid"].split("/")
        assert len(letters) == len(parts) == 8 and letters[6] == "J" and int(parts[0]) == r["rec_id"]
        assert all((a == "A") == (p == "") or a == "F" for a, p in zip(letters, parts))
        assert (parts[2], parts[6], parts[7]) in source[r["rec_id"], r["pass_no"]]
