import base64
import binascii
import json
import os
import re

from pyspark.sql import functions as F

from tablefeed.operators.snapshots import parse_lines
from tablefeed.operators import snapshots as ops
from tablefeed.plans import crawl, documents, snapshots
from tablefeed.sources import store
from tablefeed.sources.tables import read_table

from tests.conftest import rows_of


def _py_obj(text):
    try:
        v = json.loads(text.strip(" \t\n\r\f\v"))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _py_b64(s):
    if not re.fullmatch(r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", s):
        return None
    try:
        return base64.b64decode(s, validate=True)
    except binascii.Error:
        return None


def test_handle_json_round_trip(spark, sf001):
    docs = documents.row_document_feed(spark, sf001).collect()
    lines = {}
    for r in documents.handle_json(spark, sf001).collect():
        h = json.loads(r["handle"])
        assert all(v is not None for v in h.values())
        lines.setdefault(r["docid"], []).append(h)
    for d in docs:
        want = {"doc:docid": d["docid"], "doc:action": d["action"], "doc:content": d["content"], **d["metadata"]}
        assert any(all(h.get(k) == v for k, v in want.items()) for h in lines[d["docid"]])


def test_row_documents_written_as_json_lines(spark, sf001, out_dir):
    docs = documents.run_row_document_feed(spark, sf001, out_dir)
    assert docs.columns == documents.row_document_feed(spark, sf001).columns
    written = store.read_latest(spark, os.path.join(out_dir, documents.LINES), fmt="text")
    lines = [json.loads(r["value"]) for r in written.collect()]
    assert len(lines) == docs.count() == documents.row_document_feed(spark, sf001).count()
    assert all(v is not None for h in lines for v in h.values())


def test_snapshot_lines_are_stored_or_quarantined(spark, sf001, out_dir):
    good = snapshots.run_snapshot_import(spark, sf001, out_dir)
    assert rows_of(good) == rows_of(snapshots.snapshot_import(spark, sf001))
    bad = store.read_latest(spark, os.path.join(out_dir, "quarantine", "snapshot_lines"))
    assert bad.where("reason is null").isEmpty()
    assert good.count() + bad.count() == read_table(spark, sf001, "snapshot_lines").count()


def test_snapshot_import_matches_python(spark, data_dir):
    rows = read_table(spark, data_dir, "snapshot_lines").collect()
    want = set()
    for r in rows:
        o = _py_obj(r["line"])
        if o is None or not isinstance(o.get("doc:docid"), str) or o["doc:docid"] == "":
            continue
        s = o.get("doc:sum")
        want.add((r["line_no"], r["snap_version"], o["doc:docid"], None if s is None else str(s)))
    got = {tuple(r) for r in snapshots.snapshot_import(spark, data_dir).collect()}
    assert got == want


def test_snapshot_json_law(spark, sf001):
    lines = documents.snapshot_json(spark, sf001)
    back = ops.valid(ops.parse_lines(lines)).select("docid", "sum")
    snap = crawl.crawl_snapshot(spark, sf001).select("docid", "sum")
    assert back.exceptAll(snap).count() == 0 and snap.exceptAll(back).count() == 0


def test_version_diff_self_is_empty(spark, sf001):
    assert snapshots.snapshot_version_diff(spark, sf001, 7, 7).count() == 0


def test_utf8_text_replaces_invalid_sequences(spark):
    import random

    from tablefeed.functions.binary import utf8_text

    # Made-up byte strings: truncated, overlong, surrogate and out-of-range
    # sequences, valid multi-byte text, and random bytes.
    cases = [b"", b"ok", b"\xff", b"a\xc3", b"\xe2\x82", b"\xed\xa0\x80", b"\xf0\x9f\x98", b"\xc0\xaf",
             b"\xf4\x90\x80\x80", b"x\x80y", "é€😀".encode()]
    rnd = random.Random(7)
    cases += [bytes(rnd.randrange(256) for _ in range(rnd.randint(0, 12))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(cases)), "i int, b binary")
    got = {r["i"]: r["t"] for r in df.select("i", utf8_text(F.col("b")).alias("t")).collect()}
    assert all(got[i] == c.decode("utf-8", "replace") for i, c in enumerate(cases))


def test_lines_must_be_one_json_object(spark):
    # Deliberately broken lines, made up for this test.
    lines = {
        '{"doc:docid":"B/1"}': True,
        ' {"doc:docid":"B/2","n":{"x":[1]}} ': True,
        '{"doc:docid":"B/3"} junk}': False,
        '{"doc:docid":"B/4"}{"doc:docid":"B/5"}': False,
        '{"doc:docid":"B/6"}, {"doc:docid":"B/7"}': False,
        '{"doc:docid":"B/8"}] junk}': False,
        "{'doc:docid':'B/9'}": False,
        '{"doc:docid":10,"n":{"doc:docid":"B/10"}}': False,
        '["doc:docid"]': False,
    }
    found = parse_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {r.line: r.reject_reason is None for r in found} == lines
