import base64
import hashlib
import os

from pyspark.sql import functions as F

from tablefeed.functions import binary
from tablefeed.operators import policy
from tablefeed.plans import attachments
from tablefeed.sources import store
from tablefeed.sources.tables import read_table


def _py_sniff(b):
    b = b or b""
    if b.startswith(b"%PDF"):
        return "application/pdf"
    if b.startswith(b"PK\x03\x04"):
        return "application/zip"
    if b.startswith(b"\x89PNG"):
        return "image/png"
    if b.startswith(b"GIF8"):
        return "image/gif"
    if b.startswith(b"MZ"):
        return "application/x-msdownload"
    head = b.lstrip(b" \t\n\x0b\x0c\r").lower()
    if head.startswith(b"<html") or head.startswith(b"<!doctype html"):
        return "text/html"
    if b.startswith(b"{") or b.startswith(b"["):
        return "application/json"
    if b"\x00" in b[:512] or len(b) == 0:
        return "application/octet-stream"
    return "text/plain"


def test_sniff_matches_python(spark, data_dir):
    rows = read_table(spark, data_dir, "attachments").select("att_id", "content").collect()
    got = {r["att_id"]: r["mimetype"] for r in attachments.mime_sniff(spark, data_dir).collect()}
    for r in rows:
        assert got[r["att_id"]] == _py_sniff(r["content"]), r["att_id"]


def test_sha1_and_base64_match_python(spark, data_dir):
    rows = {r["att_id"]: r["content"] for r in read_table(spark, data_dir, "attachments").collect()}
    for r in attachments.sha1_bytes(spark, data_dir).collect():
        assert r["sha1"] == hashlib.sha1(rows[r["att_id"]] or b"").hexdigest()
    for r in attachments.content_base64(spark, data_dir).collect():
        c = rows[r["att_id"]]
        assert r["b64"] == (None if c is None else base64.b64encode(c).decode())


def test_random_bytes_round_trip(spark):
    blobs = [os.urandom(n) for n in (0, 1, 2, 3, 256, 100_000)]
    df = spark.createDataFrame([(b,) for b in blobs], "b binary")
    back = df.select(binary.strict_base64_decode(binary.base64_line(F.col("b")))).collect()
    assert [bytes(r[0]) for r in back] == blobs


def test_fallback_is_strict(spark):
    df = spark.createDataFrame([("aGk=",), ("aGk",), ("a b=",), ("",), ("héllo",)], "s string")
    got = [bytes(r[0]) for r in df.select(binary.base64_or_utf8(F.col("s"))).collect()]
    assert got == [b"hi", b"aGk", b"a b=", b"", "héllo".encode()]


def test_size_limit_is_strict(spark):
    df = spark.createDataFrame([(1, b"x" * 5), (2, b"x" * 6), (3, None)], "att_id bigint, content binary")
    out = df.select("att_id", policy.oversize(F.coalesce(F.octet_length("content"), F.lit(0)), 5).alias("o")).collect()
    assert [r["o"] for r in out] == [False, True, False]


def test_lob_feed_policy(spark, sf001):
    docs = attachments.lob_document_feed(spark, sf001)
    pol = attachments.mime_policy(spark, sf001)
    assert docs.count() == pol.where("level >= 0").count()
    withheld = docs.where("content is null").select("length").distinct().collect()
    assert all(r["length"] == 0 for r in withheld)
    sums = {r["att_id"]: r["sum"] for r in attachments.lob_checksum(spark, sf001).collect()}
    for r in docs.select("docid", "sum").collect():
        assert sums[int(r["docid"].split("/")[1])] == r["sum"]


def test_mix_counts_all(spark, sf001):
    mix = attachments.attachment_mime_mix(spark, sf001)
    assert mix.agg(F.sum("attachments")).first()[0] == read_table(spark, sf001, "attachments").count()


def test_orphans(spark, sf001):
    o = attachments.attachment_orphans(spark, sf001)
    latest = read_table(spark, sf001, "source_rows").where("pass_no = 2").select("rec_id")
    assert o.join(latest, "rec_id").count() == 0


def _write_tables(spark, folder, tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def _att_html(att_id, rec_id, version, file_name, fetch_url):
    cells = [str(att_id), str(rec_id), version, file_name, fetch_url or ""]
    esc = [c.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") for c in cells]
    return (
        f"<html><title>Database Connector Result att_id={att_id}</title><body><table border=\"1\">"
        '<tr bgcolor="#9acd32"><th>att_id</th><th>rec_id</th><th>version</th><th>file_name</th><th>fetch_url</th></tr>'
        "<tr>" + "".join(f"<td>{c}</td>" for c in esc) + "</tr></table></body></html>"
    )


def test_lob_checksum_renders_only_the_row_columns(spark, out_dir):
    # Small made-up attachments: a PDF kept with content, a ZIP whose policy
    # level withholds content, a null content, and a file name with markup.
    att_schema = "att_id bigint, rec_id bigint, version string, file_name string, content binary, fetch_url string, modified_at timestamp"
    rows = [
        (1, 10, "1.0.0", "a.pdf", b"%PDF-1.4 body", "http://x/a", None),
        (2, 11, "2.0.0", "b.zip", b"PK\x03\x04zip", None, None),
        (3, 12, "3.0.0", "c<&>.txt", None, " ", None),
    ]
    levels = [("application/zip", 0), ("application/pdf", 4)]
    _write_tables(spark, out_dir, {"attachments": (rows, att_schema), "mime_levels": (levels, "mimetype string, level int")})
    got = {r["att_id"]: r["sum"] for r in attachments.lob_checksum(spark, out_dir).collect()}
    sent = {1: b"%PDF-1.4 body", 2: b"", 3: b""}
    for att_id, rec_id, version, file_name, _, fetch_url, _ in rows:
        html = _att_html(att_id, rec_id, version, file_name, fetch_url).encode("utf-8")
        assert got[att_id] == hashlib.sha1(sent[att_id] + html).hexdigest(), att_id


def test_converted_texts_become_pages(spark, data_dir, out_dir):
    plain = {r["docid"]: r for r in attachments.lob_document_feed(spark, data_dir).collect()}
    unchanged = attachments.run_converted_lob_feed(spark, data_dir, conversion=lambda content: content)
    assert {r["docid"]: r for r in unchanged.collect()} == plain
    found = {r["docid"]: r for r in attachments.run_converted_lob_feed(spark, data_dir, out_dir).collect()}
    seen = 0
    for r in read_table(spark, data_dir, "attachments").collect():
        docid, content = f"B/{r['att_id']}", bytes(r["content"] or b"")
        if _py_sniff(content) != "text/plain":
            assert found.get(docid) == plain.get(docid)
            continue
        page = content.replace(b"&", b"&amp;").replace(b"<", b"&lt;").replace(b">", b"&gt;")
        page = b"<html><body><pre>" + page + b"</pre></body></html>"
        sent = page if len(page) <= 1_048_576 else b""
        assert found[docid]["mimetype"] == "text/html" and found[docid]["length"] == len(sent)
        assert base64.b64decode(found[docid]["content"] or "") == sent
        assert (found[docid]["sum"] == plain[docid]["sum"]) == (not sent and plain[docid]["length"] == 0)
        seen += 1
    assert seen > 3


def test_failed_conversions_are_set_aside(spark, sf0001, out_dir):
    def convert(content: bytes) -> bytes:
        if content.startswith(b"%PDF"):
            raise ValueError("no text layer")
        return b"" if not content else b"GIF8" + content

    found = attachments.run_converted_lob_feed(spark, sf0001, out_dir, attachments.by_function(convert)).collect()
    contents = {r["att_id"]: bytes(r["content"] or b"") for r in read_table(spark, sf0001, "attachments").collect()}
    failed = {k for k, v in contents.items() if v.startswith(b"%PDF")}
    aside = store.read_latest(spark, os.path.join(out_dir, "quarantine", "attachments")).collect()
    assert failed and {(r["att_id"], r["reason"]) for r in aside} == {(k, "ValueError: no text layer") for k in failed}
    assert {r["mimetype"] for r in found if r["length"]} == {"image/gif"}
    assert not {f"B/{k}" for k in failed} & {r["docid"] for r in found}
