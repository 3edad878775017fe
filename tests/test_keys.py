import base64
import binascii
import urllib.parse
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tablefeed.functions import keys
from tablefeed.plans import rows


def test_docid_of_staff_rows(spark):
    df = spark.createDataFrame([(17, "Kavo", "ops"), (18, None, "hr"), (19, "a/b c", None)], "rec_id int, last_name string, dept string")
    got = [r[0] for r in df.select(keys.docid(df.schema, ["rec_id", "last_name"])).collect()]
    assert got == ["BF/17/Kavo", "BA/18/", "BF/19/a%2Fb+c"]


def test_docid_letters_of_all_key_types(spark):
    schema = (
        "i int, l bigint, d double, m decimal(20,10), ts timestamp, dt date, s string, s2 string, "
        "n string, b boolean"
    )
    row = (
        1,
        2**40,
        1.5,
        Decimal("0.0000000100"),
        datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc),
        date(2024, 1, 2),
        "a b/~*",
        "",
        None,
        True,
    )
    df = spark.createDataFrame([row], schema)
    got = df.select(keys.docid(df.schema, df.columns)).first()[0]
    assert got == "BBCEHIFFAK/1/1099511627776/1.5/0.0000000100/2024-01-02 03:04:05.0/2024-01-02/a+b%2F%7E*///true"


def test_null_and_blank_text_keys(spark):
    df = spark.createDataFrame([(17, None), (17, ""), (17, "  "), (17, "a b")], "rec_id bigint, last_name string")
    got = [r[0] for r in df.select(keys.docid(df.schema, ["rec_id", "last_name"])).collect()]
    assert got == ["BA/17/", "BF/17/", "BF/17/++", "BF/17/a+b"]


def _py_url_decode(v):
    try:
        raw = urllib.parse.unquote_to_bytes(v.replace("+", " "))
        # A '%' not followed by two hex digits is malformed.
        i = 0
        while True:
            i = v.find("%", i)
            if i < 0:
                break
            if len(v) < i + 3 or any(c not in "0123456789abcdefABCDEF" for c in v[i + 1 : i + 3]):
                return None
            i += 3
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _py_legacy(d):
    if not d:
        return None
    s = d.replace("-", "+").replace("_", "/")
    body = s.rstrip("=")
    if len(s) - len(body) > 2 or not body:
        return None
    if len(s) != len(body) and len(s) % 4:
        return None
    if any(c not in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/" for c in body):
        return None
    if len(body) % 4 == 1:
        return None
    try:
        raw = base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
        text = raw.decode("utf-8")
    except (binascii.Error, UnicodeDecodeError):
        return None
    if base64.b64encode(raw).decode().rstrip("=") != body:
        return None
    return text


def _py_decode(d):
    if d is None or d == "":
        return None
    if "/" not in d:
        return _py_legacy(d)
    parts = d.split("/")
    letters, values = parts[0], parts[1:]
    if not letters or len(letters) != len(values) or any(c not in "ABCDEFGHIJK" for c in letters):
        return None
    out = []
    for c, v in zip(letters, values):
        if c == "A":
            out.append("")
        elif c == "F":
            t = _py_url_decode(v)
            if t is None:
                return None
            out.append(t)
        else:
            out.append(v)
    return ",".join(out)


def test_encode_decode_round_trip(spark, data_dir):
    df = rows.docid_encode(spark, data_dir)
    dec = df.select("rec_id", "last_name", keys.decode_docid(F.col("docid")).alias("d")).collect()
    for r in dec:
        assert r["d"] == f"{r['rec_id']},{r['last_name'] or ''}"


def test_url_codec_law(spark, sf001):
    bad = rows.url_codec(spark, sf001).where(~F.col("decoded").eqNullSafe(F.col("last_name"))).count()
    assert bad == 0
