from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tablefeed.functions import render
from tablefeed.functions.text import iso_millis_utc, timestamp_text, xml_escape
from tablefeed.plans import rows

_SCHEMA = (
    "rec_id bigint, last_name string, salary decimal(12,2), rating double, active boolean, "
    "hired_on date, modified_at timestamp, body string"
)


def _one(spark, **over):
    base = dict(
        rec_id=17,
        last_name="Kavo",
        salary=Decimal("10.50"),
        rating=3.4,
        active=True,
        hired_on=date(2020, 1, 2),
        modified_at=datetime(2024, 7, 6, 15, 43, 24, 754000, tzinfo=timezone.utc),
        body="a < b & c > d",
    )
    base.update(over)
    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(base[n] for n in names)], _SCHEMA)


def test_xml_golden(spark):
    df = _one(spark)
    xml = df.select(render.row_xml(df.schema, df.columns, ["rec_id", "last_name"])).first()[0]
    assert xml == (
        "<staff><title>Database Connector Result rec_id=17 last_name=Kavo</title>"
        "<active>true</active><body>a &lt; b &amp; c &gt; d</body><hired_on>2020-01-02</hired_on>"
        "<last_name>Kavo</last_name><modified_at>2024-07-06 15:43:24.754</modified_at>"
        "<rating>3.4</rating><rec_id>17</rec_id><salary>10.50</salary></staff>"
    )


def test_null_and_empty_render_alike(spark):
    a, b = _one(spark, body=None), _one(spark, body="")
    xa = a.select(render.row_xml(a.schema, a.columns, ["rec_id"])).first()[0]
    xb = b.select(render.row_xml(b.schema, b.columns, ["rec_id"])).first()[0]
    assert xa == xb and "<body/>" in xa


def test_html_golden(spark):
    df = _one(spark)
    cols = ["rec_id", "last_name", "body"]
    html = df.select(render.row_html(df.schema, cols, ["rec_id", "last_name"])).first()[0]
    assert html == (
        "<html><title>Database Connector Result rec_id=17 last_name=Kavo</title><body>"
        '<table border="1"><tr bgcolor="#9acd32"><th>rec_id</th><th>last_name</th><th>body</th></tr>'
        "<tr><td>17</td><td>Kavo</td><td>a &lt; b &amp; c &gt; d</td></tr></table></body></html>"
    )


def test_title_blank_value_is_empty(spark):
    df = _one(spark, last_name="   ")
    t = df.select(render.title(df.schema, ["rec_id", "last_name"])).first()[0]
    assert t == "Database Connector Result rec_id=17 last_name="


def test_timestamp_forms(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1, 0, 0, 0, tzinfo=timezone.utc),), (datetime(1969, 12, 31, 23, 59, 59, 120000, tzinfo=timezone.utc),), (None,)],
        "t timestamp",
    )
    got = [tuple(r) for r in df.select(timestamp_text(F.col("t")), iso_millis_utc(F.col("t"))).collect()]
    assert got == [
        ("2024-01-01 00:00:00.0", "2024-01-01T00:00:00.000Z"),
        ("1969-12-31 23:59:59.12", "1969-12-31T23:59:59.120Z"),
        (None, None),
    ]


def test_timestamp_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 10, 12, 0, 0, 5, tzinfo=timezone.utc),)], "t timestamp")
    before = df.select(timestamp_text(F.col("t"))).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(timestamp_text(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == "2024-03-10 12:00:00.000005"


def test_escape_law(spark, sf001):
    back = F.replace(F.replace(F.replace(F.col("escaped"), F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&"))
    df = rows.xml_escape(spark, sf001)
    assert df.where(back != F.col("body")).count() == 0


def test_layout(spark):
    df = _one(spark)
    out = df.select(render.layout(df.schema, "<h1>{last_name}</h1>{{x}}<p>{body}</p>")).first()[0]
    assert out == "<h1>Kavo</h1>{x}<p>a &lt; b &amp; c &gt; d</p>"


def test_escape_function(spark):
    df = spark.createDataFrame([("<&>\"'",)], "s string")
    assert df.select(xml_escape(F.col("s"))).first()[0] == "&lt;&amp;&gt;\"'"
