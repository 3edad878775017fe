"""Row-level jobs over the staff source: docids, renderings, checksums and
text forms, one output row per source row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions import keys, render
from tablefeed.functions.documents import metadata_map as _metadata_map
from tablefeed.functions.text import timestamp_text, xml_escape as _xml_escape
from tablefeed.operators import crawl
from tablefeed.plans import common


def _rows(spark: SparkSession, root: str):
    spec = common.staff_spec(spark, root)
    return common.source(spark, root), spec


def docid_encode(spark: SparkSession, root: str) -> DataFrame:
    """Docid of every source row."""
    rows, spec = _rows(spark, root)
    return rows.select(*spec.key, crawl.docid(rows, spec).alias("docid"))


def docid_types(spark: SparkSession, root: str) -> DataFrame:
    """How many rows give each type-letter string (A marks a null key part)."""
    rows, spec = _rows(spark, root)
    letters = keys.docid_letters(rows.schema, spec.key)
    return rows.groupBy(letters.alias("letters")).agg(F.count(F.lit(1)).alias("rows"))


# Key with one column of every kind of value; clock_time is derived.
ALL_TYPES_KEY = ("rec_id", "rating", "salary", "email", common.EXTRACTED_COLUMN, "hired_on", "clock_time", "active")


def docid_all_types(spark: SparkSession, root: str) -> DataFrame:
    """Docid of every source row from a key that has every supported type,
    among them the time of day (UTC, whole seconds) at which the row was read.

    Turns on Spark's time type for the session, which is off by default.
    """
    spark.conf.set("spark.sql.timeType.enabled", "true")
    rows = common.source(spark, root)
    clock = F.substring(timestamp_text(F.col(common.EXTRACTED_COLUMN)), 12, 8).cast(T.TimeType(0))
    rows = rows.withColumn("clock_time", clock)
    return rows.select("rec_id", common.PASS_COLUMN, keys.docid(rows.schema, ALL_TYPES_KEY).alias("docid"))


def url_codec(spark: SparkSession, root: str, column: str = "last_name") -> DataFrame:
    """Form-URL encoding of a text column and its decoding (a round trip)."""
    rows = common.source(spark, root).where(F.col(column).isNotNull())
    enc = keys.url_encode(F.col(column))
    return rows.select(F.col(column), enc.alias("encoded"), keys.url_decode(enc).alias("decoded"))


def row_title(spark: SparkSession, root: str) -> DataFrame:
    """Document title of every source row."""
    rows, spec = _rows(spark, root)
    return rows.select(*spec.key, render.title(rows.schema, spec.key, spec.title_prefix).alias("title"))


def row_xml(spark: SparkSession, root: str) -> DataFrame:
    """XML rendering (the checksum input) of every source row."""
    rows, spec = _rows(spark, root)
    return rows.select(*spec.key, common.PASS_COLUMN, crawl.xml(rows, spec).alias("xml"))


def row_checksum(spark: SparkSession, root: str) -> DataFrame:
    """Docid and change checksum of every source row."""
    rows, spec = _rows(spark, root)
    return rows.select(
        *spec.key, common.PASS_COLUMN, crawl.docid(rows, spec).alias("docid"), crawl.checksum(rows, spec).alias("sum")
    )


def row_html(spark: SparkSession, root: str) -> DataFrame:
    """Default HTML table content of every source row."""
    rows, spec = _rows(spark, root)
    return rows.select(*spec.key, common.PASS_COLUMN, crawl.html(rows, spec).alias("html"))


# A user layout for row_custom: a heading, a contact line and the body.
CUSTOM_LAYOUT = (
    "<article><h1>{first_name} {last_name}</h1>"
    "<p class=\"contact\">{email} &#183; {dept_code}</p>"
    "<div>{body}</div></article>"
)


def row_custom(spark: SparkSession, root: str, template: str = CUSTOM_LAYOUT) -> DataFrame:
    """Rows rendered through a user layout instead of the default table."""
    rows, spec = _rows(spark, root)
    rendered = render.layout(rows.schema, template)
    return rows.select(
        *spec.key, common.PASS_COLUMN, rendered.alias("content"), render.row_checksum(rendered).alias("sum")
    )


def xml_escape(spark: SparkSession, root: str, column: str = "body") -> DataFrame:
    """Escaped text of a column, for rows where it is set."""
    rows = common.source(spark, root).where(F.col(column).isNotNull())
    return rows.select("rec_id", F.col(column), _xml_escape(F.col(column)).alias("escaped"))


def temporal_text(spark: SparkSession, root: str) -> DataFrame:
    """Fixed text forms of the hire date and last-modified time."""
    rows = common.source(spark, root)
    return rows.select(
        "rec_id",
        F.col("hired_on").cast("string").alias("hired_text"),
        timestamp_text(F.col(common.LAST_MODIFIED)).alias("modified_text"),
    )


def metadata_map(spark: SparkSession, root: str, pass_no: int = common.LATEST_PASS) -> DataFrame:
    """Non-null columns of each row as text properties, minus key and last-modified."""
    spec = common.staff_spec(spark, root)
    rows = common.crawl_pass(spark, root, pass_no)
    skip = [*spec.key, common.LAST_MODIFIED]
    return rows.select(*spec.key, _metadata_map(rows.schema, spec.columns, skip).alias("metadata"))
