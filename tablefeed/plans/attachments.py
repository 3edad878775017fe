"""Large-object jobs over the attachments table: bytes, types, policies,
checksums and the large-object document feed."""

from __future__ import annotations

import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions import binary, keys, render
from tablefeed.functions.documents import display_url as _display_url
from tablefeed.functions.documents import last_modified, metadata_map
from tablefeed.functions.text import blank_to_null, xml_escape
from tablefeed.operators import policy
from tablefeed.plans import common
from tablefeed.session import run_folder
from tablefeed.sources import store
from tablefeed.sources.tables import read_table

TABLE = "attachments"
KEY = ("att_id",)
LOB = "content"
DISPLAY_URL = "fetch_url"
LOB_SETTING = 4
DEFAULT_PREFIX = 16
# Columns the media-type policy adds to an attachment row; they describe the
# row but are not part of it, so they stay out of its rendering.
POLICY_COLUMNS = ("mimetype", "level")


def attachments(spark: SparkSession, root: str) -> DataFrame:
    """The attachments table of the folder."""
    return read_table(spark, root, TABLE)


def max_doc_bytes(spark: SparkSession, root: str, setting_id: int = LOB_SETTING) -> int:
    """Size limit from the large-object crawl setting, or the default."""
    try:
        value = common.setting(spark, root, setting_id).get("max_doc_bytes")
    except ValueError:
        value = None
    return int(value) if value is not None else policy.DEFAULT_MAX_BYTES


def _length() -> F.Column:
    return F.coalesce(F.octet_length(LOB), F.lit(0)).cast("bigint")


def content_base64(spark: SparkSession, root: str) -> DataFrame:
    """Each attachment's content as one-line standard Base64 (null stays null)."""
    a = attachments(spark, root)
    return a.select("att_id", binary.base64_line(F.col(LOB)).alias("b64"))


def lob_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint bytes of both kinds of large object: binary attachments and text bodies."""
    a = attachments(spark, root)
    s = common.crawl_pass(spark, root, common.LATEST_PASS)
    fields = {f.name: f.dataType for f in s.schema.fields}
    ab = a.select(F.lit(TABLE).alias("source"), F.col("att_id").alias("id"),
                  binary.lob_bytes(F.col(LOB), a.schema[LOB].dataType).alias("bytes"))
    sb = s.select(F.lit(common.SOURCE).alias("source"), F.col("rec_id").alias("id"),
                  binary.lob_bytes(F.col("body"), fields["body"]).alias("bytes"))
    both = ab.unionByName(sb)
    return both.withColumn("length", F.octet_length("bytes").cast("bigint"))


def bytes_prefix(spark: SparkSession, root: str, n: int = DEFAULT_PREFIX) -> DataFrame:
    """The first ``n`` bytes of each attachment, enough for type detection."""
    a = attachments(spark, root)
    return a.select("att_id", binary.prefix(F.col(LOB), n).alias("head"))


def mime_sniff(spark: SparkSession, root: str) -> DataFrame:
    """Media type of each attachment from its leading bytes."""
    a = attachments(spark, root)
    return a.select("att_id", binary.sniff_mime(F.col(LOB)).alias("mimetype"))


def _typed(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Attachments (by default all) with sniffed type and policy level, content still attached."""
    a = (attachments(spark, root) if rows is None else rows).withColumn("mimetype", binary.sniff_mime(F.col(LOB)))
    return policy.with_level(a, read_table(spark, root, "mime_levels"))


def mime_policy(spark: SparkSession, root: str) -> DataFrame:
    """Policy level and decision (content, no content, excluded) per attachment."""
    t = _typed(spark, root)
    return t.select("att_id", "mimetype", "level", policy.decision(F.col("level")).alias("decision"))


def size_policy(spark: SparkSession, root: str, max_bytes: int = policy.DEFAULT_MAX_BYTES) -> DataFrame:
    """Length, oversize flag and sent length per attachment under a strict size limit."""
    a = attachments(spark, root).select("att_id", _length().alias("length"))
    over = policy.oversize(F.col("length"), max_bytes)
    return a.select(
        "att_id", "length", over.alias("oversize"), F.when(over, F.lit(0)).otherwise(F.col("length")).cast("bigint").alias("sent_length")
    )


def sha1_bytes(spark: SparkSession, root: str) -> DataFrame:
    """SHA-1 of each attachment's bytes (null content as zero bytes)."""
    a = attachments(spark, root)
    return a.select("att_id", binary.sha1_hex(F.col(LOB)).alias("sha1"))


def _other_columns(df: DataFrame) -> list[str]:
    """Attachment columns rendered into the checksum: the row's own columns
    except content and last-modified."""
    return [c for c in df.columns if c not in (LOB, common.LAST_MODIFIED, *POLICY_COLUMNS)]


def _sendable(max_bytes: int) -> F.Column:
    return (F.col("level") > 0) & ~policy.oversize(_length(), max_bytes)


def _lob_sum(df: DataFrame, sendable: F.Column) -> F.Column:
    html = render.row_html(df.schema, _other_columns(df), KEY)
    sent = F.when(sendable, F.coalesce(F.col(LOB), binary.empty_bytes())).otherwise(binary.empty_bytes())
    return F.sha1(F.concat(sent, F.encode(html, "UTF-8")))


def lob_checksum(spark: SparkSession, root: str, max_bytes: int = policy.DEFAULT_MAX_BYTES) -> DataFrame:
    """SHA-1 over the bytes that would be sent (after MIME and size policy),
    followed by the HTML of the attachment's other columns."""
    t = _typed(spark, root)
    return t.select("att_id", _lob_sum(t, _sendable(max_bytes)).alias("sum"))


def lob_document_feed(spark: SparkSession, root: str, max_bytes: int | None = None, rows: DataFrame | None = None) -> DataFrame:
    """One document per attachment (by default of all) not excluded by its media type."""
    limit = max_doc_bytes(spark, root) if max_bytes is None else max_bytes
    t = _typed(spark, root, rows).where(F.col("level") >= 0)
    sendable = _sendable(limit)
    did = keys.docid(t.schema, KEY)
    used_url = blank_to_null(F.col(DISPLAY_URL)).isNotNull()
    meta_cols = [c for c in t.columns if c not in POLICY_COLUMNS]
    meta = metadata_map(
        t.schema, meta_cols, skip=[*KEY, LOB, common.LAST_MODIFIED], skip_when_set={DISPLAY_URL: used_url}
    )
    return t.select(
        did.alias("docid"),
        "mimetype",
        F.when(sendable, binary.base64_line(F.coalesce(F.col(LOB), binary.empty_bytes()))).alias("content"),
        F.when(sendable, _length()).otherwise(F.lit(0)).cast("bigint").alias("length"),
        _lob_sum(t, sendable).alias("sum"),
        _display_url(F.col(DISPLAY_URL), did, "staff").alias("displayurl"),
        last_modified(F.col(common.LAST_MODIFIED), t.schema[common.LAST_MODIFIED].dataType).alias("lastmodified"),
        F.lit("false").alias("ispublic"),
        meta.alias("metadata"),
    )


def text_as_html(content: Column) -> Column:
    """Plain text as an HTML page, with markup characters escaped and all other bytes kept; other
    content stays as it is."""
    # Latin-1 gives each byte a character of its own, so bytes that aren't UTF-8 survive.
    page = F.concat(F.lit("<html><body><pre>"), xml_escape(F.decode(content, "ISO-8859-1")), F.lit("</pre></body></html>"))
    return F.when(binary.sniff_mime(content) == F.lit("text/plain"), F.encode(page, "ISO-8859-1")).otherwise(content)


def by_function(convert: Callable[[bytes], bytes]) -> Callable[[Column], Column]:
    """A conversion by a Python function of one object's bytes. Objects for which it
    raises an error, or doesn't return bytes, are set aside with that reason."""

    def each(contents: pd.Series) -> pd.DataFrame:
        found = []
        for content in contents:
            try:
                found.append((bytes(memoryview(convert(bytes(content)))), None))
            except Exception as error:  # a user's function may raise anything
                found.append((None, f"{type(error).__name__}: {error}"))
        return pd.DataFrame(found, columns=["bytes", "failure"])

    return F.pandas_udf(each, "bytes binary, failure string")


def run_converted_lob_feed(
    spark: SparkSession, root: str, out: str | None = None, conversion: Callable[[Column], Column] = text_as_html, max_bytes: int = policy.DEFAULT_MAX_BYTES
) -> DataFrame:
    """:func:`lob_document_feed` over converted content: type, limits, checksum and
    document all follow from the bytes that ``conversion`` returns.

    ``conversion`` maps the content column, never null, to bytes, or to a struct of ``bytes`` and
    ``failure`` (see :func:`by_function`). It runs once for each object; the results are kept under
    ``out`` (by default a new folder), those that failed with their reason in the quarantine table.
    """
    out = out or run_folder(spark, "converted_lob_feed")
    a = attachments(spark, root)
    made = a.withColumn("_made", conversion(F.coalesce(F.col(LOB), binary.empty_bytes())))
    told = isinstance(made.schema["_made"].dataType, T.StructType)
    failure = F.col("_made.failure") if told else F.lit(None).cast("string")
    reason = F.coalesce(failure, F.when((F.col("_made.bytes") if told else F.col("_made")).isNull(), F.lit("no_bytes")))
    made = made.withColumn(LOB, F.col("_made.bytes") if told else F.col("_made")).withColumn("reason", reason).drop("_made")
    kept = spark.read.schema(made.schema).parquet(store.write_new(made, os.path.join(out, "converted")))
    store.write_new(kept.where(F.col("reason").isNotNull()).drop(LOB), os.path.join(out, "quarantine", "attachments"))
    return lob_document_feed(spark, root, max_bytes, kept.where(F.col("reason").isNull()).select(*a.columns))


def display_url(spark: SparkSession, root: str) -> DataFrame:
    """Display URL per attachment: its own trimmed URL when set, else a generated one."""
    a = attachments(spark, root)
    did = keys.docid(a.schema, KEY)
    return a.select(
        "att_id",
        _display_url(F.col(DISPLAY_URL), did, "staff").alias("displayurl"),
        blank_to_null(F.col(DISPLAY_URL)).isNotNull().alias("used_column"),
    )


def attachment_mime_mix(spark: SparkSession, root: str, max_bytes: int = policy.DEFAULT_MAX_BYTES) -> DataFrame:
    """Attachments, bytes and oversize count per sniffed type and policy decision."""
    t = _typed(spark, root).select(
        "mimetype", policy.decision(F.col("level")).alias("decision"), _length().alias("length")
    )
    return t.groupBy("mimetype", "decision").agg(
        F.count(F.lit(1)).alias("attachments"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count_if(policy.oversize(F.col("length"), max_bytes)).alias("oversize"),
    )


def oversize_report(spark: SparkSession, root: str, max_bytes: int = policy.DEFAULT_MAX_BYTES) -> DataFrame:
    """Attachments withheld for size, with owner and length, to tune the limit."""
    a = attachments(spark, root).select("att_id", "rec_id", "file_name", F.octet_length(LOB).cast("bigint").alias("length"))
    return a.where(policy.oversize(F.col("length"), max_bytes))


def attachment_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Attachments whose owner is missing from the latest pass.

    Owners are summarised per rec_id in one scan of the source (present in
    the earlier pass, in the latest pass), and the large object is reduced
    to its length before the join, so only (att_id, rec_id, bytes) travels.
    """
    a = attachments(spark, root).select("att_id", "rec_id", F.octet_length(LOB).cast("bigint").alias("bytes"))
    p = F.col(common.PASS_COLUMN)
    owners = common.source(spark, root).groupBy("rec_id").agg(
        F.max(p == common.LATEST_PASS).alias("_p2"), F.max(p == common.EARLIER_PASS).alias("_p1")
    )
    joined = a.join(owners, "rec_id", "left")
    return joined.where(~F.coalesce(F.col("_p2"), F.lit(False))).select(
        "att_id", "rec_id", "bytes", F.coalesce(F.col("_p1"), F.lit(False)).alias("in_pass1")
    )
