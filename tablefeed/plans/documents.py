"""Feed documents of the staff source in row, URL and base-URL mode, and
their JSON forms (snapshot lines and feed handles)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.functions import binary, keys
from tablefeed.functions.documents import base_url_join, display_url, last_modified, metadata_map
from tablefeed.operators import crawl, diff
from tablefeed.operators.settings import resolve_key
from tablefeed.plans import common
from tablefeed.plans import crawl as crawl_jobs
from tablefeed.session import run_folder
from tablefeed.sources import store

URL_COLUMN = "doc_url"
BASE_URL_SETTING = 3
# Folder of the documents written as JSON lines.
LINES = "lines"
# Property names of a feed document, in the order they are written.
DOC_PROPERTIES = (
    ("docid", "doc:docid"),
    ("action", "doc:action"),
    ("feedtype", "doc:feedtype"),
    ("mimetype", "doc:mimetype"),
    ("content", "doc:content"),
    ("content_encoding", "doc:contentencoding"),
    ("searchurl", "doc:searchurl"),
    ("displayurl", "doc:displayurl"),
    ("lastmodified", "doc:lastmodified"),
    ("ispublic", "doc:ispublic"),
)


def row_document_feed(spark: SparkSession, root: str, feed: DataFrame | None = None) -> DataFrame:
    """Row-mode documents (HTML content as Base64 plus metadata) for the added or
    updated docids of ``feed``, by default the change feed between the passes.
    Content is rendered after the join, only for changes."""
    spec = common.staff_spec(spark, root)
    rows = crawl.accepted(common.crawl_pass(spark, root, common.LATEST_PASS), spec)
    rows = rows.withColumn("docid", crawl.docid(rows, spec))
    changed = diff.changed_rows(rows, crawl_jobs.crawl_change_feed(spark, root, spec) if feed is None else feed)
    lm_type = changed.schema[common.LAST_MODIFIED].dataType
    return changed.select(
        "docid",
        F.lit("add").alias("action"),
        F.lit("content").alias("feedtype"),
        F.lit("text/html").alias("mimetype"),
        binary.base64_line(F.encode(crawl.html(changed, spec), "UTF-8")).alias("content"),
        F.lit("base64binary").alias("content_encoding"),
        display_url(None, F.col("docid"), spec.source_name).alias("displayurl"),
        last_modified(F.col(common.LAST_MODIFIED), lm_type).alias("lastmodified"),
        F.lit("false").alias("ispublic"),
        metadata_map(changed.schema, spec.columns, skip=[*spec.key, common.LAST_MODIFIED]).alias("metadata"),
    )


def url_document_feed(spark: SparkSession, root: str, url_column: str = URL_COLUMN) -> DataFrame:
    """Web documents whose search URL is the row's own complete URL column."""
    spec = common.staff_spec(spark, root)
    rows = common.crawl_pass(spark, root, common.LATEST_PASS)
    url = F.col(url_column)
    meta = metadata_map(
        rows.schema, spec.columns, skip=[*spec.key, common.LAST_MODIFIED], skip_when_set={url_column: url.isNotNull()}
    )
    return rows.select(
        crawl.docid(rows, spec).alias("docid"),
        url.alias("searchurl"),
        F.lit("add").alias("action"),
        F.lit("web").alias("feedtype"),
        meta.alias("metadata"),
    )


def base_url_document_feed(spark: SparkSession, root: str, setting_id: int = BASE_URL_SETTING) -> DataFrame:
    """Web documents whose search URL is the setting's trimmed base URL plus the id column."""
    cfg = common.setting(spark, root, setting_id)
    rows = common.crawl_pass(spark, root, common.LATEST_PASS)
    key = resolve_key(cfg["key_spec"], rows.columns)
    id_col = resolve_key(cfg["id_column"], rows.columns)
    if key is None or id_col is None or len(id_col) != 1 or cfg["base_url"] is None:
        raise ValueError(f"setting {setting_id} is not a complete base-URL configuration")
    id_name = id_col[0]
    spec = common.staff_spec(spark, root, tuple(key))
    idv = F.col(id_name)
    meta = metadata_map(
        rows.schema, spec.columns, skip=[*spec.key, common.LAST_MODIFIED], skip_when_set={id_name: idv.isNotNull()}
    )
    return rows.select(
        crawl.docid(rows, spec).alias("docid"),
        base_url_join(cfg["base_url"], idv).alias("searchurl"),
        F.lit("add").alias("action"),
        F.lit("web").alias("feedtype"),
        meta.alias("metadata"),
    )


# Base URL of the intranet where staff pages are served.
INTRANET_BASE = "https://intranet.corp.example/"


def search_url(spark: SparkSession, root: str, base: str = INTRANET_BASE) -> DataFrame:
    """Complete and base-URL search URLs of each latest-pass row."""
    rows = common.crawl_pass(spark, root, common.LATEST_PASS)
    return rows.select(
        "rec_id", "last_name", F.col(URL_COLUMN).alias("complete_url"), base_url_join(base, F.col("page_path")).alias("based_url")
    )


def last_modified_by_setting(spark: SparkSession, root: str) -> DataFrame:
    """Last-modified text of every latest-pass row under each setting that names
    a last-modified column: formatted when that column is a timestamp, else null.

    The settings are configuration (a handful of rows); they are resolved on
    the driver into one projection, so the rows are scanned once.
    """
    rows = common.crawl_pass(spark, root, common.LATEST_PASS)
    settings = (
        common.read_settings(spark, root)
        .where(F.col("last_modified_column").isNotNull())
        .select("setting_id", "last_modified_column")
        .collect()
    )
    if not settings:
        return rows.select(F.lit(None).cast("int").alias("setting_id"), "rec_id", F.lit(None).cast("string").alias("lastmodified")).limit(0)
    fields = {f.name.lower(): f for f in rows.schema.fields}
    entries = []
    for s in settings:
        f = fields.get(s["last_modified_column"].strip().lower())
        text = last_modified(F.col(f.name), f.dataType) if f is not None else F.lit(None).cast("string")
        entries.append(F.struct(F.lit(s["setting_id"]).cast("int").alias("setting_id"), text.alias("lastmodified")))
    out = rows.select("rec_id", F.explode(F.array(*entries)).alias("e"))
    return out.select("e.setting_id", "rec_id", "e.lastmodified")


def snapshot_json(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows as compact JSON lines ``{"doc:docid":…,"doc:sum":…}``."""
    return snapshot_lines(crawl_jobs.crawl_snapshot(spark, root, common.LATEST_PASS))


def snapshot_lines(snap: DataFrame) -> DataFrame:
    """(docid, line): each snapshot row as one compact JSON object."""
    line = F.to_json(F.struct(F.col("docid").alias("doc:docid"), F.col("sum").alias("doc:sum")))
    return snap.select("docid", line.alias("line"))


def handle_lines(docs: DataFrame) -> DataFrame:
    """(docid, handle): each document as one JSON object without null properties."""
    props = []
    for col, prop in DOC_PROPERTIES:
        if col in docs.columns:
            props.extend([F.lit(prop), F.col(col)])
    metadata = F.coalesce("metadata", F.create_map().cast("map<string,string>"))
    doc = F.map_filter(F.create_map(*props), lambda k, v: v.isNotNull())
    return docs.select("docid", F.to_json(F.map_concat(doc, metadata)).alias("handle"))


def handle_json(spark: SparkSession, root: str) -> DataFrame:
    """Row-mode documents as JSON handle lines without null properties."""
    return handle_lines(row_document_feed(spark, root))


def run_row_document_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the row-mode documents of the change feed under ``out`` (by default
    a new folder) and return them.

    The change feed is written first. From a stored feed Spark can make a Bloom
    filter of the changed docids and drop other rows before it shuffles bodies.
    ``documents`` holds the documents as a table; ``lines``, made from it so that content
    is rendered once, holds one JSON object per line without null properties.
    """
    out = out or run_folder(spark, "row_document_feed")
    feed = spark.read.parquet(store.write_new(crawl_jobs.crawl_change_feed(spark, root), os.path.join(out, "changes")))
    docs = spark.read.parquet(store.write_new(row_document_feed(spark, root, feed), os.path.join(out, "documents")))
    store.write_new(handle_lines(docs).select("handle"), os.path.join(out, LINES), fmt="text")
    return docs
