"""Crawls driven by the settings table: every valid configuration is crawled in
its own document mode, from snapshot to change feed to index documents.

Settings are a handful of rows, read on the driver to build the plans. The rows
that they crawl never are.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions import binary, render
from tablefeed.functions.documents import base_url_join, display_url, last_modified, metadata_map
from tablefeed.functions.text import blank_to_null
from tablefeed.operators import crawl, diff, policy
from tablefeed.operators.positions import with_position
from tablefeed.operators.settings import ROW_MODE, resolve_key
from tablefeed.plans import common, documents, ordering
from tablefeed.plans import crawl as crawl_jobs
from tablefeed.plans import settings as settings_jobs
from tablefeed.session import run_folder
from tablefeed.sources import store
from tablefeed.sources.tables import read_table

# Columns added to rows that carry a large object.
MEDIA_TYPE = "_media_type"
LEVEL = "_level"
DOCUMENT = T.StructType(
    [T.StructField("setting_id", T.IntegerType())]
    + [
        T.StructField(name, T.StringType())
        for name in ("docid", "action", "feedtype", "mimetype", "content", "searchurl", "displayurl", "lastmodified", "ispublic")
    ]
    + [T.StructField("metadata", T.MapType(T.StringType(), T.StringType()))]
)
FEED = "setting_id int, mode_used string, docid string, action string, old_sum string, new_sum string"


@dataclass(frozen=True)
class Crawl:
    """A valid configuration, its columns resolved against its source table."""

    setting_id: int
    mode: str
    table: str
    spec: crawl.CrawlSpec
    url: str | None
    id: str | None
    lob: str | None
    fetch_url: str | None
    base_url: str
    max_bytes: int | None
    nulls_low: bool
    collation: str

    def folder(self, out: str) -> str:
        """Where this configuration's snapshots and feeds are kept."""
        return os.path.join(out, f"setting={self.setting_id}")


def valid_crawls(spark: SparkSession, root: str) -> list[Crawl]:
    """The configurations without a validation finding, by setting id.

    Only schemas of the source tables are read. An unset or unknown collation
    strength is tertiary; unset null placement is first.
    """
    refused = {r["setting_id"] for r in settings_jobs.crawl_validation(spark, root).collect()}
    modes = {r["setting_id"]: r["mode_used"] for r in settings_jobs.document_mode(spark, root).collect()}
    found = []
    for s in common.read_settings(spark, root).orderBy("setting_id").collect():
        if s["setting_id"] in refused:
            continue
        schema = read_table(spark, root, s["source_table"]).schema

        def column(option: str) -> str | None:
            return (resolve_key(s[option], schema.names) or [None])[0]

        key = resolve_key(s["key_spec"], schema.names)
        spec = crawl.CrawlSpec.for_table(
            schema, key, exclude=common.PASS_COLUMNS, last_modified=column("last_modified_column")
        )
        strength = (s["collation_strength"] or "").strip().lower()
        found.append(
            Crawl(
                setting_id=s["setting_id"],
                mode=modes[s["setting_id"]],
                table=s["source_table"],
                spec=spec,
                url=column("url_column"),
                id=column("id_column"),
                lob=column("lob_column"),
                fetch_url=column("fetch_url_column"),
                base_url=s["base_url"] or "",
                max_bytes=s["max_doc_bytes"],
                nulls_low=s["nulls_low"] is not False,
                collation=ordering.STRENGTHS.get(strength, ordering.STRENGTHS["tertiary"]),
            )
        )
    return found


def _has_passes(spark: SparkSession, root: str, c: Crawl) -> bool:
    return common.PASS_COLUMN in read_table(spark, root, c.table).columns


def _rows(spark: SparkSession, root: str, c: Crawl, passes: Sequence[int] = (common.LATEST_PASS,)) -> DataFrame:
    """Accepted rows of some passes (all rows of a table without passes) with
    their docid; in large-object mode also with media type and policy level."""
    rows = read_table(spark, root, c.table)
    if common.PASS_COLUMN in rows.columns:
        rows = rows.where(F.col(common.PASS_COLUMN).isin(*passes))
    rows = crawl.accepted(rows, c.spec)
    if c.mode == "lob":
        rows = rows.withColumn(MEDIA_TYPE, binary.sniff_mime(_object(rows, c)))
        rows = policy.with_level(rows, read_table(spark, root, "mime_levels"), MEDIA_TYPE, name=LEVEL)
    return rows.withColumn("docid", crawl.docid(rows, c.spec))


def _object(rows: DataFrame, c: Crawl) -> Column:
    return binary.lob_bytes(F.col(c.lob), rows.schema[c.lob].dataType)


def _sendable(rows: DataFrame, c: Crawl) -> Column:
    """Whether media type and size allow sending the large object."""
    allowed = F.col(LEVEL) > 0
    if c.max_bytes is None:
        return allowed
    return allowed & ~policy.oversize(F.octet_length(_object(rows, c)), c.max_bytes)


def _sum(rows: DataFrame, c: Crawl) -> Column:
    """Change checksum: over the sent bytes and the other columns' HTML in
    large-object mode, over the row's XML in the others."""
    if c.mode != "lob":
        return crawl.checksum(rows, c.spec)
    html = render.row_html(rows.schema, [n for n in c.spec.content_columns() if n != c.lob], c.spec.key)
    sent = F.when(_sendable(rows, c), _object(rows, c)).otherwise(binary.empty_bytes())
    return F.sha1(F.concat(sent, F.encode(html, "UTF-8")))


def _write_snapshots(spark: SparkSession, root: str, out: str, crawls: list[Crawl], wanted: dict[tuple[str, int], int]) -> None:
    """Write snapshots as versions of tables. ``wanted`` has for each table and version
    the place in ``crawls`` of the configuration whose snapshot it is.

    Configurations of one source are worked out together, so that its rows are read once
    and what their renderings have in common is rendered once."""
    versions: dict[int, dict[int, int]] = {}
    for k, ((_, version), i) in enumerate(wanted.items()):
        versions.setdefault(i, {})[version] = k
    together: dict[tuple, list[int]] = {}
    for i, own in versions.items():
        c = crawls[i]
        together.setdefault((c.table, c.spec.columns, c.lob if c.mode == "lob" else None, tuple(own)), []).append(i)
    parts = []
    for (*_, passes), members in together.items():
        rows = _rows(spark, root, crawls[members[0]], passes)
        version = F.col(common.PASS_COLUMN) if common.PASS_COLUMN in rows.columns else F.lit(common.LATEST_PASS)
        snaps = []
        for i in members:
            place = F.coalesce(*[F.when(version == v, F.lit(k)) for v, k in versions[i].items()])
            docid = crawl.docid(rows, crawls[i].spec)
            snaps.append(F.struct(place.alias(store.PLACE), docid.alias("docid"), _sum(rows, crawls[i]).alias("sum")).alias(f"crawl{i}"))
        parts.append(rows.select(*snaps).unpivot([], [f"crawl{i}" for i in members], "crawl", "snap").select("snap.*"))
    if parts:
        store.write_bucketed_versions(reduce(DataFrame.unionByName, parts), os.path.join(out, "taken"), list(wanted), "docid")


def _union(spark: SparkSession, parts: list[DataFrame], schema: T.StructType | str) -> DataFrame:
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def configured_change_feed(spark: SparkSession, root: str, out: str | None = None, crawls: list[Crawl] | None = None) -> DataFrame:
    """Adds, updates and deletes of every valid configuration (``crawls``, if they are known already).

    Each has a folder of its own under ``out`` (by default a new one), where its
    feed is written before its new snapshot and its earlier snapshot stays. A
    table without passes has no earlier snapshot, so all of it is added.
    """
    out = out or run_folder(spark, "configured_change_feed")
    crawls = valid_crawls(spark, root) if crawls is None else crawls
    earlier = [common.EARLIER_PASS if _has_passes(spark, root, c) else None for c in crawls]
    missing: dict[tuple[str, int], int] = {}
    for i, (c, previous) in enumerate(zip(crawls, earlier)):
        snaps, feeds, staged = (os.path.join(c.folder(out), name) for name in (crawl_jobs.SNAPSHOTS, crawl_jobs.FEEDS, crawl_jobs.STAGED))
        if previous is not None and not store.is_committed(spark, snaps, previous):
            missing.setdefault((snaps, previous), i)
        if not store.is_committed(spark, feeds, common.LATEST_PASS):
            missing.setdefault((staged, common.LATEST_PASS), i)
    _write_snapshots(spark, root, out, crawls, missing)
    feeds = []
    for c, previous in zip(crawls, earlier):
        feed = crawl_jobs.publish(spark, c.folder(out), None, common.LATEST_PASS, previous)
        feeds.append(
            feed.select(
                F.lit(c.setting_id).cast("int").alias("setting_id"), F.lit(c.mode).alias("mode_used"),
                "docid", "action", "old_sum", "new_sum",
            )
        )
    return _union(spark, feeds, FEED)


def _properties(rows: DataFrame, c: Crawl) -> dict[str, Column]:
    """Document properties of changed rows in the configuration's mode."""
    spec = c.spec
    skip = [*spec.key, *([spec.last_modified] if spec.last_modified else [])]
    link = {"url": c.url, "docId": c.id}.get(c.mode)
    if link:
        value = F.col(link)
        return {
            "feedtype": F.lit("web"),
            "searchurl": value.cast("string") if c.mode == "url" else base_url_join(c.base_url, value),
            "metadata": metadata_map(rows.schema, spec.columns, skip, {link: value.isNotNull()}),
        }
    shared = {"feedtype": F.lit("content"), "ispublic": F.lit("false")}
    if spec.last_modified:
        shared["lastmodified"] = last_modified(F.col(spec.last_modified), rows.schema[spec.last_modified].dataType)
    if c.mode == ROW_MODE:
        return shared | {
            "mimetype": F.lit("text/html"),
            "content": binary.base64_line(F.encode(crawl.html(rows, spec), "UTF-8")),
            "displayurl": display_url(None, F.col("docid"), spec.source_name),
            "metadata": metadata_map(rows.schema, spec.columns, skip),
        }
    own_url = F.col(c.fetch_url).cast("string") if c.fetch_url else None
    used = {c.fetch_url: blank_to_null(own_url).isNotNull()} if c.fetch_url else {}
    return shared | {
        "mimetype": F.col(MEDIA_TYPE),
        "content": F.when(_sendable(rows, c), binary.base64_line(_object(rows, c))),
        "displayurl": display_url(own_url, F.col("docid"), spec.source_name),
        "metadata": metadata_map(rows.schema, spec.columns, [*skip, c.lob], used),
    }


def _document(rows: DataFrame, c: Crawl, action: str, properties: dict[str, Column]) -> DataFrame:
    values = {"setting_id": F.lit(c.setting_id), "docid": F.col("docid"), "action": F.lit(action)} | properties
    return rows.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in DOCUMENT])


def configured_document_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Index documents for every change of every valid configuration.

    A deleted docid gives one document with action ``delete`` and nothing else.
    Rows of added and updated docids are rendered after the join with the feed.
    Written under ``out`` (by default a new folder) as a table and as JSON lines
    without null properties.
    """
    out = out or run_folder(spark, "configured_document_feed")
    crawls = valid_crawls(spark, root)
    feed = configured_change_feed(spark, root, out, crawls)
    parts = []
    for c in crawls:
        changes = feed.where(F.col("setting_id") == c.setting_id)
        rows = _rows(spark, root, c)
        if c.mode == "lob":
            rows = rows.where(F.col(LEVEL) >= 0)
        changed = diff.changed_rows(rows, changes)
        parts.append(_document(changed, c, "add", _properties(changed, c)))
        parts.append(_document(changes.where(F.col("action") == diff.DELETE), c, "delete", {}))
    docs = spark.read.parquet(store.write_new(_union(spark, parts, DOCUMENT), os.path.join(out, "documents")))
    store.write_new(documents.handle_lines(docs).select("handle"), os.path.join(out, documents.LINES), fmt="text")
    return docs


def ordered_snapshot_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each valid configuration's latest snapshot in its own document order,
    with 1-based positions, also written as JSON lines in that order.

    Rows go by key columns (text by the configuration's collation, nulls where
    it puts them), then docid, then sum.
    """
    out = out or run_folder(spark, "ordered_snapshot_export")
    parts = []
    for c in valid_crawls(spark, root):
        rows = _rows(spark, root, c)
        # Rendered once: sorting samples its input before it reads it.
        keyed = rows.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(c.spec.key)], "docid", _sum(rows, c).alias("sum"))
        narrow = spark.read.parquet(store.write_new(keyed, os.path.join(c.folder(out), "rows")))
        order = []
        for field in narrow.schema.fields[: len(c.spec.key)]:
            key = F.col(field.name)
            if isinstance(field.dataType, T.StringType):
                key = F.collate(key, c.collation)
            order.append(key.asc_nulls_first() if c.nulls_low else key.asc_nulls_last())
        placed = with_position(narrow, [*order, "docid", "sum"]).select(
            F.lit(c.setting_id).cast("int").alias("setting_id"), "pos", "docid", "sum"
        )
        store.write_new(documents.snapshot_lines(placed).select("line"), os.path.join(c.folder(out), documents.LINES), fmt="text")
        parts.append(placed)
    return _union(spark, parts, "setting_id int, pos bigint, docid string, sum string")
