"""A crawl pass: rows of a source, their docids, renderings and checksums.

A :class:`CrawlSpec` names the key columns, the crawled columns and the
last-modified column; it is resolved against the source schema once, at plan
time. Rows whose text cannot be rendered as XML are set aside with a reason
instead of stopping the pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions import keys, render
from tablefeed.functions.text import XML_FORBIDDEN_PATTERN

REASON_BAD_CHAR = "bad_char"


@dataclass(frozen=True)
class CrawlSpec:
    """What to crawl from a source and how to render it."""

    key: tuple[str, ...]
    columns: tuple[str, ...]
    last_modified: str | None = None
    root: str = render.DEFAULT_ROOT
    source_name: str = "staff"
    title_prefix: str = render.TITLE_PREFIX
    exclude: tuple[str, ...] = field(default=())

    @staticmethod
    def for_table(
        schema: T.StructType,
        key: Sequence[str],
        exclude: Sequence[str] = (),
        last_modified: str | None = None,
        root: str = render.DEFAULT_ROOT,
        source_name: str = "staff",
    ) -> CrawlSpec:
        """Crawl every column of ``schema`` except ``exclude``. The key and the
        last-modified column may be among the excluded ones: these are left out of
        the rendering only."""
        cols = tuple(f.name for f in schema.fields if f.name not in set(exclude))
        missing = [c for c in (*key, last_modified) if c is not None and c not in schema.names]
        if missing:
            raise ValueError(f"columns not in the table: {missing}")
        render.check_xml_names([root, *cols])
        return CrawlSpec(tuple(key), cols, last_modified, root, source_name, exclude=tuple(exclude))

    def content_columns(self) -> list[str]:
        """Columns shown in the document content: all but the last-modified one."""
        return [c for c in self.columns if c != self.last_modified]


def docid(df: DataFrame, spec: CrawlSpec) -> Column:
    """Docid column of each row from the spec's key."""
    return keys.docid(df.schema, spec.key)


def xml(df: DataFrame, spec: CrawlSpec) -> Column:
    """XML rendering of every crawled column (the checksum input)."""
    return render.row_xml(df.schema, spec.columns, spec.key, spec.root, spec.title_prefix)


def html(df: DataFrame, spec: CrawlSpec) -> Column:
    """Default HTML content (crawled columns without the last-modified one)."""
    return render.row_html(df.schema, spec.content_columns(), spec.key, spec.title_prefix)


def checksum(df: DataFrame, spec: CrawlSpec) -> Column:
    """Lower-case hex SHA-1 of each row's XML rendering."""
    return render.row_checksum(xml(df, spec))


def reject_reason(df: DataFrame, spec: CrawlSpec) -> Column:
    """Why a row cannot be rendered, or null when it can.

    A text value holding a character XML 1.0 forbids cannot be rendered.
    Non-finite numbers render as text and are kept.
    """
    text_cols = [f.name for f in df.schema.fields if f.name in spec.columns and isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return F.lit(None).cast("string")
    texts = F.concat_ws("\n", *[F.col(f"`{c}`").cast("string") for c in text_cols])
    return F.when(F.regexp_like(texts, F.lit(XML_FORBIDDEN_PATTERN)), F.lit(REASON_BAD_CHAR))


def accepted(df: DataFrame, spec: CrawlSpec) -> DataFrame:
    """Rows that can become documents."""
    return df.where(reject_reason(df, spec).isNull())


def judged(df: DataFrame, spec: CrawlSpec, *columns: Column | str) -> DataFrame:
    """``columns`` of every row, its reject ``reason``, and for rejected rows the
    whole ``row``: one narrow table from which both kinds can be taken."""
    reason = reject_reason(df, spec)
    return df.select(*columns, reason.alias("reason"), F.when(reason.isNotNull(), F.struct("*")).alias("row"))


def set_aside(judged_rows: DataFrame) -> DataFrame:
    """The rows among :func:`judged` ones that cannot be converted, with a ``reason`` column."""
    return judged_rows.where(F.col("reason").isNotNull()).select("row.*", "reason")


def snapshot(df: DataFrame, spec: CrawlSpec, keep: Sequence[str] = ()) -> DataFrame:
    """(docid, sum) of every accepted row, plus any ``keep`` columns.

    Only the narrow (docid, sum) pair needs to travel through later shuffles;
    content is rendered again only for documents that changed.
    """
    good = accepted(df, spec)
    return good.select(docid(good, spec).alias("docid"), checksum(good, spec).alias("sum"), *keep)


def one_per_docid(snap: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Reduce a snapshot to one row per docid with its greatest sum.

    ``carry`` adds more aggregates (for example the greatest department);
    the aggregation is partial on the map side, so repeated docids are
    combined before the shuffle.
    """
    aggs = [F.max("sum").alias("sum")]
    for name, agg in (carry or {}).items():
        aggs.append(agg.alias(name))
    return snap.groupBy("docid").agg(*aggs)
