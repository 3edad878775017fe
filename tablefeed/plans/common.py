"""Shared pieces of the staff crawl jobs: the source, its passes and its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.operators.crawl import CrawlSpec
from tablefeed.operators.settings import resolve_key
from tablefeed.sources.tables import read_table

SOURCE = "source_rows"
PASS_COLUMN = "pass_no"
EXTRACTED_COLUMN = "extracted_at"
LAST_MODIFIED = "modified_at"
# Columns that describe the extraction, not the crawled record.
PASS_COLUMNS = (PASS_COLUMN, EXTRACTED_COLUMN)
DEFAULT_KEY_SETTING = 1
EARLIER_PASS = 1
LATEST_PASS = 2


def source(spark: SparkSession, root: str) -> DataFrame:
    """The staff source table (both passes)."""
    return read_table(spark, root, SOURCE)


def setting(spark: SparkSession, root: str, setting_id: int) -> dict:
    """One crawl configuration as a dict (configuration is a handful of rows)."""
    rows = read_table(spark, root, "crawl_settings").where(F.col("setting_id") == setting_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"crawl setting {setting_id} not found exactly once")
    return rows[0].asDict()


def staff_key(spark: SparkSession, root: str, setting_id: int = DEFAULT_KEY_SETTING) -> tuple[str, ...]:
    """Key columns of the staff source, resolved from a crawl setting before reading rows."""
    cfg = setting(spark, root, setting_id)
    src = read_table(spark, root, cfg["source_table"])
    key = resolve_key(cfg["key_spec"], src.columns)
    if key is None:
        raise ValueError(f"key setting {cfg['key_spec']!r} does not resolve against {cfg['source_table']}")
    return tuple(key)


def staff_spec(spark: SparkSession, root: str, key: tuple[str, ...] | None = None) -> CrawlSpec:
    """Crawl spec of the staff source: key from the settings, pass columns excluded."""
    src = source(spark, root)
    return CrawlSpec.for_table(
        src.schema,
        key if key is not None else staff_key(spark, root),
        exclude=PASS_COLUMNS,
        last_modified=LAST_MODIFIED,
    )


def crawl_pass(spark: SparkSession, root: str, pass_no: int) -> DataFrame:
    """Rows of one extraction pass (the filter reaches the Parquet scan)."""
    return source(spark, root).where(F.col(PASS_COLUMN) == F.lit(pass_no))


def read_settings(spark: SparkSession, root: str) -> DataFrame:
    """The crawl settings table of the folder."""
    return read_table(spark, root, "crawl_settings")
