"""Jobs over stored snapshot lines: import, version diff, conflicts and the
latest pass against the latest stored version."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.operators import crawl, diff
from tablefeed.operators import snapshots as snaps
from tablefeed.plans import common
from tablefeed.session import run_folder
from tablefeed.sources import store
from tablefeed.sources.tables import read_table

OLDER_VERSION = 6
LATEST_VERSION = 7


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return snaps.parse_lines(read_table(spark, root, "snapshot_lines"))


def snapshot_import(spark: SparkSession, root: str) -> DataFrame:
    """Valid stored snapshot lines as (line, version, docid, sum)."""
    return snaps.valid(_parsed(spark, root)).select("line_no", "snap_version", "docid", "sum")


def run_snapshot_import(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the valid lines as a snapshot table partitioned by version and
    the invalid lines with their reason to a quarantine table, both under
    ``out`` (by default a new folder), and return the valid ones.

    Every line is parsed once, into a table that both are taken from."""
    out = out or run_folder(spark, "snapshot_import")
    line = F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias("line")
    parsed = _parsed(spark, root).select("line_no", "snap_version", "docid", "sum", line, "reject_reason")
    parsed = store.written(parsed, os.path.join(out, "parsed_lines"))
    bad = snaps.invalid(parsed).select("line_no", "snap_version", "line", F.col("reject_reason").alias("reason"))
    store.write_new(bad, os.path.join(out, "quarantine", "snapshot_lines"))
    good = snaps.valid(parsed).select("line_no", "snap_version", "docid", "sum")
    path = store.write_partitioned(good, os.path.join(out, "stored_snapshots"), "snap_version")
    return spark.read.schema(good.schema).parquet(path).select(good.columns)


def _version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return snapshot_import(spark, root).where(F.col("snap_version") == version).select("docid", "sum")


def snapshot_version_diff(spark: SparkSession, root: str, old: int = OLDER_VERSION, new: int = LATEST_VERSION) -> DataFrame:
    """Change feed between two stored snapshot versions.

    Both versions come from one scan and one parse of the lines, tagged old or
    new, and one aggregation per docid gives the feed.
    """
    if old == new:
        return diff.feed_columns(diff.change_feed(_version(spark, root, old), _version(spark, root, new)))
    both = snapshot_import(spark, root).where(F.col("snap_version").isin(old, new))
    tagged = both.select("docid", "sum", (F.col("snap_version") == F.lit(new)).alias(diff.SIDE))
    return diff.feed_columns(diff.feed_from_sides(tagged))


def snapshot_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Docids a stored version records on several lines."""
    return snaps.conflicts(snapshot_import(spark, root))


def stored_snapshot_diff(spark: SparkSession, root: str, version: int = LATEST_VERSION) -> DataFrame:
    """Latest pass against the latest stored snapshot version."""
    old = _version(spark, root, version)
    spec = common.staff_spec(spark, root)
    new = crawl.snapshot(common.crawl_pass(spark, root, common.LATEST_PASS), spec)
    return diff.feed_columns(diff.change_feed(old, new))
