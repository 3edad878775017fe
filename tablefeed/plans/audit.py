"""Audit jobs over the staff source, per pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablefeed.operators import audit
from tablefeed.plans import common


def audit_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null key parts and docids held by several rows, per pass."""
    spec = common.staff_spec(spark, root)
    rows = common.source(spark, root)
    return audit.key_findings(rows, spec.key, [common.PASS_COLUMN], spec.columns)


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, blanks and longest text per crawled column and pass."""
    spec = common.staff_spec(spark, root)
    rows = common.source(spark, root)
    return audit.column_profile(rows, spec.columns, [common.PASS_COLUMN])
