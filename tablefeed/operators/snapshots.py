"""Stored snapshots as JSON lines: import into a typed, versioned table,
with invalid lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.operators.handles import json_object, text_valued

P_DOCID = "doc:docid"
P_SUM = "doc:sum"
REASON_UNPARSABLE = "unparsable"
REASON_NO_DOCID = "no_docid"


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``docid``, ``sum`` and ``reject_reason`` (null for valid lines)."""
    obj = json_object(F.col(line_col))
    docid = obj[P_DOCID]
    reason = (
        F.when(obj.isNull(), F.lit(REASON_UNPARSABLE))
        .when(docid.isNull() | (F.length(docid) == 0), F.lit(REASON_NO_DOCID))
        .when(~text_valued(F.col(line_col), P_DOCID), F.lit(REASON_NO_DOCID))
    )
    base = lines.drop("docid", "sum", "reject_reason")
    return base.select("*", docid.alias("docid"), obj[P_SUM].alias("sum"), reason.alias("reject_reason"))


def valid(parsed: DataFrame) -> DataFrame:
    """Lines that are snapshot entries."""
    return parsed.where(F.col("reject_reason").isNull())


def invalid(parsed: DataFrame) -> DataFrame:
    """Lines that are not snapshot entries, with their reject reason."""
    return parsed.where(F.col("reject_reason").isNotNull())


def greatest_sum(snap: DataFrame, version_col: str = "snap_version") -> DataFrame:
    """One row per (version, docid) with the greatest sum (null lowest)."""
    return snap.groupBy(version_col, "docid").agg(F.max("sum").alias("sum"))


def conflicts(snap: DataFrame, version_col: str = "snap_version") -> DataFrame:
    """(version, docid) recorded on more than one line, with the number of
    distinct non-null sums among them."""
    per = snap.groupBy(version_col, "docid").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("sum").alias("sums")
    )
    return per.where(F.col("lines") > 1)
