"""Audits before a crawl: key problems that break change matching, and a
profile of every crawled column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions import keys
from tablefeed.functions.text import is_blank, value_text
from tablefeed.session import checkpoint_dir

NULL_KEY = "null_key"
DUPLICATE_DOCID = "duplicate_docid"


def key_findings(rows: DataFrame, key: Sequence[str], group: Sequence[str], row_columns: Sequence[str]) -> DataFrame:
    """(group..., finding, docid, rows, distinct_rows) for null key parts and
    docids held by more than one row.

    Counting is a narrow aggregate on (group, docid); only rows of duplicated
    docids are compared column by column to count distinct rows. The docids
    with a finding are written once to the shared checkpoint folder, so both
    findings and the size check of the duplicate set read that small table
    instead of aggregating the source again: two passes over the rows in all,
    one over the key columns and one over the rows of duplicated docids.
    """
    did = keys.docid(rows.schema, key)
    letters = keys.docid_letters(rows.schema, key)
    narrow = rows.select(*group, did.alias("docid"), F.contains(letters, F.lit(keys.LETTER_NULL)).alias("_null"))
    per = narrow.groupBy(*group, "docid").agg(F.count(F.lit(1)).alias("rows"), F.max("_null").alias("_null"))
    checkpoint_dir(rows.sparkSession)
    flagged = per.where(F.col("_null") | (F.col("rows") > 1)).checkpoint()
    nulls = flagged.where(F.col("_null")).select(
        *group, F.lit(NULL_KEY).alias("finding"), "docid", "rows", F.lit(None).cast("bigint").alias("distinct_rows")
    )
    dups = flagged.where(F.col("rows") > 1).select(*group, "docid", "rows")
    dup_keys = dups.select(*group, "docid")
    wide = rows.select(*group, did.alias("docid"), F.struct(*row_columns).alias("_row"))
    distinct = wide.join(dup_keys, [*group, "docid"], "left_semi").groupBy(*group, "docid").agg(
        F.count_distinct("_row").alias("distinct_rows")
    )
    dup_out = dups.join(distinct, [*group, "docid"], "left").select(
        *group, F.lit(DUPLICATE_DOCID).alias("finding"), "docid", "rows", "distinct_rows"
    )
    return nulls.unionByName(dup_out)


def column_profile(rows: DataFrame, columns: Sequence[str], group: Sequence[str]) -> DataFrame:
    """(group..., column, rows, nulls, blanks, max_chars) in one aggregation."""
    fields = {f.name: f for f in rows.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        f = fields[c]
        text = value_text(F.col(c), f.dataType)
        blank = F.count_if(is_blank(F.col(c))) if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
            blank.alias(f"_b{i}"),
            F.max(F.length(text)).cast("int").alias(f"_m{i}"),
        ]
    per = rows.groupBy(*group).agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"_n{i}").alias("nulls"),
            F.col(f"_b{i}").cast("bigint").alias("blanks"),
            F.col(f"_m{i}").alias("max_chars"),
        )
        for i, c in enumerate(columns)
    ]
    out = per.select(*group, F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
    return out.select(*group, "e.column", "rows", "e.nulls", "e.blanks", "e.max_chars")
