"""Global row positions without pulling all rows into one task.

``Window.orderBy`` without a partition moves every row to a single task.
Here the data is range-partitioned and sorted by Spark, each row takes its
index inside its partition, and the per-partition row counts (one small row
per partition) give each partition its starting offset. The sorted data is
checkpointed to the shared checkpoint folder first, so both uses of it see
exactly the same partitions and the lineage is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.session import checkpoint_dir

_LOCAL_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "pos", keep: Sequence[str] | None = None) -> DataFrame:
    """Add a 1-based position in the total order ``order`` (ties in any order).
    With ``keep``, only these columns are kept after sorting."""
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).select(*(keep or df.columns), F.monotonically_increasing_id().alias("_mid")).checkpoint()
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = ordered.join(F.broadcast(offsets), part == offsets["_part"], "inner")
    return out.withColumn(name, (F.col("_off") + local + 1).cast("bigint")).drop("_mid", "_part", "_off")


def with_group_position(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str = "pos"
) -> DataFrame:
    """1-based position inside each group, groups taken in ``group`` order."""
    full = with_position(df, [*group, *order], "_gpos")
    first = full.groupBy(*group).agg(F.min("_gpos").alias("_first"))
    out = full.join(first, list(group), "inner")
    return out.withColumn(name, (F.col("_gpos") - F.col("_first") + 1).cast("bigint")).drop("_gpos", "_first")
