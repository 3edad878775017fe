"""Content policies for large objects: media-type levels and a size limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Level for media types the policy table does not list.
DEFAULT_LEVEL = 1
# Default size limit of sent content, in bytes.
DEFAULT_MAX_BYTES = 1_048_576

CONTENT = "content"
NO_CONTENT = "no_content"
EXCLUDED = "excluded"


def with_level(
    df: DataFrame,
    levels: DataFrame,
    mime_col: str = "mimetype",
    default: int = DEFAULT_LEVEL,
    name: str = "level",
) -> DataFrame:
    """Add the level (column ``name``) from the policy table by exact media type (``default`` when unlisted).

    Spark broadcasts the policy table when its size allows, so that rows holding
    large objects are not shuffled for this join.
    """
    policy = levels.select(F.col("mimetype").alias("_policy_type"), F.col("level").alias("_policy_level"))
    policy = policy.dropDuplicates(["_policy_type"])
    joined = df.join(policy, df[mime_col] == policy["_policy_type"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_policy_level"), F.lit(default)).cast("int")).drop(
        "_policy_type", "_policy_level"
    )


def decision(level: Column) -> Column:
    """``content`` (level > 0), ``no_content`` (0) or ``excluded`` (< 0)."""
    return F.when(level > 0, F.lit(CONTENT)).when(level == 0, F.lit(NO_CONTENT)).otherwise(F.lit(EXCLUDED))


def oversize(length: Column, max_bytes: int = DEFAULT_MAX_BYTES) -> Column:
    """True when the length is strictly above the limit."""
    return length > F.lit(int(max_bytes))
