"""Relational sources read over JDBC in parallel key ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Rows fetched per round trip, as the page size of the source reader.
FETCH_SIZE = 500


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str]) -> tuple[int, int] | None:
    """Least and greatest key, asked of the database itself (one small query)."""
    probe = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, probe, properties=dict(properties)).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_pass(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    partitions: int,
    properties: Mapping[str, str],
    bounds: tuple[int, int] | None = None,
    fetch_size: int = FETCH_SIZE,
) -> DataFrame:
    """One pass of ``table`` read in ``partitions`` ranges of its integer key.

    Each range is one task and one connection; rows come back unchanged.
    Filters and column choices applied to the result are pushed into the
    database's own query.
    """
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    bounds = bounds or key_bounds(spark, url, table, key, props)
    if bounds is None:
        # No key to split by: the table is empty or all its keys are null.
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=max(1, partitions), properties=props
    )
