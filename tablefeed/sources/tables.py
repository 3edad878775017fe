"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Path of a table in a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether the table's path exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return bool(p.getFileSystem(conf).exists(p))


def _is_missing_path(err: AnalysisException) -> bool:
    cond = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    text = str(err)
    return cond == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_table_or_empty(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a table, treating a table that does not exist as an empty pass.

    Only a missing path becomes the empty DataFrame of ``schema``; any other
    read error (unreadable files, a schema that cannot be read) still fails.
    """
    try:
        df = spark.read.parquet(table_path(root, name))
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise
    return df
