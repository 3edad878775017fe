"""Reading the corpus tables, telling training rows from held-out ones, and
keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.session import checkpoint_dir
from tablefeed.sources import store


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read
    back: later steps neither compute it again nor depend on the executors
    that made it, and Spark knows its size when it plans joins."""
    path = f"{checkpoint_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """:func:`saved` with the rows laid out by ``key``: where they are joined or grouped
    by it later, they stay where they are, and only the other side moves."""
    folder = f"{checkpoint_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    store.write_bucketed(df, folder, 1, key)
    return store.read_bucketed(df.sparkSession, folder, 1, key)


def shuffled(side: DataFrame) -> DataFrame:
    """``side`` of a join that grows with the corpus. Spark tells its size from the
    files before it was unfolded, and might gather all of it on the driver to broadcast it."""
    return side.hint("merge")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text (null: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))
