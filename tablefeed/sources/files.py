"""Folders of files as large objects: report files joined to their metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.sources import store


def load_lob_folder(
    spark: SparkSession,
    folder: str,
    metadata: DataFrame,
    file_col: str = "file_name",
    lob_col: str = "report",
    pattern: str | None = None,
) -> DataFrame:
    """One row per ``metadata`` row: its columns plus the bytes of the file it
    names as ``lob_col`` and their length.

    Files are read by Spark's binary-file source, one task per file split;
    the metadata is matched on the file's base name, and Spark broadcasts it
    when its size allows. The binary
    source skips zero-length files, so a row whose file is empty or missing
    keeps its metadata with a null report instead of being dropped.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    listing = reader.load(folder)
    name = F.element_at(F.split(F.col("path"), "/"), -1).alias("_file")
    files = listing.select(name, F.col("content").alias(lob_col), F.col("length").alias(f"{lob_col}_length"))
    found = files.join(metadata, files["_file"] == metadata[file_col], "inner").drop("_file")
    # Only file names (no content) are shuffled to find metadata rows without a readable file.
    names = listing.select(name)
    missing = metadata.join(names, metadata[file_col] == names["_file"], "left_anti").select(
        F.lit(None).cast("binary").alias(lob_col), F.lit(None).cast("bigint").alias(f"{lob_col}_length"), *metadata.columns
    )
    return found.unionByName(missing)


def write_lob_table(df: DataFrame, folder: str, key: str) -> str:
    """Write the loaded large objects as a new Parquet attempt under
    ``folder`` (earlier attempts stay) and return its path."""
    return store.write_new(df.repartition(key), folder)
