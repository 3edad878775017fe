"""A versioned table store on any Hadoop file system that never deletes.

Each write goes to a fresh attempt folder, ``<folder>/attempt=<time>-<id>``,
and nothing already in the folder is touched. Spark's commit marker
(``_SUCCESS``) in an attempt tells whether it was written completely; readers
take the newest committed attempt, so a run stopped half-way leaves an
attempt without a marker that is simply skipped, and a rerun writes a new one.
Versions of a table live in ``<table>/version=<n>``, each with its attempts,
so writing version n never touches version n-1.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_COLUMN = "version"
ATTEMPT = "attempt"
_SUCCESS = "_SUCCESS"
# Ends the name of an attempt whose rows lie in buckets; their number follows.
_BUCKETS = "-buckets"
# Column that tells which one of several versions a row belongs to.
PLACE = "place"


def version_path(table_dir: str, version: int) -> str:
    """Folder of one version of a table."""
    return os.path.join(table_dir, f"{VERSION_COLUMN}={int(version)}")


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def _fs_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (none when it is absent)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_committed_path(spark: SparkSession, path: str) -> bool:
    """True when a folder written by Spark holds its commit marker."""
    return _fs_exists(spark, os.path.join(path, _SUCCESS))


def _new_path(folder: str) -> str:
    now = time.time()
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime(now)) + f"{int(now * 1_000_000) % 1_000_000:06d}"
    return os.path.join(folder, f"{ATTEMPT}={stamp}-{uuid.uuid4().hex[:12]}")


def write_new(df: DataFrame, folder: str, fmt: str = "parquet", partition_by: str | None = None) -> str:
    """Write ``df`` as a new attempt under ``folder`` and return its path."""
    path = _new_path(folder)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    getattr(writer, fmt)(path)
    return path


def written(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as read back from a new attempt under ``folder``, so that several results
    are made from one computation of its rows."""
    return df.sparkSession.read.schema(df.schema).parquet(write_new(df, folder))


def latest(spark: SparkSession, folder: str) -> str | None:
    """The newest committed attempt under ``folder``, or None."""
    for name in reversed([n for n in _children(spark, folder) if n.startswith(ATTEMPT + "=")]):
        path = os.path.join(folder, name)
        if is_committed_path(spark, path):
            return path
    return None


def read_latest(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed attempt under ``folder``."""
    path = latest(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no committed data under {folder}")
    return getattr(spark.read, fmt)(path)


def read_each_latest(spark: SparkSession, folder: str) -> list[str]:
    """The newest committed attempt of every sub-folder of ``folder``."""
    paths = [latest(spark, os.path.join(folder, name)) for name in _children(spark, folder)]
    return [p for p in paths if p is not None]


def is_committed(spark: SparkSession, table_dir: str, version: int) -> bool:
    """True when version ``version`` of the table was written completely."""
    return latest(spark, version_path(table_dir, version)) is not None


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Versions of the table that have a committed attempt, ascending."""
    prefix = VERSION_COLUMN + "="
    found = [int(n[len(prefix):]) for n in _children(spark, table_dir) if n.startswith(prefix)]
    return sorted(v for v in found if is_committed(spark, table_dir, v))


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write one version as a new attempt, leaving every other version and
    any earlier attempt in place."""
    write_new(df, version_path(table_dir, version))


def _table_name() -> str:
    return f"bucketed_{uuid.uuid4().hex}"


def write_bucketed(df: DataFrame, table_dir: str, version: int, key: str) -> None:
    """Write one version with its rows bucketed and sorted by ``key``. Versions with
    as many buckets are joined or grouped by the key without moving their rows."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path, name = f"{_new_path(version_path(table_dir, version))}{_BUCKETS}{buckets}", _table_name()
    laid_out = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
    laid_out.option("path", path).saveAsTable(name)
    # The catalog entry was needed for writing only; the files stay.
    spark.sql(f"DROP TABLE {name}")
    fs, written = _path(spark, path)
    if not any(f.getLen() for f in fs.listStatus(written)):
        # Buckets without rows have no files, so an empty version is written plainly to keep its schema.
        write_version(df.limit(0), table_dir, version)


def write_bucketed_versions(df: DataFrame, folder: str, versions: Sequence[tuple[str, int]], key: str) -> None:
    """:func:`write_bucketed` for several tables and versions whose rows are computed
    together: the column ``PLACE`` tells a row's place in ``versions``. All rows are written
    in one go under ``folder``, then each version moves to its table as a whole."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path, name = _new_path(folder), _table_name()
    # A task for each bucket of each version, as if they were written one after the other.
    task = F.col(PLACE) * buckets + F.pmod(F.hash(key), F.lit(buckets))
    laid_out = df.repartitionById(buckets * len(versions), task).write.format("parquet").partitionBy(PLACE).bucketBy(buckets, key)
    laid_out.sortBy(key).option("path", path).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")
    for place, (table_dir, version) in enumerate(versions):
        made = os.path.join(path, f"{PLACE}={place}")
        if not _fs_exists(spark, made):
            write_version(df.drop(PLACE).limit(0), table_dir, version)
            continue
        fs, marker = _path(spark, os.path.join(made, _SUCCESS))
        fs.create(marker).close()
        _move(spark, made, f"{_new_path(version_path(table_dir, version))}{_BUCKETS}{buckets}")


def read_bucketed(spark: SparkSession, table_dir: str, version: int, key: str) -> DataFrame:
    """One version of a table, with its layout known to Spark if it has one."""
    path = latest(spark, version_path(table_dir, version))
    if path is None or _BUCKETS not in path:
        return read_version(spark, table_dir, version)
    name, buckets = _table_name(), path.rsplit(_BUCKETS, 1)[1]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    layout = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {int(buckets)} BUCKETS"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {layout} LOCATION '{place}'")
    found = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return found


def _move(spark: SparkSession, path: str, target: str) -> None:
    fs, made = _path(spark, path)
    fs.mkdirs(_path(spark, os.path.dirname(target))[1])
    if not fs.rename(made, _path(spark, target)[1]):
        raise OSError(f"could not move {path} to {target}")


def move_version(spark: SparkSession, table_dir: str, target_dir: str, version: int) -> None:
    """Make a version's newest committed attempt one of the same version of another table."""
    path = latest(spark, version_path(table_dir, version))
    _move(spark, path, os.path.join(version_path(target_dir, version), os.path.basename(path)))


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """One version of a table (its newest committed attempt)."""
    return read_latest(spark, version_path(table_dir, version))


def read_versions(spark: SparkSession, table_dir: str, schema: T.StructType, after: int | None = None) -> DataFrame:
    """The rows of all committed versions, or of those above ``after``, in one scan."""
    found = [v for v in committed_versions(spark, table_dir) if after is None or v > after]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[latest(spark, version_path(table_dir, v)) for v in found])


def land(df: DataFrame, table_dir: str, name: str) -> None:
    """Write ``df`` as the folder ``name`` of a table that a stream follows, once:
    it is written elsewhere and appears there as a whole when it is complete."""
    spark = df.sparkSession
    target = os.path.join(table_dir, name)
    if _fs_exists(spark, target):
        return
    written = write_new(df, f"{table_dir}-staged")
    fs, made = _path(spark, written)
    fs.mkdirs(_path(spark, table_dir)[1])
    if not fs.rename(made, _path(spark, target)[1]):
        raise OSError(f"could not move {written} to {target}")


def read_all(spark: SparkSession, table_dir: str) -> DataFrame:
    """All committed versions, with the ``version`` column."""
    frames = [with_version(read_version(spark, table_dir, v), v) for v in committed_versions(spark, table_dir)]
    if not frames:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_partitioned(df: DataFrame, table_dir: str, by: str) -> str:
    """Write a table partitioned by ``by`` as a new attempt; read it back with
    :func:`read_latest`."""
    return write_new(df, table_dir, partition_by=by)


def with_version(df: DataFrame, version: int) -> DataFrame:
    """Add a literal version column."""
    return df.withColumn(VERSION_COLUMN, F.lit(int(version)))
