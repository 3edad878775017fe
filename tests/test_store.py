import os

from tests.conftest import rows_of
from tablefeed.sources import store


def test_stopped_attempt_is_skipped_and_nothing_is_removed(spark, out_dir):
    table = os.path.join(out_dir, "t")
    store.write_version(spark.createDataFrame([(1,)], "x int"), table, 1)
    first = store.latest(spark, store.version_path(table, 1))
    # An attempt a stopped run left behind: data files but no commit marker.
    stopped = os.path.join(store.version_path(table, 1), "attempt=99999999999999999999-stopped")
    spark.createDataFrame([(7,)], "x int").write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert store.latest(spark, store.version_path(table, 1)) == first
    assert [r["x"] for r in store.read_version(spark, table, 1).collect()] == [1]

    store.write_version(spark.createDataFrame([(2,)], "x int"), table, 1)
    assert [r["x"] for r in store.read_version(spark, table, 1).collect()] == [2]
    assert os.path.isdir(first) and os.path.isdir(stopped)
    assert store.committed_versions(spark, table) == [1]
    assert not store.is_committed(spark, table, 2)


def test_versions_written_together_are_laid_out_like_single_ones(spark, out_dir):
    rows = spark.range(300).selectExpr("CAST(id % 2 AS INT) AS place", "CAST(id AS STRING) AS docid", "'x' AS sum")
    a, b, alone = (os.path.join(out_dir, name) for name in "abc")
    store.write_bucketed_versions(rows, os.path.join(out_dir, "taken"), [(a, 1), (a, 2), (b, 2)], "docid")
    store.write_bucketed(rows.where("place = 1").drop("place"), alone, 1, "docid")
    first, second, single = (store.read_bucketed(spark, t, v, "docid") for t, v in ((a, 1), (a, 2), (alone, 1)))
    assert rows_of(second) == rows_of(single) and first.count() == 150
    assert store.read_version(spark, b, 2).columns == ["docid", "sum"] and store.read_version(spark, b, 2).count() == 0
    joined = second.hint("merge").join(single, "docid")
    assert joined.count() == 150 and "Exchange" not in joined.select("docid")._jdf.queryExecution().executedPlan().toString()
