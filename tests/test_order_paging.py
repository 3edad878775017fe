from pyspark.sql import functions as F

from tablefeed.operators.keyset import keyset_pages
from tablefeed.operators.positions import with_position
from tablefeed.plans import ordering, paging
from tablefeed.sources.tables import read_table

from tests.conftest import rows_of


def test_collation_example_order(spark):
    words = ["banana", "Àpple", "apple", "àpple", "Apple"]
    df = spark.createDataFrame([(w,) for w in words], "last_name string")
    got = [r[0] for r in df.orderBy(F.collate(F.col("last_name"), ordering.STRENGTHS["tertiary"])).collect()]
    assert got == ["apple", "Apple", "àpple", "Àpple", "banana"]


def test_compare_laws(spark):
    df = spark.createDataFrame([("apple", "Apple"), ("àpple", "apple"), ("a", "b"), ("x", "x")], "a string, b string")
    def row(c):
        return [r[0] for r in df.select(ordering.compare(F.col("a"), F.col("b"), c)).collect()]

    def back(c):
        return [r[0] for r in df.select(ordering.compare(F.col("b"), F.col("a"), c)).collect()]

    p, s, t = (row(ordering.STRENGTHS[k]) for k in ("primary", "secondary", "tertiary"))
    assert t == [-1, 1, -1, 0] and s == [0, 1, -1, 0] and p == [0, 0, -1, 0]
    assert back("UNICODE") == [-x for x in t]


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    pos = with_position(df, [F.col("k").asc()]).collect()
    assert sorted(r["pos"] for r in pos) == list(range(1, 5001))
    assert all(r["pos"] == r["k"] + 1 for r in pos)


def _latest_pdf(spark, root):
    return read_table(spark, root, "source_rows").where("pass_no = 2").select("rec_id", "last_name").toPandas()


def _brute_pages(keys, m):
    keys = sorted(keys)
    pages, cursor, page = {}, None, 0
    i = 0
    while i < len(keys):
        j = min(i + m, len(keys)) - 1
        edge = keys[j]
        while j + 1 < len(keys) and keys[j + 1] == edge:
            j += 1
        for k in keys[i : j + 1]:
            pages.setdefault(k, page)
        i, page = j + 1, page + 1
    return pages


def test_keyset_traversal_matches_page_loop(spark, sf001):
    pdf = _latest_pdf(spark, sf001)
    want = _brute_pages(pdf["rec_id"].tolist(), 500)
    got = paging.keyset_traversal(spark, sf001).toPandas()
    assert len(got) == len(pdf)
    assert all(want[k] == p for k, p in zip(got["rec_id"], got["page"]))


def test_keyset_pages_with_hot_key(spark):
    rows = [(1,)] * 7 + [(k,) for k in range(2, 40)] + [(50,)] * 3
    df = spark.createDataFrame(rows, "k bigint")
    got = {r["k"]: r["page"] for r in keyset_pages(df, "k", 5, partitions=3).collect()}
    want = _brute_pages([r[0] for r in rows], 5)
    assert got == want


def test_stepwise_traversal_resumes(spark, sf001, out_dir):
    part = paging.run_keyset_traversal(spark, sf001, out_dir, range_pages=2, max_ranges=1)
    assert {r["page"] for r in part.select("page").distinct().collect()} == {0, 1}
    full = paging.run_keyset_traversal(spark, sf001, out_dir, range_pages=2)
    assert rows_of(paging.run_keyset_traversal(spark, sf001, out_dir)) == rows_of(full)
    one_pass = paging.keyset_traversal(spark, sf001)
    assert full.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(full).count() == 0


def test_page_keyset_and_offset(spark, sf001):
    pdf = read_table(spark, sf001, "source_rows").where("pass_no = 2").select("rec_id").toPandas()
    keys = sorted(pdf["rec_id"])
    edge = keys[499]
    page = paging.page_keyset(spark, sf001).collect()
    assert len(page) == sum(1 for k in keys if k <= edge)
    assert {r["next_cursor"] for r in page} == {edge}
    off = paging.page_offset(spark, sf001).collect()
    assert [r["pos"] for r in sorted(off, key=lambda r: r["pos"])] == list(range(1001, 1501))
    assert sorted(r["rec_id"] for r in off) == keys[1000:1500]


def test_page_numbers_per_pass(spark, sf001):
    got = paging.page_numbers(spark, sf001).toPandas()
    src = read_table(spark, sf001, "source_rows").groupBy("pass_no").count().toPandas()
    for _, r in src.iterrows():
        pages = got[got["pass_no"] == r["pass_no"]]["page"]
        counts = pages.value_counts().sort_index()
        assert len(pages) == r["count"]
        assert counts.iloc[:-1].eq(500).all() and counts.iloc[-1] <= 500


def test_order_nulls_law(spark, sf001):
    low = ordering.order_nulls(spark, sf001, True).toPandas().sort_values("pos")
    high = ordering.order_nulls(spark, sf001, False).toPandas().sort_values("pos")
    pdf = _latest_pdf(spark, sf001)
    n_null = int(pdf["last_name"].isna().sum())
    low_rest = low.iloc[n_null:]["docid"].tolist()
    high_rest = high.iloc[: len(high) - n_null]["docid"].tolist()
    assert low_rest == high_rest
    assert all(d.startswith("BA/") for d in low.iloc[:n_null]["docid"])


def test_order_collated_dense_rank(spark, sf001):
    got = ordering.order_collated(spark, sf001, "primary").toPandas()
    assert got["rank"].min() == 1 and got["rank"].max() == got["rank"].nunique()


def test_union_distinct_classes(spark, sf001):
    u = ordering.union_distinct(spark, sf001)
    dup = u.groupBy(F.collate(F.col("last_name"), "UNICODE_CI")).count().where("count > 1").count()
    assert dup == 0


def test_cursor_never_moves_back(spark, sf001):
    got = {r["pass_no"]: r["cursor"] for r in paging.cursor_max(spark, sf001, 10**9).collect()}
    assert set(got.values()) == {10**9}


def test_default_sort_key_folds_accented_capitals(spark):
    from tablefeed.plans.ordering import CUSTOM_SORT_KEY

    rows = spark.createDataFrame([("Àpple",), ("ÉTÉ",), (None,)], "last_name string").selectExpr(f"{CUSTOM_SORT_KEY} AS k")
    assert [r.k for r in rows.collect()] == ["apple", "ete", None]
