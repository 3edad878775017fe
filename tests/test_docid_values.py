"""Docids of mixed types: one order, and records matched by value."""

import random
from decimal import Decimal
from itertools import pairwise
from urllib.parse import quote_plus

from pyspark.sql import functions as F

from tablefeed.functions import docid_values
from tablefeed.operators import diff
from tablefeed.plans import crawl, ordering
from tests.conftest import rows_of

NUMBERS = ["0", "-0.0", "7", "10", "10.00", "1.0E1", "9.99", "-10", "-9.5", "-9.51", "1.5E-7", "0.00000015", "123456789012345678901234567890.5", "1E308", "-1E308", "100", "0.1"]


def ordered(spark, docids):
    df = spark.createDataFrame([(d,) for d in docids], "docid string").repartition(3)
    return [r.docid for r in ordering.docid_order(df).orderBy("pos").collect()]


def test_mixed_docids_have_one_order(spark):
    want = ["", "MSxKYW4", "zz", "BA/2/", "BF/2/Kavo", "EF/2.50/Abo", "B/10", "BF/10/Abo", "BF/10/abo%2F", "C/Infinity", "C/NaN", "K/false", "F/a", "F/A", "F/%C3%A0"]
    want = ["", "MSxKYW4", "zz", "A/", "AI//2024-01-01", "I/2024-01-01", "H/2024-01-01 00:00:00.0", "C/-Infinity", *want[3:]]
    bad = ["B/notanumber", "X/1", "BF/1", "F/%zz", "/"]
    shuffled = want + bad
    random.Random(1).shuffle(shuffled)
    assert ordered(spark, shuffled) == want
    # How two docids are ordered doesn't depend on the others.
    for pair in pairwise(want):
        assert ordered(spark, pair[::-1]) == list(pair)


def test_numbers_compare_by_value(spark):
    df = spark.createDataFrame([(n,) for n in NUMBERS], "n string")
    found = df.select("n", docid_values.number_key(F.col("n")).alias("key"), docid_values.number_text(F.col("n")).alias("text")).collect()
    for a in found:
        assert Decimal(a.text) == Decimal(a.n) and "E" not in a.text
        for b in found:
            assert (a.key < b.key) == (Decimal(a.n) < Decimal(b.n)) and (a.text == b.text) == (Decimal(a.n) == Decimal(b.n))


def test_stored_docids_are_numbered(spark, sf0001):
    found = ordering.stored_docid_order(spark, sf0001).orderBy("pos").collect()
    assert [r.pos for r in found] == list(range(1, len(found) + 1)) and len({r.docid for r in found}) == len(found)


def test_records_match_by_value(spark):
    def snap(*rows):
        return spark.createDataFrame(rows, "docid string, sum string")

    old = snap(("EF/10.00/" + quote_plus("a b"), "1"), ("FA/7/", "1"), ("B/5", "1"), ("B/5", "2"), ("F/x", "1"), ("old", "1"))
    new = snap(("BF/10/a+b", "1"), ("BA/7/", "2"), ("C/5.0", "2"), ("BF/7/", "1"), ("old", "1"))
    found = {tuple(r) for r in diff.matched_feed(diff.matched_by_value(old, new)).collect()}
    assert found == {("FA/7/", "UPDATE", "1", "2"), ("F/x", "DELETE", "1", None), ("BF/7/", "ADD", None, "1")}


def test_language_orders(spark, tmp_path):
    names = ["nz", "ñ", "o", "s", "z", "t", "w", "õ", "ä", "ö", "ü", "x", "oz", "I", "i", "", " ", None, "nz"]
    spark.createDataFrame([(n,) for n in names], "last_name string").write.parquet(f"{tmp_path}/source_rows.parquet")
    found = ordering.language_order(spark, str(tmp_path)).collect()
    rank = {(r.language, r.last_name): r["rank"] for r in found}
    for language, order in {"es": ["nz", "ñ", "o"], "et": ["s", "z", "t", "w", "õ", "ä", "ö", "ü", "x"], "tr": ["oz", "ö"]}.items():
        ranks = [rank[language, n] for n in order]
        assert ranks == sorted(set(ranks))
        assert {v for (k, _), v in rank.items() if k == language} == set(range(1, len(set(names) - {None}) + 1))
    assert rank["tr", "I"] < rank["tr", "i"]


def test_causes_of_updates(spark, data_dir):
    causes = crawl.update_causes(spark, data_dir)
    updates = crawl.diff_updates(spark, data_dir)
    assert rows_of(causes.select("docid").distinct()) == rows_of(updates.select("docid"))
    assert causes.where("column_name in ('rec_id', 'last_name') or old_value = new_value or old_value is null or new_value is null").count() == 0
    assert causes.groupBy("docid", "column_name").count().where("count > 1").count() == 0


def test_docids_are_made_once_to_be_ordered(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def made(n):
        calls.add(1)
        return f"BF/{n}/Abo"

    found = ordering.docid_order(spark.range(0, 200, 1, 4).select(made("id").alias("docid")))
    assert [r.docid for r in found.orderBy("pos").collect()] == [f"BF/{n}/Abo" for n in range(200)]
    assert calls.value == 200
