from tablefeed.operators.settings import resolve_key
from tablefeed.plans import common, documents, sources


def test_resolve_key():
    staff = ["rec_id", "Last_Name", "hired_on"]
    assert resolve_key("hired_on,rec_id", staff) == ["hired_on", "rec_id"]
    assert resolve_key("\tREC_ID ,last_name", staff) == ["rec_id", "Last_Name"]
    for unresolved in [None, "   ", "rec_id,,hired_on", "rec_id,salary", "rec id"]:
        assert resolve_key(unresolved, staff) is None


def test_last_modified_only_for_timestamps(spark, sf001):
    lm = documents.last_modified_by_setting(spark, sf001)
    by = {r["setting_id"]: r["n"] for r in lm.groupBy("setting_id").agg({"lastmodified": "count"}).withColumnRenamed("count(lastmodified)", "n").collect()}
    assert by[10] == 0 and by[1] > 0


def test_missing_source_is_empty_pass(spark, sf001):
    got = {r["source"]: r for r in sources.missing_table_policy(spark, sf001).collect()}
    assert not got[sources.RETIRED_SOURCE]["found"] and got[sources.RETIRED_SOURCE]["rows_read"] == 0


def test_sql_extract_returns_rows_unaltered(spark, sf001):
    a = sources.sql_extract(spark, sf001)
    b = common.crawl_pass(spark, sf001, 2)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
