"""Source jobs: a user statement as the crawl source, and the policy for a
source table that does not exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.plans import common
from tablefeed.sources import statements
from tablefeed.sources.tables import read_table_or_empty, table_exists

# A user-written crawl statement with a named parameter for the pass.
CRAWL_STATEMENT = "SELECT * FROM source_rows WHERE pass_no = :pass_no"


def sql_extract(spark: SparkSession, root: str, statement: str = CRAWL_STATEMENT, pass_no: int = common.LATEST_PASS) -> DataFrame:
    """Rows of a read-only user statement over the registered source table."""
    tables = {common.SOURCE: common.source(spark, root)}
    return statements.extract(spark, tables, statement, {"pass_no": pass_no})


# A source that may be absent, next to the staff table.
RETIRED_SOURCE = "source_rows_retired"


def missing_table_policy(
    spark: SparkSession, root: str, sources: tuple[str, ...] = (common.SOURCE, RETIRED_SOURCE)
) -> DataFrame:
    """Rows read per pass from each source. A source that does not exist is
    an empty pass (one row with no pass and zero rows) instead of a failure;
    any other read error still fails the job."""
    schema = common.source(spark, root).schema
    out = None
    for name in sources:
        found = table_exists(spark, root, name)
        df = read_table_or_empty(spark, root, name, schema)
        part = df.groupBy(common.PASS_COLUMN).agg(F.count(F.lit(1)).alias("rows_read"))
        if not found:
            part = spark.createDataFrame([(None, 0)], "pass_no int, rows_read bigint")
        part = part.select(F.lit(name).alias("source"), F.lit(found).alias("found"), common.PASS_COLUMN, "rows_read")
        out = part if out is None else out.unionByName(part)
    return out
