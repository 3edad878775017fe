"""Crawl configurations: key resolution, option normalisation, document mode
and validation, over the settings table joined with a column catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions.text import WHITE_SPACE, blank_to_null, trim_ws

OPTIONAL_TEXT = (
    "url_column",
    "id_column",
    "lob_column",
    "fetch_url_column",
    "last_modified_column",
    "base_url",
    "collation_strength",
)
# Content modes and the column each one needs.
MODE_COLUMNS = {"url": "url_column", "docId": "id_column", "lob": "lob_column"}
ROW_MODE = "noExt"
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def resolve_key(spec: str | None, columns: Sequence[str]) -> list[str] | None:
    """Real column names of a comma-separated key spec, or None when it fails.

    Names are trimmed and matched ignoring case; an empty spec, an empty name
    or a name matching no column fails.
    """
    if spec is None or spec.strip(WHITE_SPACE) == "":
        return None
    out = []
    for raw in spec.split(","):
        name = raw.strip(WHITE_SPACE)
        if not name:
            return None
        match = next((c for c in columns if c.lower() == name.lower()), None)
        if match is None:
            return None
        out.append(match)
    return out


def column_catalog(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(source_table, column_name, data_type, ordinal) of the given tables' schemas."""
    rows = [
        (name, f.name, f.dataType.simpleString(), i)
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "source_table string, column_name string, data_type string, ordinal int"
    return spark.createDataFrame(rows, schema)


def _match(catalog: DataFrame, names: DataFrame, name_col: str) -> DataFrame:
    """Join names to catalog columns of their table, ignoring case; first match by ordinal."""
    cat = catalog.select(
        F.col("source_table").alias("_t"),
        F.lower("column_name").alias("_lname"),
        "column_name",
        "data_type",
        "ordinal",
    )
    m = names.join(
        cat,
        (names["source_table"] == cat["_t"]) & (F.lower(names[name_col]) == cat["_lname"]),
        "left",
    )
    keys = [c for c in names.columns]
    best = m.groupBy(*keys).agg(
        F.min_by(F.struct("column_name", "data_type"), F.col("ordinal")).alias("_m")
    )
    return best.select(*keys, F.col("_m.column_name").alias("column_name"), F.col("_m.data_type").alias("data_type"))


def canonical_keys(settings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per setting: ok and the real key column names (null when not ok)."""
    parts = settings.select(
        "setting_id",
        "source_table",
        "key_spec",
        F.posexplode(F.split(F.col("key_spec"), ",", -1)).alias("pos", "raw"),
    ).withColumn("name", trim_ws(F.col("raw")))
    matched = _match(catalog, parts.select("setting_id", "source_table", "pos", "name"), "name")
    per = matched.groupBy("setting_id").agg(
        F.bool_and((F.length("name") > 0) & F.col("column_name").isNotNull()).alias("_all"),
        F.array_sort(F.collect_list(F.struct("pos", "column_name"))).alias("_cols"),
    )
    out = settings.select("setting_id", "key_spec").join(per, "setting_id", "left")
    ok = F.coalesce(F.col("_all"), F.lit(False)) & (F.length(trim_ws(F.col("key_spec"))) > 0)
    cols = F.transform(F.col("_cols"), lambda s: s["column_name"])
    return out.select("setting_id", ok.alias("ok"), F.when(ok, cols).alias("columns"))


def normalized(settings: DataFrame) -> DataFrame:
    """Optional text settings with blank as null and other values trimmed."""
    return settings.select("setting_id", *[blank_to_null(F.col(c)).alias(c) for c in OPTIONAL_TEXT])


def document_mode(settings: DataFrame) -> DataFrame:
    """Mode each configuration runs in; row mode when the mode's column is unset."""
    mode = F.lower(F.col("mode"))
    used = F.lit(ROW_MODE)
    fell_back = F.lit(False)
    for name, column in reversed(list(MODE_COLUMNS.items())):
        is_mode = F.coalesce(mode == F.lit(name.lower()), F.lit(False))
        has_col = F.col(column).isNotNull()
        used = F.when(is_mode & has_col, F.lit(name)).otherwise(used)
        fell_back = fell_back | (is_mode & ~has_col)
    return settings.select("setting_id", used.alias("mode_used"), fell_back.alias("fell_back"))


def _findings(
    settings: DataFrame, catalog: DataFrame, keys: DataFrame
) -> DataFrame:
    norm = settings.select(
        "setting_id",
        "source_table",
        "key_spec",
        "mode",
        "rows_per_page",
        *[blank_to_null(F.col(c)).alias(c) for c in OPTIONAL_TEXT],
    )
    empty = F.lit("")
    bad_key = keys.where(~F.col("ok")).join(settings.select("setting_id", "key_spec"), "setting_id").select(
        "setting_id", F.lit("bad_key").alias("finding"), F.col("key_spec").alias("detail")
    )
    named_cols = ["url_column", "id_column", "lob_column", "fetch_url_column", "last_modified_column"]
    named = norm.select(
        "setting_id",
        "source_table",
        F.explode(F.array(*[F.struct(F.lit(c).alias("opt"), F.col(c).alias("name")) for c in named_cols])).alias("o"),
    ).select("setting_id", "source_table", F.col("o.opt").alias("opt"), F.col("o.name").alias("name"))
    named = named.where(F.col("name").isNotNull())
    resolved = _match(catalog, named, "name")
    missing = resolved.where(F.col("column_name").isNull()).select(
        "setting_id", F.lit("missing_column").alias("finding"), F.col("name").alias("detail")
    )
    bad_lm = resolved.where(
        (F.col("opt") == "last_modified_column")
        & F.col("column_name").isNotNull()
        & ~F.col("data_type").isin("timestamp", "timestamp_ntz")
    ).select("setting_id", F.lit("bad_last_modified").alias("finding"), F.col("name").alias("detail"))
    mode = F.lower(F.col("mode"))
    needs = F.lit(False)
    for name, column in MODE_COLUMNS.items():
        needs = needs | (F.coalesce(mode == F.lit(name.lower()), F.lit(False)) & F.col(column).isNull())
    mode_needs = norm.where(needs).select("setting_id", F.lit("mode_needs_column").alias("finding"), empty.alias("detail"))
    page = norm.where(F.col("rows_per_page") <= 0).select(
        "setting_id", F.lit("bad_page_size").alias("finding"), F.col("rows_per_page").cast("string").alias("detail")
    )
    return bad_key.unionByName(missing).unionByName(mode_needs).unionByName(bad_lm).unionByName(page)


def validate(settings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every finding of every configuration: (setting_id, finding, detail)."""
    keys = canonical_keys(settings, catalog)
    return _findings(settings, catalog, keys).distinct()


def key_types(keys: DataFrame, settings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolved keys with the type of a single key column."""
    k = keys.where(F.col("ok")).join(settings.select("setting_id", "source_table"), "setting_id")
    k = k.withColumn("single", F.size("columns") == 1).withColumn(
        "key_column", F.when(F.col("single"), F.element_at("columns", 1))
    )
    cat = catalog.select(F.col("source_table").alias("_t"), F.col("column_name").alias("_c"), "data_type")
    return k.join(cat, (k["source_table"] == cat["_t"]) & (k["key_column"] == cat["_c"]), "left").select(
        "setting_id",
        "source_table",
        "single",
        "key_column",
        F.coalesce(F.col("single") & F.col("data_type").isin(*INTEGER_TYPES), F.lit(False)).alias("integer"),
    )


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(source_table, key_column, null_keys) for the given columns, in one scan."""
    if not columns:
        schema = T.StructType(
            [
                T.StructField("source_table", T.StringType()),
                T.StructField("key_column", T.StringType()),
                T.StructField("null_keys", T.LongType()),
            ]
        )
        return df.sparkSession.createDataFrame([], schema)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("n")) for c in columns])).alias("x")
    ).select(F.lit(table).alias("source_table"), F.col("x.k").alias("key_column"), F.col("x.n").alias("null_keys"))
