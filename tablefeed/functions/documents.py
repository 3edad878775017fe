"""Document properties: metadata maps, display and search URLs, last-modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions.text import blank_to_null, iso_millis_utc, value_text

# Scheme and host suffix of generated display URLs: scheme://<name>.localhost/<docid>.
DISPLAY_SCHEME = "dbconnector"


def generated_url(docid: Column, source_name: str) -> Column:
    """Generated display address ``dbconnector://<name>.localhost/<docid>``."""
    return F.concat(F.lit(f"{DISPLAY_SCHEME}://{source_name}.localhost/"), docid)


def display_url(url: Column | None, docid: Column, source_name: str) -> Column:
    """The trimmed URL column when set and not blank, else the generated address."""
    gen = generated_url(docid, source_name)
    if url is None:
        return gen
    return F.coalesce(blank_to_null(url), gen)


def base_url_join(base: str, id_value: Column) -> Column:
    """Trimmed base URL followed by the id's text; null when the id is null."""
    return F.concat(F.lit(base.strip()), id_value.cast("string"))


def last_modified(c: Column, dtype: T.DataType) -> Column:
    """ISO-8601 text of a timestamp column; null for columns of other types."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return iso_millis_utc(c)
    return F.lit(None).cast("string")


def metadata_map(
    schema: T.StructType,
    columns: Sequence[str],
    skip: Sequence[str] = (),
    skip_when_set: dict[str, Column] | None = None,
) -> Column:
    """Map of column name to text form for every non-null column not skipped.

    ``skip_when_set`` maps a column name to a condition; the column is left
    out of the map on rows where the condition holds (for example a URL column
    that became the document's URL).
    """
    by_name = {f.name: f for f in schema.fields}
    skip_set = set(skip)
    conditional = skip_when_set or {}
    pairs: list[Column] = []
    for name in columns:
        if name in skip_set:
            continue
        f = by_name[name]
        text = value_text(F.col(name), f.dataType)
        if name in conditional:
            text = F.when(~conditional[name], text)
        pairs.extend([F.lit(name), text])
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
