"""Document ids built from key columns, and their decoding.

A docid is ``LETTERS/value1/value2...``: one type letter per key column,
then each key value as text. Text values are form-URL-encoded over UTF-8
(space as ``+``; letters, digits and ``* - _ .`` kept; everything else as
``%XX``), so ``/`` inside a value can never be confused with the separator.
A null key value has the letter ``A`` and an empty value, decided per row.

Older docids without ``/`` are Base64 (standard or web-safe alphabet, with or
without padding) of the comma-joined key text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions.text import timestamp_ntz_text, timestamp_text

# Type letters of key values.
LETTER_NULL = "A"
LETTER_INTEGER = "B"
LETTER_FLOAT = "C"
LETTER_BIG_INTEGER = "D"
LETTER_DECIMAL = "E"
LETTER_TEXT = "F"
LETTER_DATE_TIME = "G"
LETTER_TIMESTAMP = "H"
LETTER_DATE = "I"
LETTER_TIME = "J"
LETTER_BOOLEAN = "K"
# Letters a typed docid may contain.
KNOWN_LETTERS = "ABCDEFGHIJK"


def type_letter(dtype: T.DataType) -> str:
    """Type letter of a non-null key value of the given Spark type."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return LETTER_INTEGER
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return LETTER_FLOAT
    if isinstance(dtype, T.DecimalType):
        return LETTER_DECIMAL
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return LETTER_TIMESTAMP
    if isinstance(dtype, T.DateType):
        return LETTER_DATE
    if isinstance(dtype, T.TimeType):
        return LETTER_TIME
    if isinstance(dtype, T.BooleanType):
        return LETTER_BOOLEAN
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        raise ValueError(f"nested type {dtype.simpleString()} cannot be a key column")
    return LETTER_TEXT


def url_encode(c: Column) -> Column:
    """Form-URL-encode text over UTF-8 (space as ``+``, ``*-_.`` kept)."""
    return F.url_encode(c)


def url_decode(c: Column) -> Column:
    """Form-URL-decode; null when an escape is malformed."""
    return F.try_url_decode(c)


def key_value_text(c: Column, dtype: T.DataType) -> Column:
    """Text of a non-null key value inside a docid."""
    letter = type_letter(dtype)
    if letter == LETTER_TEXT:
        return url_encode(c.cast("string"))
    if letter == LETTER_DECIMAL:
        return F.replace(c.cast("string"), F.lit("+"), F.lit(""))
    if isinstance(dtype, T.TimestampType):
        return timestamp_text(c)
    if isinstance(dtype, T.TimestampNTZType):
        return timestamp_ntz_text(c)
    return c.cast("string")


def _key_fields(schema: T.StructType, key: Sequence[str]) -> list[T.StructField]:
    if not key:
        raise ValueError("a docid needs at least one key column")
    by_name = {f.name: f for f in schema.fields}
    missing = [k for k in key if k not in by_name]
    if missing:
        raise ValueError(f"key columns not in the table: {missing}")
    return [by_name[k] for k in key]


def docid_letters(schema: T.StructType, key: Sequence[str]) -> Column:
    """Type-letter string of each row's key (``A`` where a value is null)."""
    parts = [
        F.when(F.col(f.name).isNull(), F.lit(LETTER_NULL)).otherwise(F.lit(type_letter(f.dataType)))
        for f in _key_fields(schema, key)
    ]
    return F.concat(*parts)


def docid(schema: T.StructType, key: Sequence[str]) -> Column:
    """Docid of each row from its key columns."""
    fields = _key_fields(schema, key)
    values = [F.coalesce(key_value_text(F.col(f.name), f.dataType), F.lit("")) for f in fields]
    return F.concat(docid_letters(schema, key), F.lit("/"), F.concat_ws("/", *values))


def with_docid(df: DataFrame, key: Sequence[str], name: str = "docid") -> DataFrame:
    """Add the docid column computed from ``key``."""
    return df.withColumn(name, docid(df.schema, key))


def legacy_decode(d: Column) -> Column:
    """Decode an old-style docid (Base64 of the key text) to text.

    Both alphabets are accepted, padding is optional, the bytes must be UTF-8
    and the text must be the canonical encoding (re-encoding it gives the
    docid back). Anything else gives null.
    """
    std = F.translate(d, "-_", "+/")
    body = F.regexp_replace(std, "=+$", "")
    padded_input = F.length(std) > F.length(body)
    shape_ok = (
        F.regexp_like(std, F.lit("^[A-Za-z0-9+/]+={0,2}$"))
        & (F.length(body) % 4 != 1)
        & (~padded_input | (F.length(std) % 4 == 0))
    )
    padded = F.rpad(body, ((F.length(body) + 3) / 4).cast("int") * 4, "=")
    raw = F.try_to_binary(padded, F.lit("base64"))
    text = raw.cast("string")
    canonical = F.regexp_replace(F.replace(F.base64(raw), F.lit("\r\n"), F.lit("")), "=+$", "") == body
    return F.when(shape_ok & raw.isNotNull() & F.is_valid_utf8(text) & canonical, text)


def typed_parts(d: Column) -> tuple[Column, Column]:
    """(letters, value parts) of a typed docid split on ``/``."""
    parts = F.split(d, "/", -1)
    return F.element_at(parts, 1), F.slice(parts, 2, F.size(parts) - 1)


def typed_decode(d: Column) -> Column:
    """Decode a typed docid to the comma-joined key text, or null.

    There must be exactly one value per letter, letters must be known, text
    values (letter F) must decode; letter A gives empty text.
    """
    letters, values = typed_parts(d)
    letter_arr = F.split(letters, "", -1)
    n = F.size(values)
    decoded = F.zip_with(
        letter_arr,
        values,
        lambda letter, v: F.when(letter == F.lit(LETTER_NULL), F.lit(""))
        .when(letter == F.lit(LETTER_TEXT), url_decode(v))
        .otherwise(v),
    )
    well_formed = (
        (F.length(letters) > 0)
        & F.regexp_like(letters, F.lit(f"^[{KNOWN_LETTERS}]+$"))
        & (F.length(letters) == n)
        & ~F.exists(decoded, lambda x: x.isNull())
    )
    return F.when(well_formed, F.array_join(decoded, ","))


def docid_kind(d: Column) -> Column:
    """``typed`` for docids with ``/``, ``legacy`` otherwise (non-empty)."""
    return F.when(F.contains(d, F.lit("/")), F.lit("typed")).when(F.length(d) > 0, F.lit("legacy"))


def decode_docid(d: Column) -> Column:
    """Decoded key text of a typed or legacy docid; null when undecodable."""
    return F.when(F.contains(d, F.lit("/")), typed_decode(d)).when(F.length(d) > 0, legacy_decode(d))


def decoded_kind(d: Column) -> Column:
    """``typed``, ``legacy`` or ``bad`` (undecodable)."""
    return F.when(decode_docid(d).isNull(), F.lit("bad")).otherwise(docid_kind(d))
