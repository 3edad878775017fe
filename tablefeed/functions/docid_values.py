"""Comparing and ordering docids by the values in them, whatever their types.

A docid's parts may be numbers of several types, text, dates or nulls. Two docids of one
record differ when a key column changed its type; :func:`match_values` is equal for
both. :func:`sort_parts` orders docids of any mixture of types and lengths. Numbers
are compared exactly, as text, so none is too long or too precise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablefeed.functions import keys

_NUMBERS = (keys.LETTER_INTEGER, keys.LETTER_FLOAT, keys.LETTER_BIG_INTEGER, keys.LETTER_DECIMAL)
_NUMBER = "^-?[0-9]+([.][0-9]+)?(E-?[0-9]{1,9})?$"
_SPECIAL = {"-Infinity": "0", "Infinity": "4", "NaN": "5"}
# Added to the place of the decimal point, so that it sorts as text of fixed width.
_MIDDLE, _WIDTH = 5_000_000_000, 10
# Longest number that is written out with all its zeros.
_PLAIN = 400


def _digits(value: Column) -> tuple[Column, Column]:
    """The significant digits of a number's text, and how many stand before the decimal point."""
    size = F.split(F.ltrim(value, F.lit("-")), "E", 2)
    parts = F.split(F.get(size, F.lit(0)), "[.]", 2)
    whole = F.get(parts, F.lit(0))
    every = F.concat(whole, F.coalesce(F.get(parts, F.lit(1)), F.lit("")))
    left = F.ltrim(every, F.lit("0"))
    point = F.length(whole) - (F.length(every) - F.length(left)) + F.coalesce(F.get(size, F.lit(1)).try_cast("long"), F.lit(0))
    return F.rtrim(left, F.lit("0")), point


def number_key(value: Column) -> Column:
    """Text that sorts numbers by value: infinities outermost, NaN last. Null if ``value`` is no number."""
    digits, point = _digits(value)
    mirrored = F.concat(F.translate(digits, "0123456789", "9876543210"), F.lit("~"))
    found = (
        F.when(digits == "", F.lit("2"))
        .when(F.startswith(value, F.lit("-")), F.concat(F.lit("1"), F.lpad((_MIDDLE - point).cast("string"), _WIDTH, "0"), mirrored))
        .otherwise(F.concat(F.lit("3"), F.lpad((_MIDDLE + point).cast("string"), _WIDTH, "0"), digits))
    )
    special = F.element_at(F.create_map(*[F.lit(x) for pair in _SPECIAL.items() for x in pair]), value)
    return F.when(F.regexp_like(value, F.lit(_NUMBER)), found).otherwise(special)


def number_text(value: Column) -> Column:
    """The shortest plain text of a number: ``10`` for ``10.00`` and ``1.0E1``."""
    digits, point = _digits(value)
    n = F.length(digits)
    sign = F.when(F.startswith(value, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    text = (
        F.when(digits == "", F.lit("0"))
        .when(F.abs(point) > _PLAIN, F.concat(sign, F.lit("0."), digits, F.lit("E"), point.cast("string")))
        .when(point <= 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), (-point).cast("int")), digits))
        .when(point >= n, F.concat(sign, digits, F.repeat(F.lit("0"), (point - n).cast("int"))))
        .otherwise(F.concat(sign, F.substring(digits, F.lit(1), point.cast("int")), F.lit("."), F.substring(digits, point.cast("int") + 1, n)))
    )
    return F.when(F.regexp_like(value, F.lit(_NUMBER)), text).otherwise(value)


def _parts(docid: Column, part) -> Column:
    letters, values = keys.typed_parts(docid)
    return F.when(keys.typed_decode(docid).isNotNull(), F.zip_with(F.split(letters, "", -1), values, part))


def match_values(docid: Column) -> Column:
    """The key values of a typed docid as text: equal for docids whose numbers have one
    value, and for a number and its shortest text. Null if the docid can't be decoded."""

    def part(letter: Column, value: Column) -> Column:
        return (
            F.when(letter == keys.LETTER_TEXT, keys.url_decode(value))
            .when(letter.isin(*_NUMBERS), number_text(value))
            .when(letter != keys.LETTER_NULL, value)
        )

    return _parts(docid, part)


def sort_parts(docid: Column, collation: str = "UNICODE") -> Column:
    """The parts of a typed docid as an array to sort by: nulls, dates and times, numbers,
    booleans, then text under ``collation``. A docid that another one continues comes
    before it. Null if the docid can't be decoded or a number isn't one."""

    def part(letter: Column, value: Column) -> Column:
        is_number, is_text = letter.isin(*_NUMBERS), letter == keys.LETTER_TEXT
        kind = (
            F.when(letter == keys.LETTER_NULL, 0).when(is_number, 2).when(letter == keys.LETTER_BOOLEAN, 3).when(is_text, 4).otherwise(1)
        )
        plain = F.when(is_number, number_key(value)).when(is_text | (letter == keys.LETTER_NULL), F.lit("")).otherwise(value)
        text = F.when(is_text, keys.url_decode(value)).otherwise(F.lit(""))
        return F.struct(kind.alias("kind"), plain.alias("plain"), F.collate(text, collation).alias("text"))

    parts = _parts(docid, part)
    return F.when(~F.exists(parts, lambda p: p["plain"].isNull()), parts)
