"""Fixed text forms of values, as used inside docids and rendered rows.

The forms are chosen to be stable across runs and independent of the session
time zone: timestamps are always rendered in UTC from their epoch value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000

# Characters that XML 1.0 does not allow in a document: C0 controls other
# than tab, line feed and carriage return, plus U+FFFE and U+FFFF.
XML_FORBIDDEN_PATTERN = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x{FFFE}\\x{FFFF}]"


def xml_escape(c: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` (in that order) for XML/HTML text nodes."""
    return F.replace(
        F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
        F.lit(">"),
        F.lit("&gt;"),
    )


def _utc_parts(ts: Column):
    """Split a timestamp into (date text, hh, mm, ss, micros) in UTC."""
    micros = F.unix_micros(ts)
    tod = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    days = ((micros - tod) / F.lit(_MICROS_PER_DAY)).cast("int")
    date_text = F.date_from_unix_date(days).cast("string")
    secs = (tod / F.lit(_MICROS_PER_SECOND)).cast("bigint")
    frac = tod - secs * F.lit(_MICROS_PER_SECOND)
    hh = F.lpad((secs / 3600).cast("bigint").cast("string"), 2, "0")
    mm = F.lpad(F.pmod((secs / 60).cast("bigint"), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0")
    return date_text, hh, mm, ss, frac


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in UTC; ``f`` is the microseconds without
    trailing zeros, or ``0`` when there is no fraction. Null stays null."""
    date_text, hh, mm, ss, frac = _utc_parts(ts)
    digits = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    fraction = F.when(frac == 0, F.lit("0")).otherwise(digits)
    return F.concat(date_text, F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("."), fraction)


def timestamp_ntz_text(ts: Column) -> Column:
    """Same form as :func:`timestamp_text` for a timestamp without time zone."""
    s = ts.cast("string")
    return F.when(F.contains(s, F.lit(".")), s).otherwise(F.concat(s, F.lit(".0")))


def iso_millis_utc(ts: Column) -> Column:
    """ISO-8601 instant with milliseconds (truncated) and a literal ``Z``."""
    date_text, hh, mm, ss, frac = _utc_parts(ts)
    millis = F.lpad((frac / 1000).cast("bigint").cast("string"), 3, "0")
    return F.concat(date_text, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("."), millis, F.lit("Z"))


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of a value for rendering: numbers as Spark/Java print them
    (decimals plain), booleans ``true``/``false``, dates ISO, timestamps as
    :func:`timestamp_text`, text as is, binary as standard Base64."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType):
        return timestamp_text(c)
    if isinstance(dtype, T.TimestampNTZType):
        return timestamp_ntz_text(c)
    if isinstance(dtype, T.BinaryType):
        return F.replace(F.base64(c), F.lit("\r\n"), F.lit(""))
    return c.cast("string")


# ASCII white space removed by trim_ws: space, tab, LF, CR, form feed, VT.
WHITE_SPACE = " \t\n\r\f\x0b"


def trim_ws(c: Column) -> Column:
    """Remove surrounding ASCII white space (not only blanks, as ``trim`` does)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(c: Column) -> Column:
    """True when the text is empty after trimming white space."""
    return trim_ws(c) == F.lit("")


def blank_to_null(c: Column) -> Column:
    """Null when null or blank, else the value without surrounding white space."""
    t = trim_ws(c)
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)
