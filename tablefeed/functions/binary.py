"""Large-object bytes: conversion, Base64, fingerprints and type sniffing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def empty_bytes() -> Column:
    """A zero-length binary literal."""
    return F.lit(b"")
# SHA-1 of zero bytes.
EMPTY_SHA1 = "da39a3ee5e6b4b0d3255bfef95601890afd80709"


def lob_bytes(c: Column, dtype: T.DataType) -> Column:
    """Bytes of a large-object column: binary as is, text as UTF-8, other
    types through their text form; null gives empty bytes."""
    if isinstance(dtype, T.BinaryType):
        b = c
    elif isinstance(dtype, T.StringType):
        b = F.encode(c, "UTF-8")
    else:
        b = F.encode(c.cast("string"), "UTF-8")
    return F.coalesce(b, empty_bytes())


def base64_line(b: Column) -> Column:
    """Standard padded Base64 on a single line (no line breaks)."""
    return F.replace(F.base64(b), F.lit("\r\n"), F.lit(""))


def strict_base64_decode(s: Column) -> Column:
    """Decode standard Base64 with required padding and no other characters;
    null when the text is not such Base64. Empty text gives empty bytes."""
    shape_ok = F.regexp_like(s, F.lit("^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"))
    return F.when(shape_ok, F.try_to_binary(s, F.lit("base64")))


def base64_or_utf8(s: Column) -> Column:
    """Base64-decoded bytes, or the text's own UTF-8 bytes when it is not Base64."""
    return F.coalesce(strict_base64_decode(s), F.encode(s, "UTF-8"))


def utf8_text(b: Column) -> Column:
    """Bytes read as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def sha1_hex(b: Column) -> Column:
    """SHA-1 of the bytes as 40 lower-case hex digits; null as zero bytes."""
    return F.sha1(F.coalesce(b, empty_bytes()))


def prefix(b: Column, n: int) -> Column:
    """First ``n`` bytes (fewer when shorter); null stays null."""
    return F.substring(b, 1, n)


# Media types recognised from leading bytes, first match wins.
MIME_PDF = "application/pdf"
MIME_ZIP = "application/zip"
MIME_PNG = "image/png"
MIME_GIF = "image/gif"
MIME_EXE = "application/x-msdownload"
MIME_HTML = "text/html"
MIME_JSON = "application/json"
MIME_BINARY = "application/octet-stream"
MIME_TEXT = "text/plain"

_WHITE_SPACE = " \t\n\x0b\f\r"
_HTML_STARTS = ("<html", "<!doctype html")


def sniff_mime(b: Column) -> Column:
    """Media type from the leading bytes (null content counts as empty)."""
    c = F.coalesce(b, empty_bytes())

    def starts(magic: bytes) -> Column:
        return F.substring(c, 1, len(magic)) == F.lit(magic)

    # Only the first characters behind white space are compared.
    head = F.lower(F.substring(F.ltrim(c.cast("string"), F.lit(_WHITE_SPACE)), 1, max(map(len, _HTML_STARTS))))
    html = F.startswith(head, F.lit(_HTML_STARTS[0])) | F.startswith(head, F.lit(_HTML_STARTS[1]))
    return (
        F.when(starts(b"%PDF"), F.lit(MIME_PDF))
        .when(starts(b"PK\x03\x04"), F.lit(MIME_ZIP))
        .when(starts(b"\x89PNG"), F.lit(MIME_PNG))
        .when(starts(b"GIF8"), F.lit(MIME_GIF))
        .when(starts(b"MZ"), F.lit(MIME_EXE))
        .when(html, F.lit(MIME_HTML))
        .when(starts(b"{") | starts(b"["), F.lit(MIME_JSON))
        .when(F.contains(F.substring(c, 1, 512), F.lit(b"\x00")), F.lit(MIME_BINARY))
        .when(F.octet_length(c) == 0, F.lit(MIME_BINARY))
        .otherwise(F.lit(MIME_TEXT))
    )
