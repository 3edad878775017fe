"""Row rendering: document title, the XML form behind the change checksum,
the default HTML table used as row-mode content, and user layouts.

All forms are built with ``concat`` over escaped column text, so they run as
native expressions. Null and empty text render alike (``<c/>`` in XML, an
empty cell in HTML), so a change between the two is not a content change.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions.text import is_blank, value_text, xml_escape

# Prefix of every generated document title.
TITLE_PREFIX = "Database Connector Result"
# Root element of the rendered XML row.
DEFAULT_ROOT = "staff"

_XML_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_.\-]*$")


def _fields(schema: T.StructType, names: Sequence[str]) -> list[T.StructField]:
    by_name = {f.name: f for f in schema.fields}
    missing = [n for n in names if n not in by_name]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return [by_name[n] for n in names]


def check_xml_names(names: Sequence[str]) -> None:
    """Reject column names that cannot be XML element names, before any row is read."""
    bad = [n for n in names if not _XML_NAME.match(n) or n.lower().startswith("xml")]
    if bad:
        raise ValueError(f"column names are not valid XML element names: {bad}")


def cell_text(schema: T.StructType, name: str) -> Column:
    """Text form of one column (null stays null)."""
    (f,) = _fields(schema, [name])
    return value_text(F.col(f.name), f.dataType)


def title(schema: T.StructType, key: Sequence[str], prefix: str = TITLE_PREFIX) -> Column:
    """``prefix name=value ...`` over the key columns; a null or blank value
    shows as empty, other values untrimmed. Not escaped."""
    parts: list[Column] = [F.lit(prefix)]
    for f in _fields(schema, key):
        text = value_text(F.col(f.name), f.dataType)
        if _markup_free(f.dataType):
            shown = F.coalesce(text, F.lit(""))
        else:
            shown = F.when(text.isNull() | is_blank(text), F.lit("")).otherwise(text)
        parts.extend([F.lit(f" {f.name}="), shown])
    return F.concat(*parts)


def _markup_free(dtype: T.DataType) -> bool:
    """Types whose text form never holds markup characters or is empty."""
    return isinstance(
        dtype,
        (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BinaryType),
    )


def _xml_element(name: str, text: Column, dtype: T.DataType) -> Column:
    empty = F.lit(f"<{name}/>")
    if _markup_free(dtype):
        return F.coalesce(F.concat(F.lit(f"<{name}>"), text, F.lit(f"</{name}>")), empty)
    full = F.concat(F.lit(f"<{name}>"), xml_escape(text), F.lit(f"</{name}>"))
    return F.when(text.isNull() | (text == F.lit("")), empty).otherwise(full)


def row_xml(
    schema: T.StructType,
    columns: Sequence[str],
    key: Sequence[str],
    root: str = DEFAULT_ROOT,
    title_prefix: str = TITLE_PREFIX,
) -> Column:
    """``<root><title>…</title><c1>…</c1>…</root>`` with columns in code-point
    order of their names; no declaration and no white space between elements."""
    check_xml_names([root, *columns])
    parts: list[Column] = [
        F.lit(f"<{root}><title>"),
        xml_escape(title(schema, key, title_prefix)),
        F.lit("</title>"),
    ]
    for name in sorted(columns):
        parts.append(_xml_element(name, cell_text(schema, name), schema[name].dataType))
    parts.append(F.lit(f"</{root}>"))
    return F.concat(*parts)


def row_html(
    schema: T.StructType,
    columns: Sequence[str],
    key: Sequence[str],
    title_prefix: str = TITLE_PREFIX,
) -> Column:
    """Default HTML table: a header row of column names and one row of values,
    in the given column order; the page title is the escaped row title."""
    head = "".join(f"<th>{name}</th>" for name in columns)
    parts: list[Column] = [
        F.lit("<html><title>"),
        xml_escape(title(schema, key, title_prefix)),
        F.lit(f'</title><body><table border="1"><tr bgcolor="#9acd32">{head}</tr><tr>'),
    ]
    for name in columns:
        text = cell_text(schema, name)
        if not _markup_free(schema[name].dataType):
            text = xml_escape(text)
        parts.append(F.concat(F.lit("<td>"), F.coalesce(text, F.lit("")), F.lit("</td>")))
    parts.append(F.lit("</tr></table></body></html>"))
    return F.concat(*parts)


_PLACEHOLDER = re.compile(r"\{([^{}]*)\}")


def layout(schema: T.StructType, template: str, escape: bool = True) -> Column:
    """Render rows through a user layout such as ``"<h1>{last_name}</h1>{body}"``.

    ``{column}`` inserts the column's text form (escaped unless ``escape`` is
    false, null as empty); ``{{`` and ``}}`` give literal braces. The layout
    is resolved against the schema once, into a single ``concat``.
    """
    parts: list[Column] = []
    pos = 0
    text = template.replace("{{", "\x00").replace("}}", "\x01")
    for m in _PLACEHOLDER.finditer(text):
        if m.start() > pos:
            parts.append(F.lit(text[pos : m.start()].replace("\x00", "{").replace("\x01", "}")))
        value = cell_text(schema, m.group(1).strip())
        if escape:
            value = xml_escape(value)
        parts.append(F.coalesce(value, F.lit("")))
        pos = m.end()
    if pos < len(text):
        parts.append(F.lit(text[pos:].replace("\x00", "{").replace("\x01", "}")))
    return F.concat(*parts) if parts else F.lit("")


def row_checksum(rendered: Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes of a rendered row."""
    return F.sha1(F.encode(rendered, "UTF-8"))
