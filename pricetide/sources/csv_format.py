"""Lossless RFC 4180 CSV: an unquoted empty field is null, and a quoted one is an empty string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Unicode whitespace characters to trim from header lines.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)

# Spark's CSV reader and writer are only used for the typed rate seed. Unicode noncharacters
# (reserved for internal use) act as sentinels, so Spark neither reads "" as null nor drops NUL.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": "\ufdd1",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_DIALECT, "lineSep": "\n"}
STRICT_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "nullValue": "\ufdd0null\ufdd0",
    # With column pruning, Spark would not detect records with too few or too many fields.
    "columnPruning": "false",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|[^",\r\n]*+)'
_ANY_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,]*+'


def is_single_record(text: Column) -> Column:
    """Return whether ``text`` on its own is exactly one correctly quoted CSV record."""
    return text.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z")


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a record's first line ends in a quoted field (opened by a leading quote only)."""
    return line.contains('"') & line.rlike(
        rf"^(?:{_ANY_FIELD},)*+{_OPEN_QUOTED_FIELD}\z"
    )


def split_record(text: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null unless it is one valid record."""
    quoted_fields = regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD})"))
    return when(~_has_quote_or_newline(text), split(text, ",")).when(
        is_single_record(text), quoted_fields
    )


def unquote(field_sql: str) -> Column:
    """Unquote and unescape a field from ``split_record``. An unquoted empty field becomes null.

    Takes a SQL expression because building hundreds of these with the Column API takes seconds.
    """
    unescaped = (
        f"""replace(substr({field_sql}, 2, length({field_sql}) - 2), '""', '"')"""
    )
    return expr(
        f"""if(startswith({field_sql}, '"'), {unescaped}, if({field_sql} = '', NULL, {field_sql}))"""
    )


def quote_field(value: Column) -> Column:
    """Encode a nullable string as a CSV field, quoting it only when necessary."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    # Hadoop strips a byte order mark at the start of a part file.
    is_lossy_unquoted = (value == "") | value.startswith("\N{BYTE ORDER MARK}")
    needs_quotes = (
        is_lossy_unquoted | value.contains(",") | _has_quote_or_newline(value)
    )
    return when(needs_quotes, quoted).otherwise(coalesce(value, lit("")))


def _has_quote_or_newline(text: Column) -> Column:
    return text.contains('"') | text.contains("\n") | text.contains("\r")
