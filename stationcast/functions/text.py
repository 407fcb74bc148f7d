"""Column expressions for the raw text of station export files.

Export files are ISO-8859-1 text with ``;``-separated fields.  A field may be
wrapped in double quotes so that it can hold ``;`` (the free-text notes column
does this).  Everything here is a plain Spark column expression, so it runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export files are written by the station loggers in Latin-1.
EXPORT_ENCODING = "ISO-8859-1"

# Characters treated as white space when trimming names and field values.
WHITESPACE = " \t\n\x0b\x0c\r\xa0"

SEPARATOR = ";"

# A separator counts only when an even number of double quotes follows it,
# i.e. when it is not inside a quoted field.  Possessive quantifiers keep the
# look-ahead linear.
_UNQUOTED = r'(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'


def decode_line(raw: Column, encoding: str = EXPORT_ENCODING) -> Column:
    """Decode a line's bytes and drop one trailing carriage return."""
    text = F.decode(raw, encoding)
    return F.regexp_replace(text, r"\r\z", "")


def strip_ws(value: Column) -> Column:
    """Trim white space (spaces, tabs, no-break spaces) from both ends."""
    return F.trim(value, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """True when a line holds nothing but white space."""
    return F.length(strip_ws(text)) == 0


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(text: Column, separator: str = SEPARATOR) -> Column:
    """Split a line on the separator into an array of field strings.

    Double quotes may enclose it; enclosing quotes are removed and doubled
    quotes inside them collapse to one.  A record cut off inside a quoted
    field is closed at the end of the line, so the fields before it still
    bind.  Lines without any quote take the cheap literal split.
    """
    n_quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    closed = F.when(n_quotes % 2 == 1, F.concat(text, F.lit('"'))).otherwise(text)
    sign = f"\\Q{separator}\\E"
    fields = F.when(F.instr(text, '"') > 0, F.split(closed, sign + _UNQUOTED)).otherwise(F.split(text, sign))
    return F.transform(fields, _unquote)


def header_names(text: Column, separator: str = SEPARATOR) -> Column:
    """Header names of a line: fields trimmed, minus the empty one a final separator leaves."""
    names = F.transform(split_fields(text, separator), strip_ws)
    ends_empty = (F.size(names) > 0) & (F.element_at(names, -1) == F.lit(""))
    return F.when(ends_empty, F.slice(names, 1, F.size(names) - 1)).otherwise(names)


def field_at(fields: Column, position: Column) -> Column:
    """Field at a 1-based position, or null when the position is unknown or past the end."""
    return F.when(position > 0, F.try_element_at(fields, position.cast("int")))
