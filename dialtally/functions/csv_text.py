"""Parse CSV text into lines, fields and numbers.

Lines end in LF or CRLF, and empty or space-only lines are ignored. A field may be double-quoted,
with embedded quotes escaped by a backslash. Multiline fields are not supported, and values are not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

# Possessive quantifiers avoid backtracking and deep recursion on long inputs.
_LINE_END = r"\r?\n"
_LEADING_BLANK_LINES = rf"\A(?: *+{_LINE_END})*+"
_QUOTED_FIELD = r'"(?:[^"\\]++|\\"?+)*+"'
_SOUND_FIELD = rf'(?>{_QUOTED_FIELD}|[^",]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def lines(text: Column) -> Column:
    """Split text into lines, keeping blank lines and dropping line terminators."""
    # Splitting on a single literal character is several times faster than splitting on a regex.
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return trim(line) == ""


def record_count(text: Column) -> Column:
    """Count the non-blank lines after the header."""
    non_blank_count = size(F.filter(lines(text), lambda line: ~is_blank(line)))
    return greatest(non_blank_count - 1, lit(0)).cast("long")


def count_leading_blank_lines(text: Column) -> Column:
    """Count the blank lines before the header."""
    return regexp_count(regexp_extract(text, _LEADING_BLANK_LINES, 0), lit(r"\n"))


def header_line(text: Column) -> Column:
    """Return the first non-blank line, or a blank string if there is none."""
    return regexp_extract(
        text, rf"{_LEADING_BLANK_LINES}([^\n]*?)(?:{_LINE_END}|\z)", 1
    )


def header_names(line: Column) -> Column:
    """Return the unquoted column names in a header line, or an empty array if the line is blank."""
    return when(is_blank(line), array().cast("array<string>")).otherwise(
        transform(fields(line), unquote)
    )


def fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. Where quoting is malformed, every comma is a delimiter."""
    regex_fields = regexp_extract_all(
        concat(lit(","), line), lit(rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)")
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def has_broken_quoting(line: Column) -> Column:
    """Return whether a line has an unclosed quote or quotes that do not enclose a whole field."""
    return line.contains('"') & ~line.rlike(rf"\A{_SOUND_FIELD}(?:,{_SOUND_FIELD})*+\z")


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the quotes inside them."""
    unquoted = replace(
        substring(field, lit(2), length(field) - 2), lit('\\"'), lit('"')
    )
    return when(field.like('"%"'), unquoted).otherwise(field)


def field_value(field: Column) -> Column:
    """Return a field's unquoted value, or null if it is empty (quoted or not)."""
    return when(~field.isin("", '""'), unquote(field))


def parse(value: Column, data_type: DataType) -> Column:
    """Cast a field value to `data_type`, returning null if it is invalid.

    Numbers must match a strict pattern, because a cast alone would also accept ' 7', '1d' or 'NaN'.
    """
    if isinstance(data_type, IntegralType):
        return when(value.rlike(_INTEGER), value.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(value.rlike(_DECIMAL), value.try_cast(data_type))
    return value.try_cast(data_type)
