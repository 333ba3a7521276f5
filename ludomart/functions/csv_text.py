"""Expressions for inspecting raw CSV text, including defects that a permissive reader hides.

Lines end at LF, CRLF or CR, even inside quotes. All regex quantifiers are possessive, so the
patterns run in linear time and constant stack space on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_VALID_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_VALID_LINE = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
_FIELD_AFTER_COMMA = rf",({_QUOTED}(?=,|\z)|[^,]*+)"
_BLANKS = r"[\x00-\x20&&[^\r\n]]*+"
_FIRST_NON_BLANK_LINE = rf"\A\x{{FEFF}}?+(?:{_BLANKS}[\r\n])*+({_BLANKS}[^\r\n]++)"


def lines(content: Column) -> Column:
    """Split file content into lines, keeping blank ones and stripping a leading byte order mark."""
    content = regexp_replace(content, r"\A\x{FEFF}", "")
    for line_end in ("\r\n", "\r"):
        content = replace(content, lit(line_end), lit("\n"))
    return split(content, "\n")


def header_line(content: Column) -> Column:
    """Return the first non-blank line of a file, or null if there is none."""
    return get(regexp_extract_all(content, lit(_FIRST_NON_BLANK_LINE)), 0)


def header_line_number(content: Column) -> Column:
    """Return the 1-based line number of the header."""
    return size(lines(regexp_extract(content, r"\A\x{FEFF}?+[\x00-\x20]*+", 0)))


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces and control characters."""
    return line.rlike(rf"\A{_BLANKS}\z")


def fields(line: Column) -> Column:
    """Split a line into unquoted fields, converting empty fields to null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        value = when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)
        return when(~field.isin("", '""'), value)

    return transform(_extract_raw_fields(line), unquote)


def first_fields(line: Column, width: int) -> Column:
    """Truncate a line after `width` fields, or after the first field with invalid quoting."""
    pattern = rf"\A(?:{_VALID_FIELD},){{0,{width - 1}}}+(?:{_QUOTED}(?=,|\z)|[^,]*+)"
    return regexp_extract(line, pattern, 0)


def field_count(line: Column) -> Column:
    """Return the number of fields in a line, or null if its quoting is invalid."""
    return when(line.rlike(_VALID_LINE), size(_extract_raw_fields(line)))


def record_problem(line: Column, width: int) -> Column:
    """Return `bad_quotes`, `too_few` or `too_many`, or null for a valid line of `width` fields."""
    record_pattern = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD}){{{width - 1}}}+\z"
    num_fields = field_count(line)
    return (
        when(line.rlike(record_pattern), None)
        .when(num_fields < width, "too_few")
        .when(num_fields > width, "too_many")
        .otherwise("bad_quotes")
    )


def _extract_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
