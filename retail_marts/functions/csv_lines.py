"""Expressions for parsing lines of double-quoted CSV. The separator is one punctuation mark and may vary by row.

`from_csv` requires a fixed dialect and column count, and hides a line's actual field count. Stray
quotes never raise an error here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    transform,
    when,
)

QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def csv_fields(line: Column, sep: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Use `undouble_quotes` to unescape embedded quotes."""
    field_pattern = _pattern_with_separator(
        rf'\G("?)((?<="){QUOTED_CONTENT_PATTERN}|[^\;]*+)\1\;', sep
    )
    extracted_fields = regexp_extract_all(concat(line, sep), field_pattern, 2)
    return when(line.contains('"'), extracted_fields).otherwise(
        split(line, _pattern_with_separator(r"\;", sep))
    )


def undouble_quotes(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))


def field_count(line: Column, sep: Column) -> Column:
    """Count the fields in a line without splitting it."""
    unquoted_text = when(
        line.contains('"'), regexp_replace(line, '"[^"]*+"', "")
    ).otherwise(line)
    return octet_length(unquoted_text) - octet_length(replace(unquoted_text, sep)) + 1


def blank_line_pattern(field_mask: Column, sep: Column) -> Column:
    """Build a regex for lines where every field flagged in the `field_mask` array is missing, empty or all spaces."""
    blank_field = r'(?: *+|" *+")(?:\;|\z)'
    any_field = rf'(?>"{QUOTED_CONTENT_PATTERN}"|[^\;]*+)(?:\;|\z)'
    field_patterns = transform(
        field_mask,
        lambda is_checked: when(is_checked, blank_field).otherwise(any_field),
    )
    return _pattern_with_separator(
        concat(lit(r"\A"), array_join(field_patterns, "")), sep
    )


def ends_in_quoted_field(line: Column, sep: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    complete_field = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^\;]*+\;'
    return line.contains('"') & rlike(
        line,
        _pattern_with_separator(
            rf'\A(?:{complete_field})*+"{QUOTED_CONTENT_PATTERN}\z', sep
        ),
    )


def closes_record(line: Column, sep: Column) -> Column:
    """Classify a line that starts inside a quoted field: true if it ends the record, null if the record continues.

    Return false for an invalid continuation, where an unescaped mid-line quote is not followed by a separator.
    """
    is_valid_continuation = rlike(
        line, _pattern_with_separator(rf'\A{QUOTED_CONTENT_PATTERN}(?:"\;|"?\z)', sep)
    )
    record_continues = ends_in_quoted_field(concat(lit('"'), line), sep)
    return when(
        line.contains('"'),
        when(~is_valid_continuation, False).when(~record_continues, True),
    )


def _pattern_with_separator(template: Column | str, sep: Column) -> Column:
    return replace(lit(template), lit(";"), sep)
