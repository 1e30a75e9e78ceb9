"""Column expressions for parsing the CSV dialect used in fund files.

A leading byte order mark is ignored. Lines end in LF or CRLF, and a line of only spaces is blank. The
first non-blank line is the header. Double-quoted fields may contain commas, and quotes are escaped by
doubling. Multiline fields are not supported, so a file can be split at any line boundary.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    from_csv,
    greatest,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers avoid a regex stack overflow on fields with thousands of characters.
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"'
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_lines(file_text: Column | str) -> Column:
    """Split a file's text into lines, keeping blank lines and removing line terminators."""
    return split(regexp_replace(file_text, rf"\A{BYTE_ORDER_MARK}", ""), r"\r?\n")


def is_filled(line: Column) -> Column:
    """Return false if the line is empty or contains only spaces."""
    return trim(line) != ""


def find_header_line_number(lines: Column | str) -> Column:
    """Return the 1-based position of the header in `lines`, or 0 if every line is blank."""
    return array_position(transform(lines, is_filled), True)


def count_data_lines(lines: Column | str) -> Column:
    """Count the non-blank lines after the header."""
    return greatest(size(F.filter(lines, is_filled)) - 1, lit(0)).cast("long")


def count_fields(line: Column | str) -> Column:
    """Count the fields in a line, including empty ones."""
    return regexp_count(regexp_replace(line, _QUOTED_FIELD, ""), lit(",")) + 1


def parse_csv_line(line: Column | str, field_names: list[str]) -> Column:
    """Parse a line into a struct of strings, matching fields to `field_names` by position.

    Empty and missing fields are null; extra fields are dropped.
    """
    return from_csv(
        line, ", ".join(f"`{name}` string" for name in field_names), {"escape": '"'}
    )


def is_number(field: Column) -> Column:
    """Check whether a field is a plain decimal number. `N/A`, `1,234.50`, `(12.00)` and `NaN` are not."""
    return field.rlike(_NUMBER)


def try_cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it is invalid. String fields are returned unchanged."""
    if isinstance(data_type, StringType):
        return field
    value = field.try_cast(data_type)
    return (
        when(is_number(field), value) if isinstance(data_type, NumericType) else value
    )
