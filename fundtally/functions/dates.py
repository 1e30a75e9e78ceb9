"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    replace,
    substring_index,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from fundtally.schemas import MONTH_KEY

SECONDS_PER_DAY = 86_400

# Spark accepts year 0000, which is not a valid calendar year.
_YEAR = "(?!0000)[0-9]{4}"

# Using the calendar's first Monday as the epoch gives all weekdays consecutive indexes.
_FIRST_MONDAY = "DATE '0001-01-01'"


def parse_iso_date(text: Column) -> Column:
    """Parse `text` as `yyyy-MM-dd`, returning null unless the entire string is a valid date in that format.

    `to_date` would raise or accept malformed input depending on the session's ANSI mode and parser policy.
    """
    return when(
        text.rlike(rf"\A{_YEAR}-[0-9][0-9]-[0-9][0-9]\z"), text.try_cast("date")
    )


def parse_month_first_date(text: Column) -> Column:
    """Parse `text` as `M/d/yyyy`, returning null unless the entire string is a valid date in that format."""
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_first = concat_ws("-", substring_index(text, "/", -1), month_and_day)
    return when(
        text.rlike(rf"\A[0-9][0-9]?/[0-9][0-9]?/{_YEAR}\z"), year_first.try_cast("date")
    )


def date_to_unix_seconds(date: Column | str) -> Column:
    """Convert a date to Unix seconds at midnight UTC."""
    return unix_date(date).cast("long") * SECONDS_PER_DAY


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_index(
    year_col: str = "report_year", month_col: str = "report_month"
) -> Column:
    """Return a month index where consecutive months differ by one, even across year boundaries."""
    return expr(f"{year_col} * 12 + {month_col} - 1")


def split_month_index(
    index: Column, column_names: tuple[str, str] = MONTH_KEY
) -> dict[str, Column]:
    """Split a `month_index` into year and month columns, as a mapping for `withColumns`."""
    year_col, month_col = column_names
    return {
        year_col: floor(index / 12).cast("int"),
        month_col: (index % 12 + 1).cast("int"),
    }


def month_start(
    year_col: str = "report_year", month_col: str = "report_month"
) -> Column:
    """Return the first day of the month."""
    return make_date(year_col, month_col, lit(1))


def is_weekday(date: Column | str) -> Column:
    """Return true for Monday to Friday. Holidays are not taken into account."""
    return weekday(date) < 5


def weekday_index_sql(date_expr: str) -> str:
    """Build SQL for a date's sequential weekday index. Weekend dates map to the following Monday."""
    return f"(datediff({date_expr}, {_FIRST_MONDAY}) div 7 * 5 + least(weekday({date_expr}), 5))"


def weekday_index_to_date_sql(index_expr: str) -> str:
    """Build SQL that converts an index from `weekday_index_sql` back to a date."""
    return (
        f"date_add({_FIRST_MONDAY}, int(({index_expr}) div 5 * 7 + ({index_expr}) % 5))"
    )
