"""Parse fund file names of the form `<prefix><fund>.<report date><free text>.csv`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    instr,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    substring_index,
    url_decode,
    when,
)

from fundtally.functions.dates import parse_iso_date

# Report date formats used in fund file names.
DATE_FORMATS = (
    "dd-MM-yyyy",
    "dd_MM_yyyy",
    "MM_dd_yyyy",
    "MM-dd-yyyy",
    "yyyy-MM-dd",
    "yyyyMMdd",
)

# Prefixes and suffixes to strip from fund names, in removal order.
FILE_NAME_AFFIXES = ("Fund", "mend-report", "Report-of-", "rpt-", "TT_monthly_")


def percent_decode(text: Column | str) -> Column:
    """Decode UTF-8 percent escapes once, preserving `+` and any `%` that does not start an escape."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def extract_file_name(uri: Column | str) -> Column:
    """Extract the base name from a percent-encoded path, as reported by `input_file_name` and `_metadata`."""
    return percent_decode(substring_index(uri, "/", -1))


def extract_fund_name(file_name: Column | str) -> Column:
    """Extract the fund name from a file name, without checking that the fund exists."""
    fund_name = percent_decode(substring_index(file_name, ".", 1))
    for affix in FILE_NAME_AFFIXES:
        fund_name = replace(fund_name, lit(affix))
    return regexp_replace(fund_name, r"(?U)\A\s+|\s+\z", "")


def extract_date_candidates(file_name: Column | str, date_format: Column) -> Column:
    """Extract all non-overlapping substrings that match the pattern of `date_format`, from left to right."""
    return regexp_extract_all(
        file_name, regexp_replace(date_format, "[yMd]", "[0-9]"), 0
    )


def report_date(candidates: Column, date_format: Column) -> Column:
    """Parse the output of `extract_date_candidates`; null unless there is exactly one and it is a valid date."""
    parts = (
        substring(get(candidates, 0), instr(date_format, part), len(part))
        for part in ("yyyy", "MM", "dd")
    )
    return when(size(candidates) == 1, parse_iso_date(concat_ws("-", *parts)))
