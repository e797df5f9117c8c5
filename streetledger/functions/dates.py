"""Month, date and timestamp helpers. Timestamps use UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    current_timestamp,
    date_format,
    date_from_unix_date,
    floor,
    length,
    lit,
    month,
    unix_seconds,
    when,
    year,
)

_MONTH_PATTERN = r"(?!0000)\d{4}-\d{2}"
_DATE_PATTERN = _MONTH_PATTERN + r"-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}(?::\d{2}(?:\.\d++)?)?"


def month_start(text: Column) -> Column:
    """Parse a strict YYYY-MM string to the first day of the month, or null if invalid."""
    return when(text.rlike(rf"^{_MONTH_PATTERN}\z"), text.try_cast("date"))


def iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string to a date, or null if invalid."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse a naive ISO timestamp as UTC, or null if invalid. Seconds and fraction are optional."""
    with_zone = concat(text, lit("Z"))
    with_seconds_and_zone = concat(text, lit(":00Z"))
    normalised = when(
        length(text) == len("YYYY-MM-DDThh:mm"), with_seconds_and_zone
    ).otherwise(with_zone)
    return when(
        text.rlike(rf"^{_DATE_PATTERN}T{_TIME_PATTERN}\z"),
        normalised.try_cast("timestamp"),
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def as_of_date(as_of: date | None) -> Column:
    """Return a report's reference date, defaulting to the UTC date at query time."""
    return utc_date(current_timestamp()) if as_of is None else lit(as_of)


def months_before(as_of: date | None, months: int) -> Column:
    """Subtract `months` from the as-of date, clamping to the last day of a shorter month."""
    return add_months(as_of_date(as_of), -months)


def format_month(date_col: Column) -> Column:
    """Format a date as YYYY-MM."""
    return date_format(date_col, "yyyy-MM")


def month_key(date_col: Column) -> Column:
    """Return a date's month as the integer YYYYMM."""
    return year(date_col) * 100 + month(date_col)


def month_index(date_col: Column) -> Column:
    """Return a date's month as an index where consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1
