"""Helpers for run dates and validity timestamps, all independent of the session time zone."""

import re
from calendar import monthrange
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    replace,
    substring,
    substring_index,
    unix_date,
    when,
)

from dimhist.errors import RunDateError

# Formats of run dates and stored timestamps, and the fixed UTC offset of Eastern Standard Time.
RUN_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"
TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
EST_OFFSET = timedelta(hours=-5)

_SECONDS_PER_DAY = 86_400


def to_run_date(value: str | date) -> date:
    """Convert a date or M/d/yyyy string to a run date. Invalid dates raise instead of rolling over."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    match = re.fullmatch(RUN_DATE_PATTERN, value)
    if match is None:
        raise RunDateError(f"the run date {value!r} is not written M/d/yyyy")
    month, day, year = map(int, match.groups())
    try:
        return date(year, month, day)
    except ValueError as error:
        raise RunDateError(f"the run date {value!r} does not exist") from error


def parse_run_date(text: Column) -> Column:
    """Parse an M/d/yyyy date with optional leading zeros. Return null for invalid input."""
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    iso_date = concat_ws("-", substring(text, -4, 4), month_and_day)
    return when(text.rlike(rf"\A{RUN_DATE_PATTERN}\z"), iso_date.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format. Return null for invalid input."""
    return when(text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def moment(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a date (at midnight) or a naive datetime."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal from ``dates``."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"CAST(array({date_literals}) AS array<date>)")


def start_of_day(date_col: Column) -> Column:
    """Cast a date to a ``timestamp_ntz`` at midnight."""
    return date_col.cast("timestamp_ntz")


def format_start_of_day(date_col: Column) -> Column:
    """Format a date as yyyy-MM-dd HH:mm:ss at midnight."""
    return start_of_day(date_col).cast("string")


def epoch_seconds(date_col: Column) -> Column:
    """Convert a date to Unix epoch seconds at midnight UTC."""
    return unix_date(date_col).cast("bigint") * _SECONDS_PER_DAY


def utc_to_est(time: Column) -> Column:
    """Convert a UTC timestamp to Eastern Standard Time (UTC-5), ignoring daylight saving time."""
    return time + lit(EST_OFFSET)


def interval_contains(start: Column, end: Column, time: Column) -> Column:
    """Check whether ``time`` is in the half-open interval ``[start, end)``. A null ``end`` is unbounded."""
    return (start <= time) & (end.isNull() | (end > time))


def add_months(start_date: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the resulting month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, min(start_date.day, monthrange(year, month + 1)[1]))
