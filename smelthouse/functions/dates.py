"""Column expressions for dates and load timestamps."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_literal(day: date) -> Column:
    """Return a date literal that does not depend on the time zone or calendar of the Python process."""
    return F.lit(day.isoformat()).cast("date")


def time_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone (``timestamp_ntz``)."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def within(date_col: Column, start_date: date, end_date: date) -> Column:
    """Check whether a date falls within an inclusive range. Return null for null input."""
    return date_col.between(day_literal(start_date), day_literal(end_date))


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index. Subtracting two indexes gives the difference in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def has_eight_digits(number: Column) -> Column:
    """Check whether an integer is positive and has eight digits, as ``yyyyMMdd`` requires."""
    return number.between(10_000_000, 99_999_999)


def int_to_date(number: Column, strict: bool = False) -> Column:
    """Parse a ``yyyyMMdd`` integer as a date, returning null for invalid values.

    With ``strict``, an invalid value that is eight characters long, such as 20230231 or -2023011, fails
    the job instead. The date is built from its numeric components, which is over twice as fast as string parsing.
    """
    year = F.call_function("div", number, F.lit(10_000))
    month = F.call_function("div", number, F.lit(100)) % 100
    timestamp = F.try_make_timestamp_ntz(
        year, month, number % 100, F.lit(0), F.lit(0), F.lit(0)
    )
    parsed = F.when(has_eight_digits(number), timestamp.cast("date"))
    if not strict:
        return parsed
    text = number.cast("string")
    parse_error = F.raise_error(F.concat(text, F.lit(" is not a yyyyMMdd date")))
    return F.coalesce(parsed, F.when(F.length(text) == 8, parse_error))


def null_if_future(date_col: Column, today: date) -> Column:
    """Replace dates after ``today`` with null."""
    return F.when(date_col <= day_literal(today), date_col)
