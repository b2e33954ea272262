"""Parsing and date arithmetic for the population series' ``YYYY-MM`` periods and for contribution months."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def period_year(period: Column) -> Column:
    """Parse the first four characters as a year, or return null if they are not all digits."""
    return F.when(period.rlike(r"\A\d{4}"), F.substring(period, 1, 4).try_cast("int"))


def period_month(period: Column) -> Column:
    """Return characters 6 to 12 as a string, matching how the published tables determine the latest month."""
    return F.substring(period, 6, 7)


def is_quarter(period: Column) -> Column:
    """Check whether a period is a valid quarter: a four-digit year and the first month of a quarter."""
    return period.rlike(r"\A\d{4}-(?:01|04|07|10)\z")


def to_quarter_index(period: Column) -> Column:
    """Convert a quarterly period to quarters since the start of year 0, so consecutive quarters differ by one."""
    month = F.substring(period, 6, 2).try_cast("int")
    return period_year(period) * 4 + F.floor((month - 1) / 3).cast("int")


def format_quarter(quarter_index: Column) -> Column:
    """Format a quarter index as a ``YYYY-MM`` period."""
    return F.format_string(
        "%04d-%02d", F.floor(quarter_index / 4), quarter_index % 4 * 3 + 1
    )


def to_month_index(date_col: Column) -> Column:
    """Convert a date to months since the start of year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a month index."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def week_start(date_col: Column) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(date_col, F.dayofweek(date_col) - 1)


def previous_year_value(column: str, keys: Sequence[str]) -> Column:
    """Return the key's value for the previous calendar year, or null. Assumes one row per key and ``year``."""
    window = Window.partitionBy(*keys).orderBy("year")
    return F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag(column).over(window)
    )


def is_in_time_range(timestamp: Column, start: date | None, end: date | None) -> Column:
    """Check whether a ``timestamp_ntz`` value is in ``[start, end)``. None leaves that side unbounded."""
    on_or_after_start = (
        F.lit(True)
        if start is None
        else timestamp >= F.lit(start.isoformat()).cast("timestamp_ntz")
    )
    before_end = (
        F.lit(True)
        if end is None
        else timestamp < F.lit(end.isoformat()).cast("timestamp_ntz")
    )
    return on_or_after_start & before_end
