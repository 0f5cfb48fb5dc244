"""Date parsing, timestamp conversion and weekday arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PREFIX = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
SECONDS_PER_DAY = 86_400
FRIDAY, SATURDAY = 4, 5
EPOCH_WEEKDAY = 3


def date_literal(day: date) -> Column:
    """Build a date literal from a string, since `F.lit` shifts or rejects pre-Gregorian dates."""
    return F.lit(day.isoformat()).cast("date")


def leading_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd prefix as a date, returning null if it is missing or invalid.

    Bars use the exchange's local date, so any trailing time or zone offset is ignored.
    """
    return F.when(text.rlike(ISO_DATE_PREFIX), text.substr(1, 10).try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def is_weekday(day: Column | str) -> Column:
    """Return whether the date falls on Monday through Friday."""
    return F.weekday(day) <= FRIDAY


def next_weekday(day: Column | str) -> Column:
    """Return the first weekday (Monday through Friday) after `day`."""
    weekday = F.weekday(day)
    return F.date_add(
        day, F.when(weekday == FRIDAY, 3).when(weekday == SATURDAY, 2).otherwise(1)
    )


def weekday_number(day: Column | str) -> Column:
    """Return a consecutive weekday index in which Monday directly follows the previous Friday."""
    return F.floor((F.unix_date(day) + EPOCH_WEEKDAY) / 7) * 5 + F.weekday(day)


def format_date_list(days: Column) -> Column:
    """Format a date array as comma-separated ISO dates in ascending order."""
    return F.array_join(F.sort_array(days).cast("array<string>"), ", ")
