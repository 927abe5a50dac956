"""Helpers for trading days, weeks and hours, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    next_day,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

FRIDAY = 4

# Spark's cast also accepts forms such as "2023-1-5" or "2023", so validate the format first.
_DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def parse_trading_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of an exchange timestamp, returning null if it is invalid.

    The UTC offset is ignored on purpose: a bar belongs to its exchange's calendar day.
    """
    return when(
        text.rlike(_DATE_PREFIX_PATTERN), substring(text, 1, 10).try_cast("date")
    )


def format_date(day: Column) -> Column:
    """Format the date as a ``yyyy-MM-dd`` string."""
    return date_format(day, "yyyy-MM-dd")


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(day)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(day, day_of_week(day))


def friday_on_or_before(day: Column) -> Column:
    """Return the Friday on or before the date; the column equivalent of :func:`last_friday`."""
    return next_day(date_sub(day, 7), "Friday")


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert the timestamp to its UTC calendar date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))


def last_friday(as_of: date) -> date:
    """Return the latest Friday on or before ``as_of``, the week scored by a run on that date."""
    return as_of - timedelta(days=(as_of.weekday() - FRIDAY) % 7)
