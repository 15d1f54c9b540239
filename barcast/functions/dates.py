"""Date arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_iso_date(timestamp: Column) -> Column:
    """Format a timestamp as a YYYY-MM-DD string."""
    return timestamp.cast("date").cast("string")


def add_weekdays(timestamp: Column, num_weekdays: Column | int) -> Column:
    """Add ``num_weekdays`` (at least 1) Monday-to-Friday days to a date. Holidays are not skipped."""
    start_date = timestamp.cast("date")
    weekday = F.weekday(start_date)
    weekdays_from_monday = F.least(weekday, F.lit(4)) + num_weekdays
    num_weekends = F.floor(weekdays_from_monday / 5)
    return F.date_add(
        start_date, (weekdays_from_monday + 2 * num_weekends - weekday).cast("int")
    )
