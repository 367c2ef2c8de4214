"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_end(date: Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``date``."""
    return F.next_day(F.date_sub(date, 1), "SUN")


def weekday_monday0(ts: Column) -> Column:
    """Weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(ts)


def flexible_date(text: Column) -> Column:
    """A date of a four-digit year, month and day, the last two with or without zero padding; null when not a real day."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(text, "yyyy-M-d"))
