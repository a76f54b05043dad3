"""Date arithmetic that does not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

SECONDS_PER_DAY = 86_400


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def end_of_day_epoch(day: date) -> int:
    """Return the last epoch second of a UTC day."""
    return ((day - date(1970, 1, 1)).days + 1) * SECONDS_PER_DAY - 1


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_to_date(unix_seconds(timestamp))


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its ISO week."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")
