"""UTC date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, date_from_unix_date, floor, unix_micros

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_micros(timestamp) / _MICROS_PER_DAY).cast("int")
    )


def format_yyyymmdd(date_col: Column | str) -> Column:
    """Format a date as `yyyyMMdd`."""
    return date_format(date_col, "yyyyMMdd")
