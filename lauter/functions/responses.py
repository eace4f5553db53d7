"""Column expressions for HTTP response validation and pagination."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, greatest, lit, when

FIRST_ERROR_STATUS = 400


def is_success(status_col: str = "status") -> Column:
    """Check that a response was received with a non-error HTTP status. Never returns null."""
    return coalesce(col(status_col) < FIRST_ERROR_STATUS, lit(False))


def to_int(text: Column) -> Column:
    """Parse a signed 32-bit integer from ASCII digits, allowing surrounding spaces. Return null if invalid."""
    return when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def page_count(total: Column, per_page: Column) -> Column:
    """Return the page count for `total` records: 0 if there are none, null unless `per_page` is positive."""
    n_records = greatest(total, lit(0)).cast("long")
    return when(
        per_page > 0,
        call_function("div", n_records + per_page - 1, per_page).cast("int"),
    )
