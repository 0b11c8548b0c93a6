"""Date and time arithmetic on ``timestamp_ntz`` columns.

Results are independent of the session time zone, so daylight saving transitions do not affect them.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(column), "month")


def whole_seconds(interval: Column) -> Column:
    """Convert an interval to whole seconds, rounding toward negative infinity."""
    return F.floor(interval.cast("decimal(20,6)")).cast("long")


def since_epoch(column: str) -> Column:
    return F.col(column) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def period_index(column: str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of size ``duration`` that contains the timestamp."""
    return F.floor(whole_seconds(since_epoch(column)) / duration.total_seconds())
