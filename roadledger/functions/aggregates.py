"""Aggregate functions whose null handling differs from the Spark built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_distinct_keys(*columns: str) -> Column:
    """Count distinct keys, including keys that contain nulls.

    Plain ``count_distinct`` skips rows where any key column is null.
    """
    return F.count_distinct(F.struct(*columns))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def any_true(condition: Column | str) -> Column:
    """Return whether the condition is true for any row. The result is never null."""
    return F.coalesce(F.max(condition), F.lit(False))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, or null if there is none. Ties go to the smallest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("order"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]
