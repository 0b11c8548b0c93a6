"""Common transformations shared by jobs in several packages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.aggregates import any_true
from roadledger.functions.conditions import all_not_null
from roadledger.functions.numbers import casualties
from roadledger.operators.groups import (
    cluster_by,
    deduplicate_rows,
    equal_width_boundaries,
    split_by_range,
    union_by_name,
)
from roadledger.schemas import UNIT_KEY


def crash_ids(df: DataFrame) -> DataFrame:
    """Return the distinct crash ids, including null. Joining to these instead of ``df`` avoids fan-out on hot keys."""
    return df.select("crash_id").distinct()


def unit_keys(df: DataFrame) -> DataFrame:
    """Return the distinct unit keys, excluding keys that contain a null and so cannot match in a join."""
    return df.where(all_not_null(*UNIT_KEY)).select(*UNIT_KEY).distinct()


def values_per_unit(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column`` per non-null unit key, partitioned for a join on that key."""
    return cluster_by(
        df.where(all_not_null(*UNIT_KEY)).select(*UNIT_KEY, column), UNIT_KEY
    ).distinct()


def flag_unit_keys(**flag_sources: DataFrame) -> DataFrame:
    """Return one row per unit key found in any input, with a flag per input that is true if it contains the key."""
    flagged_keys = union_by_name(
        df.select(*UNIT_KEY, F.lit(True).alias(name))
        for name, df in flag_sources.items()
    )
    return flagged_keys.groupBy(*UNIT_KEY).agg(
        *(any_true(name).alias(name) for name in flag_sources)
    )


def casualty_rows(units: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and ``casualties`` for summing, with exact duplicates counted once.

    Most filings have no casualties and their duplicates do not affect a sum, so only the rest are deduplicated on all
    columns. The row count of the result is therefore not meaningful.
    """
    with_casualties = units.withColumn("casualties", casualties())
    return deduplicate_rows(
        with_casualties, *columns, "casualties", counted=F.col("casualties") != 0
    )


def split_by_filing_period(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` ranges of whole filing months, oldest first. Undated rows go in the first."""
    month_index = F.year("report_ts") * 12 + F.month("report_ts") - 1
    min_month, max_month = df.agg(F.min(month_index), F.max(month_index)).first()
    months = (
        divmod(boundary, 12)
        for boundary in equal_width_boundaries(
            min_month or 0, max_month or 0, num_batches
        )
    )
    boundaries = [
        F.make_date(F.lit(year), F.lit(month + 1), F.lit(1)).cast("timestamp_ntz")
        for year, month in months
    ]
    return split_by_range(df, "report_ts", boundaries)
