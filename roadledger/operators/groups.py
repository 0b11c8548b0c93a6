"""Unions, range splits, deduplication, and other operators that co-locate rows by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.operators.sizing import estimate_num_partitions, repartition_by_keys
from roadledger.operators.skew import SALT_COLUMN, HotKeys, find_hot_keys


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null.

    A union followed by one aggregation by key needs a single shuffle, whereas a join needs one per table. Hot keys are
    also partially aggregated before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def equal_width_boundaries(low: int, high: int, num_ranges: int) -> list[int]:
    """Split ``low`` to ``high`` into ``num_ranges`` equal-width ranges and return the start of all but the first."""
    return [
        low + (high - low + 1) * index // num_ranges for index in range(1, num_ranges)
    ]


def split_by_range(
    df: DataFrame, column: str, boundaries: Sequence[Column | int]
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of ``column``, with nulls in the first. Filters push down to the scan."""
    ranges = []
    for boundary in boundaries:
        ranges.append(df.where(F.col(column).isNull() | (F.col(column) < boundary)))
        df = df.where(F.col(column) >= boundary)
    return [*ranges, df]


def _distinct(df: DataFrame, spread: bool) -> DataFrame:
    """Deduplicate rows. With ``spread``, repartition a large table first, unless duplicates would skew a partition."""
    if (
        spread
        and estimate_num_partitions(df)
        and not find_hot_keys(df.select(F.xxhash64("*").alias("row")), ["row"])
    ):
        df = repartition_by_keys(df, df.columns)
    return df.distinct()


def distinct_rows(df: DataFrame, *, spread: bool = True) -> DataFrame:
    """Like ``distinct``, but faster on wide rows, which are shuffled as a single struct. Blocks predicate pushdown.

    See ``deduplicate_rows`` for ``spread``.
    """
    return _distinct(df.select(F.struct(*df.columns).alias("row")), spread).select(
        "row.*"
    )


def deduplicate_rows(
    df: DataFrame, *columns: str, counted: Column | None = None, spread: bool = True
) -> DataFrame:
    """Deduplicate ``df`` on all columns and select ``columns``. Rows that differ only in another column are both kept.

    ``counted`` selects the rows whose count matters, such as those that contribute to a sum. The rest are deduplicated
    on ``columns`` alone, which keeps their other values out of the shuffle.

    Disable ``spread`` to skip repartitioning when the rows are already clustered by some of ``columns``, or are a small
    subset of their table.
    """
    other_cols = [name for name in df.columns if name not in columns]
    if not other_cols:
        return _distinct(df.select(*columns), spread)
    other_values = (
        F.struct(*other_cols)
        if counted is None
        else F.when(counted, F.struct(*other_cols))
    )
    return _distinct(
        df.select(*columns, other_values.alias("_rest")), spread and counted is None
    ).drop("_rest")


def cluster_by(
    df: DataFrame,
    keys: Sequence[str],
    weight: float = 1,
    *,
    skewed_like: DataFrame | None = None
) -> DataFrame:
    """Co-locate the rows of each key with one shuffle, unless a key has too many rows.

    If given, ``skewed_like`` replaces ``df`` for hot key detection, as in ``salted_join``.
    """
    return find_hot_keys(df if skewed_like is None else skewed_like, keys).cluster(
        df, weight
    )


def filter_duplicate_key_rows(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Keep rows whose key (the columns ``hot_keys.keys``) occurs more than once. Hot keys count as duplicates."""
    key_count = F.count("*").over(Window.partitionBy(*hot_keys.salted_keys))
    with_counts = hot_keys.salt(df).withColumn("_sharing", key_count)
    return with_counts.where((F.col("_sharing") > 1) | hot_keys.is_salted).drop(
        "_sharing", SALT_COLUMN
    )
