"""Ranking by a measure in descending order.

A row's rank is 1 plus the number of rows with a greater measure, with nulls last. Ties share a rank and leave a
gap, so a top-N list can contain more than N rows.

``with_rank`` and the functions built on it sort each group in one task and are meant for aggregates with one row per
code value, such as a make or a state. Use ``rank_by_histogram`` when the row count grows with the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadledger.operators.joins import Lookup


def _descending_window(measure: str, within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*within).orderBy(F.desc_nulls_last(measure))


def with_rank(
    df: DataFrame, measure: str, rank_col: str = "rank", within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank within its group as ``rank_col``."""
    return df.withColumn(
        rank_col, F.rank().over(_descending_window(measure, within)).cast("long")
    )


def filter_rank_range(
    df: DataFrame,
    measure: str,
    first: int,
    last: int,
    rank_col: str = "rank",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the rows ranked from ``first`` to ``last`` inclusive, with their rank."""
    # Filter on the rank before casting it, so that Spark can drop lower-ranked rows ahead of the shuffle.
    ranked = df.withColumn(rank_col, F.rank().over(_descending_window(measure, within)))
    return ranked.where(F.col(rank_col).between(first, last)).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def top_with_ties(
    df: DataFrame,
    measure: str,
    n: int,
    rank_col: str = "rank",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the rows ranked ``n`` or better, with their rank."""
    return filter_rank_range(df, measure, 1, n, rank_col, within)


def top_one(df: DataFrame, measure: str, tie_breaker: str) -> DataFrame:
    """Return the row with the highest measure, breaking ties by ascending ``tie_breaker`` with nulls last."""
    return df.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(tie_breaker)).limit(
        1
    )


def rank_by_histogram(
    df: DataFrame,
    measure: str,
    rank_col: str = "rank",
    within: Sequence[str] = (),
    last: int | None = None,
) -> DataFrame:
    """Rank any number of rows without sorting them. If ``last`` is set, keep only that rank or better.

    Only the histogram of the measure is sorted, and counts that sum to N have at most about sqrt(2N) distinct
    values. ``df`` is read twice, so stage it first if it is expensive to compute.
    """
    keyed = df.withColumn("_value", F.struct(*within, measure))
    histogram = df.groupBy(*within, measure).agg(F.count("*").alias("_rows"))
    cumulative_count = F.sum("_rows").over(_descending_window(measure, within))
    ranks = histogram.select(
        F.struct(*within, measure).alias("_value"),
        (cumulative_count - F.col("_rows") + 1).alias(rank_col),
    )
    if last is not None:
        ranks = ranks.where(F.col(rank_col) <= last)
    return Lookup.of(ranks).join_to(keyed, ["_value"]).drop("_value")
