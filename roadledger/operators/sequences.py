"""Row numbering and lag/lead operations that avoid sending a whole table or a hot key through one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.operators.joins import Lookup
from roadledger.operators.skew import HotKeys
from roadledger.sources.scratch import stage


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add a consecutive global row number starting at 1. ``order_by`` must have no ties.

    Rows are range-partitioned and numbered within each partition. Each partition is then offset by the number of rows
    before it, which requires broadcasting one row per partition.
    """
    partitioned = stage(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    offsets = partition_stats.select(
        "_range",
        (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_last")).alias(
            "_shift"
        ),
    )
    with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )


def with_position_and_neighbour(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    carry: str,
    step: int = -1,
) -> DataFrame:
    """Add a row number and a lag/lead value, partitioned by ``hot_keys.keys``. ``order_by`` must have no ties.

    ``position`` starts at 1 for each key. ``neighbour`` is the value of ``carry`` at row offset ``step`` (by default
    the previous row), or null if there is no such row. Keys must not be null.
    """
    regular_rows, hot_rows = hot_keys.split(df)
    window = Window.partitionBy(*hot_keys.keys).orderBy(*order_by)
    regular_result = regular_rows.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "neighbour": F.lead(carry, step).over(window),
        }
    )
    if not hot_keys:
        return regular_result

    # Sort hot-key rows across many tasks, then find their neighbours with a self-join on position.
    keys = list(hot_keys.keys)
    globally_numbered = with_position(hot_rows, [*keys, *order_by])
    key_offsets = globally_numbered.groupBy(*keys).agg(
        (F.min("position") - 1).alias("_before")
    )
    position = (F.col("position") - F.col("_before")).alias("position")
    numbered = globally_numbered.join(F.broadcast(key_offsets), keys).select(
        *df.columns, position
    )
    neighbours = numbered.select(
        *keys,
        (F.col("position") - step).alias("position"),
        F.col(carry).alias("neighbour")
    )
    return regular_result.unionByName(
        numbered.join(neighbours, [*keys, "position"], "left")
    )


def count_preceding(
    df: DataFrame, hot_keys: HotKeys, order_col: str, reach: int, name: str
) -> DataFrame:
    """Add the count of rows with the same key whose integer ``order_col`` is 1 to ``reach`` below the current row's."""
    regular_rows, hot_rows = hot_keys.split(df)
    lookback_window = (
        Window.partitionBy(*hot_keys.keys).orderBy(order_col).rangeBetween(-reach, -1)
    )
    regular_result = regular_rows.withColumn(name, F.count("*").over(lookback_window))
    if not hot_keys:
        return regular_result

    # Pre-aggregate hot keys so that the window processes one row per order_col value.
    histogram = hot_rows.groupBy(*hot_keys.keys, order_col).agg(
        F.count("*").alias("_rows")
    )
    totals = histogram.select(
        *hot_keys.keys,
        order_col,
        F.coalesce(F.sum("_rows").over(lookback_window), F.lit(0)).alias(name)
    )
    return regular_result.unionByName(
        Lookup.of(totals).join_to(hot_rows, [*hot_keys.keys, order_col])
    )
