"""Frequent itemset mining: value combinations across columns, and item pairs that co-occur in baskets."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_or_zero
from roadledger.operators.joins import Lookup, salted_join
from roadledger.sources.scratch import stage, stage_with_metrics


def find_frequent_patterns(
    df: DataFrame,
    columns: Sequence[str],
    min_support: Fraction,
    count_col: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Find all value combinations over subsets of ``columns`` that occur in at least ``min_support`` of the rows.

    Null is never part of a pattern and marks the columns outside it. ``count_col`` holds a pattern's row count, and
    each column in ``sums`` is summed over those rows. Identical rows are aggregated and infrequent values set to null
    before subsets are enumerated, which leaves at most ``1 / min_support`` values per column.
    """
    aggs = [F.sum(measure).alias(measure) for measure in (count_col, *sums)]
    grouped = stage_with_metrics(
        df.withColumn(count_col, F.lit(1)).groupBy(*columns).agg(*aggs),
        rows=sum_or_zero(count_col),
    )
    is_frequent = F.col(count_col) >= math.ceil(min_support * grouped.totals["rows"])

    unpivoted = grouped.table.unpivot(
        count_col, list(columns), "column", "value"
    ).dropna(subset=["value"])
    frequent_rows = (
        unpivoted.groupBy("column", "value").agg(aggs[0]).where(is_frequent).collect()
    )
    frequent_values = {
        column: [row["value"] for row in frequent_rows if row["column"] == column]
        for column in columns
    }
    masked_cols = {
        column: F.when(F.col(column).isin(frequent_values[column]), F.col(column))
        for column in columns
    }

    subsets = grouped.table.withColumns(masked_cols).groupBy(*columns).agg(*aggs)
    for column in columns:
        value_and_null = F.when(F.col(column).isNotNull(), F.array(column, F.lit(None)))
        subsets = subsets.withColumn(column, F.explode_outer(value_and_null))
    return (
        subsets.groupBy(*columns)
        .agg(*aggs)
        .where(is_frequent)
        .dropna(how="all", subset=list(columns))
    )


def find_frequent_pairs(
    df: DataFrame, basket_cols: Sequence[str], item_col: str, size_threshold: int = 200
) -> DataFrame:
    """Find item pairs (``first`` < ``second``) that co-occur in at least two baskets.

    The count columns are ``both``, ``with_first``, ``with_second`` and ``baskets``, the total number of baskets.

    Items that occur in only one basket are dropped before pairs are generated. A large basket, one with more than
    ``size_threshold`` items, generates pairs only for items that also occur in another large basket. For an item in
    exactly one large basket, the pairs found elsewhere are looked up in that basket instead. The result is exact for
    any number of large baskets.
    """
    basket_items = stage(
        df.select(
            F.struct(*basket_cols).alias("basket"), F.col(item_col).alias("item")
        ).distinct()
    )
    sizes = basket_items.groupBy("basket").count()
    large_baskets = Lookup.of(
        sizes.where(F.col("count") > size_threshold).select(
            "basket", F.col("basket").alias("crowd")
        )
    )
    basket_items = large_baskets.join_to(basket_items, ["basket"], "left")

    only_large_basket = F.when(F.count("crowd") == 1, F.max("crowd")).alias(
        "only_crowd"
    )
    items = stage(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"), only_large_basket)
        .where(F.col("baskets") > 1)
    )
    candidates = stage(
        salted_join(basket_items, items, ["item"]).where(
            F.isnull("crowd") | F.isnull("only_crowd")
        )
    )

    join_sides = (
        candidates.select(
            "basket", F.struct("item", "baskets", "only_crowd").alias(side)
        )
        for side in "ab"
    )
    pairs = (
        salted_join(*join_sides, ["basket"])
        .where(F.col("a.item") < F.col("b.item"))
        .groupBy("a", "b")
        .count()
    )
    if not large_baskets.table.isEmpty():
        other_item = F.when(F.isnull("a.only_crowd"), F.col("a.item")).otherwise(
            F.col("b.item")
        )
        probes = stage(
            pairs.withColumns(
                {
                    "crowd": F.coalesce("a.only_crowd", "b.only_crowd"),
                    "item": other_item,
                }
            )
        )
        probe_results = salted_join(
            probes, basket_items.dropna(subset=["crowd"]), ["crowd", "item"], "left"
        )
        pairs = probe_results.withColumn(
            "count", F.col("count") + F.col("basket").isNotNull().cast("long")
        )
    return pairs.where(F.col("count") > 1).select(
        F.col("a.item").alias("first"),
        F.col("b.item").alias("second"),
        F.col("count").alias("both"),
        F.col("a.baskets").alias("with_first"),
        F.col("b.baskets").alias("with_second"),
        sizes.agg(F.count("*")).scalar().alias("baskets"),
    )
