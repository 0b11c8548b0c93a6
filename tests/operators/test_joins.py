import random

import pytest
from pyspark.sql import functions as F

from roadledger import settings
from roadledger.operators.groups import (
    deduplicate_rows,
    equal_width_boundaries,
    filter_duplicate_key_rows,
    split_by_range,
)
from roadledger.operators.joins import Lookup, pair_rows, salted_join
from roadledger.operators.skew import find_hot_keys
from roadledger.settings import session_settings
from roadledger.sources.tables import create_small_df
from tests.support.plain_sql import assert_same_rows
from tests.support.work import measured_work


def make_skewed_df(spark, value_col: str, hot_keys: list, seed: int):
    rng = random.Random(seed)
    keys = hot_keys * 25 + rng.choices(
        [*map(str, range(30)), "left", "right", None], k=60
    )
    return create_small_df(
        spark,
        [(key, rng.randrange(10)) for key in keys],
        f"key string, {value_col} int",
    )


def test_hot_key_is_detected_and_salted_even_when_its_rows_are_identical(spark):
    df = spark.range(600_000, numPartitions=64).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert [row["key"] for row in hot_keys.slices.collect()] == [None]
    assert (
        hot_keys.salt(df)
        .groupBy(*hot_keys.salted_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 600_000 / 20
    )
    assert not find_hot_keys(spark.range(600_000), ["id"])


def test_hot_key_detection_scans_once_and_collects_only_hot_keys(spark):
    df = spark.range(3_000_000, numPartitions=4).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    conf = {
        settings.SHUFFLE_PARTITIONS.key: "800",
        settings.HOT_KEY_ROWS.key: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, conf), measured_work(spark) as metrics:
        hot_keys = find_hot_keys(df, ["key"])
    assert [row["key"] for row in hot_keys.slices.collect()] == [None]
    assert metrics.rows_read == 3_000_000
    assert metrics.result_bytes < 15_000_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left = make_skewed_df(spark, "a", ["left", "unmatched", None], seed=1)
    right = make_skewed_df(spark, "b", [], seed=2)
    assert find_hot_keys(left, ["key"])
    assert_same_rows(
        salted_join(left, right, ["key"], how).collect(),
        left.join(right, "key", how).collect(),
    )


def test_full_outer_join_is_rejected(spark):
    for join in (salted_join, pair_rows):
        with pytest.raises(ValueError, match="full"):
            join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_left", [[], ["left", "both", "unmatched", None]])
def test_pair_rows_handles_skew_on_either_side(spark, as_if_large, how, hot_left):
    left = make_skewed_df(spark, "a", hot_left, seed=3)
    right = make_skewed_df(spark, "b", ["right", "both", None], seed=4)
    assert_same_rows(
        pair_rows(left, right, ["key"], how).collect(),
        left.join(right, "key", how).collect(),
    )


def test_lookup_broadcast_threshold_uses_uncompressed_size(spark):
    with session_settings(spark, {settings.BROADCAST_BYTES.key: "50000"}):
        assert Lookup.of(spark.range(100).withColumn("text", F.lit("x"))).fits_broadcast
        assert not Lookup.of(
            spark.range(100).withColumn("text", F.lit("x" * 1000))
        ).fits_broadcast


def test_duplicate_key_filter_keeps_only_rows_with_repeated_keys(spark, either_size):
    df = make_skewed_df(spark, "a", ["hot"], seed=5)
    keys = [row["key"] for row in df.collect()]
    expected = [row for row in df.collect() if keys.count(row["key"]) > 1]
    assert_same_rows(
        filter_duplicate_key_rows(df, find_hot_keys(df, ["key"])).collect(), expected
    )


def test_deduplication_compares_all_columns(spark):
    df = create_small_df(
        spark,
        [(1, "x"), (1, "x"), (1, None), (1, None), (0, "x"), (0, "y")],
        "kept int, other string",
    )
    assert_same_rows(deduplicate_rows(df, "kept").collect(), [(1,), (1,), (0,), (0,)])
    assert_same_rows(
        deduplicate_rows(df, "kept", counted=F.col("kept") > 0).collect(),
        [(1,), (1,), (0,)],
    )


def test_split_by_range_assigns_each_row_to_one_range(spark):
    df = create_small_df(spark, [(n,) for n in (None, *range(1, 7))], "n int")
    range_dfs = split_by_range(df, "n", equal_width_boundaries(1, 6, 3))
    assert [[row["n"] for row in range_df.collect()] for range_df in range_dfs] == [
        [None, 1, 2],
        [3, 4],
        [5, 6],
    ]


def test_salting_is_independent_of_row_order_on_task_retry(spark, as_if_large):
    df = spark.range(200, numPartitions=4).withColumn("key", F.least("id", F.lit(10)))
    hot_keys = find_hot_keys(df, ["key"])
    assert_same_rows(
        hot_keys.salt(df.sortWithinPartitions(F.desc("id"))).collect(),
        hot_keys.salt(df).collect(),
    )
