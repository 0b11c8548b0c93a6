"""Test the pair and combination operators against brute-force results. The misspelled strings are synthetic."""

import itertools
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from roadledger.operators.intervals import find_co_occurrences, merge_sessions
from roadledger.operators.itemsets import find_frequent_patterns, find_frequent_pairs
from roadledger.operators.similarity import (
    match_by_edit_distance,
    find_one_substitution_pairs,
)
from roadledger.sources.tables import create_small_df
from tests.support.plain_sql import assert_same_rows
from tests.support.tables import timestamp_at
from tests.support.work import measured_work

LETTERS = "aé 🚗"


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def test_one_substitution_pairs_match_brute_force(spark, either_size):
    rng = random.Random(1)
    values = ["".join(rng.choices(LETTERS, k=5)) for _ in range(200)] + ["aaaaa"] * 100
    pairs_df = find_one_substitution_pairs(
        create_small_df(spark, [(value,) for value in values], "text string"), "text", 5
    )
    all_pairs = itertools.combinations(sorted(set(values)), 2)
    assert_same_rows(
        pairs_df.collect(),
        [(a, b) for a, b in all_pairs if sum(x != y for x, y in zip(a, b)) == 1],
    )


def test_matches_nearest_target_by_code_point_edit_distance(spark, either_size):
    rng = random.Random(2)
    texts = sorted(
        {"".join(rng.choices(LETTERS, k=rng.randrange(10))) for _ in range(900)}
    )
    targets = {text: rng.randrange(3) for text in rng.sample(texts, k=25)}
    expected = []
    for text in texts:
        distance, _, nearest = min(
            (edits(text, target), -weight, target) for target, weight in targets.items()
        )
        if distance <= 2:
            expected.append((text, 0, nearest, distance))
    schema = "text string, weight int"
    input_dfs = create_small_df(
        spark, [(text, 0) for text in texts], schema
    ), create_small_df(spark, targets.items(), schema)
    assert_same_rows(
        match_by_edit_distance(*input_dfs, "text", "weight", most_edits=2).collect(),
        expected,
    )


@pytest.mark.parametrize("crowded_above", [1, 6, 200])
def test_frequent_pairs_are_independent_of_large_basket_threshold(spark, crowded_above):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(60), k=size))
        for size in [40, 30, 25] + [1, 2, 3, 4] * 25
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2
    pairs_df = find_frequent_pairs(
        create_small_df(spark, rows, "basket int, item int"),
        ["basket"],
        "item",
        crowded_above,
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b], len(baskets))
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_same_rows(pairs_df.collect(), expected)


def test_frequent_pairs_avoid_pair_explosion_for_one_large_basket(spark):
    small_baskets_df = spark.range(100_000).select(
        F.floor(F.col("id") / 2).alias("basket"), F.col("id").alias("item")
    )
    df = small_baskets_df.union(small_baskets_df.withColumn("basket", F.lit(-1)))
    assert find_frequent_pairs(df, ["basket"], "item").groupBy(
        "both"
    ).count().collect() == [(2, 50_000)]


def test_frequent_pairs_avoid_pair_explosion_for_many_large_baskets(spark):
    small_baskets_df = spark.range(400_000).select(
        F.floor(F.col("id") / 2).alias("basket"), F.col("id").alias("item")
    )
    df = small_baskets_df.union(
        small_baskets_df.withColumn("basket", -1 - F.floor((F.col("item") + 1) / 4000))
    )
    with measured_work(spark) as metrics:
        actual = (
            find_frequent_pairs(df, ["basket"], "item")
            .groupBy("both")
            .count()
            .collect()
        )
    assert actual == [(2, 200_000 - 100)]
    assert metrics.rows_shuffled < 20 * 400_000


def test_frequent_patterns_min_support_is_inclusive(spark):
    rng = random.Random(4)
    rows = [
        (*rng.choices(["x", "x", "x", "y", "z", None, str(n)], k=3), n % 2)
        for n in range(200)
    ]
    expected = []
    for pattern in itertools.product(["x", "y", "z", None], repeat=3):
        matching_rows = [
            row
            for row in rows
            if all(value in (None, cell) for value, cell in zip(pattern, row))
        ]
        if any(pattern) and len(matching_rows) >= 4:
            expected.append(
                (*pattern, len(matching_rows), sum(row[3] for row in matching_rows))
            )
    assert any(row[3] == 4 for row in expected)
    df = create_small_df(spark, rows, "a string, b string, c string, marked int")
    assert_same_rows(
        find_frequent_patterns(
            df, "abc", Fraction(1, 50), "rows", ["marked"]
        ).collect(),
        expected,
    )


def random_events(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    times = (
        timestamp_at(minutes=30 * rng.randrange(120), microseconds=rng.randrange(2))
        for _ in range(300)
    )
    return [(rng.choice("hhhabcd"), rng.choice("xxxxyzuvw"), time) for time in times]


@pytest.mark.parametrize("within", [timedelta(hours=1), timedelta(days=1)])
def test_co_occurrences_report_minimum_time_gap(spark, either_size, within):
    events, min_gaps = random_events(5), {}
    for (key_a, label_a, time_a), (key_b, label_b, time_b) in itertools.product(
        events, repeat=2
    ):
        if key_a == key_b and label_a < label_b and abs(time_a - time_b) <= within:
            min_gaps[key_a, label_a, label_b] = min(
                abs(time_a - time_b),
                min_gaps.get((key_a, label_a, label_b), timedelta.max),
            )
    assert timedelta(hours=1) in min_gaps.values()
    df = create_small_df(spark, events, "key string, label string, time timestamp_ntz")
    actual_df = find_co_occurrences(df, "key", "label", "time", within)
    assert_same_rows(
        actual_df.collect(), [(*pair, gap) for pair, gap in min_gaps.items()]
    )


def test_incremental_session_merge_matches_full_merge(spark):
    spans = [(key, time, time, 1) for key, _, time in random_events(6)]
    expected = []
    for key, time, _, _ in sorted(spans):
        if (
            expected
            and expected[-1][0] == key
            and time - expected[-1][2] <= timedelta(hours=1)
        ):
            expected[-1][2:] = [time, expected[-1][3] + 1]
        else:
            expected.append([key, time, time, 1])

    def to_df(rows):
        return create_small_df(
            spark,
            rows,
            "key string, start timestamp_ntz, end timestamp_ntz, events bigint",
        )

    def merge(df):
        return merge_sessions(
            df, ["key"], "start", "end", timedelta(hours=1), ["events"]
        )

    assert_same_rows(merge(to_df(spans)).collect(), expected)
    assert_same_rows(
        merge(merge(to_df(spans[:200])).union(to_df(spans[200:]))).collect(), expected
    )


def test_co_occurrences_do_not_pair_events_with_the_same_label(spark):
    label = F.when(F.col("id") == 100_001, "other").otherwise("busy")
    time = F.expr("TIMESTAMP_NTZ '2022-01-01 00:00:00'") + F.lit(
        timedelta(milliseconds=10)
    ) * F.col("id")
    events_df = spark.range(300_000).select(
        (F.col("id") >= 0).alias("key"), label.alias("label"), time.alias("time")
    )
    actual_df = find_co_occurrences(
        events_df, "key", "label", "time", timedelta(hours=1)
    )
    assert actual_df.collect() == [(True, "busy", "other", timedelta(milliseconds=10))]


@pytest.mark.parametrize("spacing", [timedelta(milliseconds=1), timedelta(seconds=1)])
def test_interleaved_labels_report_minimum_gap_within_and_across_time_buckets(
    spark, as_if_large, spacing
):
    rng, min_gaps = random.Random(7), {}
    events = [
        (key, rng.choice("xyz"), timestamp_at() + 3000 * rng.random() * spacing)
        for key in range(40)
        for _ in range(30)
    ]
    for (key_a, label_a, time_a), (key_b, label_b, time_b) in itertools.product(
        events, repeat=2
    ):
        if key_a == key_b and label_a < label_b:
            min_gaps[key_a, label_a, label_b] = min(
                abs(time_a - time_b),
                min_gaps.get((key_a, label_a, label_b), timedelta.max),
            )
    df = create_small_df(spark, events * 2, "key int, label string, time timestamp_ntz")
    actual_df = find_co_occurrences(df, "key", "label", "time", timedelta(hours=1))
    assert_same_rows(
        actual_df.collect(), [(*pair, gap) for pair, gap in min_gaps.items()]
    )


def test_serial_numbers_with_shared_prefix_or_suffix_avoid_pairwise_comparison(spark):
    digits = F.split(F.format_string("%05d", "id"), "")
    serials_df = spark.range(100_000).select(F.array_join(digits, "X").alias("text"))
    assert (
        find_one_substitution_pairs(serials_df, "text", 9).count()
        == 100_000 * 5 * 9 // 2
    )
