"""Test ranking, row numbering and lag/lead against pure-Python reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from roadledger.operators.ranking import filter_rank_range, rank_by_histogram, with_rank
from roadledger.operators.sequences import (
    count_preceding,
    with_position_and_neighbour,
    with_position,
)
from roadledger.operators.skew import find_hot_keys
from roadledger.settings import session_settings
from roadledger.sources.tables import create_small_df
from tests.support.plain_sql import assert_same_rows

SCHEMA = "key string, value int, id int"


def random_rows(keys: list, values: list) -> list[tuple]:
    rng = random.Random(7)
    return [(rng.choice(keys), rng.choice(values), row_id) for row_id in range(200)]


@pytest.fixture
def many_ranges(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("within", [[], ["key"]])
def test_ties_share_a_rank_and_nulls_rank_last(spark, either_size, within):
    rows = random_rows(["a", "a", "b", None], [None, -1, 0, 0, 0, *range(20)])

    def expected_rank(key, value) -> int:
        group_values = [
            other
            for other_key, other, _ in rows
            if other is not None and (other_key == key or not within)
        ]
        return 1 + sum(value is None or other > value for other in group_values)

    df = create_small_df(spark, rows, SCHEMA)
    expected = [(*row, expected_rank(*row[:2])) for row in rows]
    assert_same_rows(with_rank(df, "value", within=within).collect(), expected)
    assert_same_rows(rank_by_histogram(df, "value", within=within).collect(), expected)
    assert_same_rows(
        filter_rank_range(df, "value", 5, 15, within=within).collect(),
        [r for r in expected if 5 <= r[3] <= 15],
    )
    assert_same_rows(
        rank_by_histogram(df, "value", within=within, last=9).collect(),
        [r for r in expected if r[3] <= 9],
    )


def test_positions_are_consecutive_across_range_partitions(spark, many_ranges):
    rows = random_rows(["a"], [0] * 10 + [1, 2])
    numbered_df = with_position(
        create_small_df(spark, rows, SCHEMA), [F.desc("value"), "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    assert_same_rows(
        numbered_df.collect(),
        [(*row, position) for position, row in enumerate(sorted_rows, start=1)],
    )


@pytest.mark.parametrize("step", [-1, 1])
def test_neighbour_matches_lag_or_lead_within_key(
    spark, either_size, many_ranges, step
):
    rows = random_rows(
        ["hot"] * 20 + ["warm"] * 10 + list("abcdefghijklmnopqrst"), list(range(30))
    )
    expected = []
    for key in {row[0] for row in rows}:
        group = sorted(row for row in rows if row[0] == key)
        expected += [
            (*row, i + 1, group[i + step][2] if 0 <= i + step < len(group) else None)
            for i, row in enumerate(group)
        ]
    df = create_small_df(spark, rows, SCHEMA)
    assert_same_rows(
        with_position_and_neighbour(
            df, find_hot_keys(df, ["key"]), ["value", "id"], "id", step
        ).collect(),
        expected,
    )


def test_preceding_rows_are_counted_within_range_window(spark, either_size):
    rows = random_rows(["hot"] * 20 + list("abcdefghijklmnopqrst"), list(range(30)))
    expected = [
        (
            *row,
            sum(key == row[0] and 1 <= row[1] - value <= 5 for key, value, _ in rows),
        )
        for row in rows
    ]
    df = create_small_df(spark, rows, SCHEMA)
    assert_same_rows(
        count_preceding(df, find_hot_keys(df, ["key"]), "value", 5, "before").collect(),
        expected,
    )
