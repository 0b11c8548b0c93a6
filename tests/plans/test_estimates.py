"""Test that approximate results match exact results within the documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from roadledger.plans.estimates import sketches
from tests.support.plain_sql import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_crash_estimates_are_accurate_and_reproducible_from_stored_sketches(
    spark, data_dir, tmp_path
):
    exact_rows = run_sql(
        data_dir,
        """
        SELECT veh_lic_state_id, span, count(*), count(DISTINCT crash_id)
        FROM (SELECT *, unnest([strftime(crash_ts, '%Y-%m'), strftime(crash_ts, '%Y'), 'all']) AS span FROM units)
        WHERE crash_id IS NOT NULL AND crash_ts IS NOT NULL AND veh_lic_state_id <> 'NA'
        GROUP BY ALL
        """,
    )
    estimates = sketches.approx_distinct_crashes(
        spark, data_dir, str(tmp_path)
    ).collect()
    for estimated_row, exact_row in zip(
        sorted(estimates), sorted(exact_rows), strict=True
    ):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3] == pytest.approx(exact_row[3], rel=0.05)
    sketches_df = spark.read.parquet(str(tmp_path / "state_month_summaries"))
    assert_same_rows(sketches.estimate_crashes(sketches_df).collect(), estimates)


def check_frequent(estimates: list, exact_counts: dict[str, int], total: int) -> None:
    assert {
        charge for charge, count in exact_counts.items() if count >= 0.005 * total
    } <= {row["charge"] for row in estimates}
    for charge, estimate, total_rows, is_speeding in estimates:
        assert exact_counts[charge] >= 0.004 * total
        assert abs(estimate - exact_counts[charge]) <= 0.001 * total
        assert (total_rows, is_speeding) == (total, "SPEED" in charge)


def test_frequent_charge_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = dict(
        run_sql(
            data_dir,
            "SELECT charge, count(*) FROM charges WHERE charge IS NOT NULL GROUP BY ALL",
        )
    )
    check_frequent(
        sketches.approx_frequent_charges(spark, data_dir).collect(),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_frequent_charges_are_detected_when_long_tail_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    charge = (
        F.when(bucket < 50, "JUST IN")
        .when(bucket < 89, "JUST OUT")
        .otherwise(F.col("id").cast("string"))
    )
    charges_df = spark.range(1_000_000, numPartitions=10).select(charge.alias("charge"))
    check_frequent(
        sketches.estimate_frequent_charges(charges_df).collect(),
        {"JUST IN": 5000, "JUST OUT": 3900},
        10**6,
    )


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays_by_state = dict(
        run_sql(
            data_dir,
            """
            SELECT veh_lic_state_id, list_sort(list(floor((epoch_us(report_ts) - epoch_us(crash_ts)) / 1e6)::BIGINT))
            FROM units
            WHERE crash_ts IS NOT NULL AND report_ts IS NOT NULL
            GROUP BY ALL
            """,
        )
    )
    estimates = sketches.approx_filing_delay_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in estimates],
        [(state, len(delays)) for state, delays in delays_by_state.items()],
    )
    for state, filing_count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * filing_count)
            max_rank = math.ceil((probability + 0.005) * filing_count)
            assert quantile in delays_by_state[state][max(min_rank - 1, 0) : max_rank]
