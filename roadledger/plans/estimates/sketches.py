"""Approximate distinct counts, frequent items and quantiles, each computed in a single pass."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import all_not_null, is_known, is_speeding
from roadledger.functions.times import month_of, whole_seconds
from roadledger.schemas import CHARGES, UNITS
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import read_table

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HYPERLOGLOG_BITS = 14
# Pre-merge the scan tasks' sketches across this many tasks, so that no single task receives them all.
_MERGE_PARTITIONS = 256
# Limits a quantile's rank error to 1/1000 of the row count.
_QUANTILE_ACCURACY = 1000


def build_monthly_sketches(units: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of crash ids per known plate state and crash month."""
    valid_units = units.where(
        all_not_null("crash_id", "crash_ts") & is_known("veh_lic_state_id")
    )
    # Hash the ids first because the sketch ignores empty strings.
    return valid_units.groupBy(
        "veh_lic_state_id", month_of("crash_ts").alias("crash_month")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("crash_id"), _HYPERLOGLOG_BITS).alias("crashes"),
    )


def estimate_crashes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct crashes per state by month, by year and overall, using only the monthly sketches."""
    periods = F.array(
        F.date_format("crash_month", "yyyy-MM"),
        F.date_format("crash_month", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("time_span", F.explode(periods))
        .groupBy("veh_lic_state_id", "time_span")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("crashes")).alias("approx_crashes"),
        )
    )


@job
def approx_distinct_crashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct crashes per plate state by month, year and overall, from compact persisted sketches."""
    path = files.join(resolve_output_folder(spark, output_dir), "state_month_summaries")
    return estimate_crashes(
        write_table(build_monthly_sketches(read_table(spark, data_dir, UNITS)), path)
    )


def estimate_frequent_charges(
    charges: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all charge texts occurring in at least ``min_support`` of rows, and none below ``min_support - tolerance``.

    The Misra-Gries sketch overestimates a count by at most 3.5 / num_counters of all rows and never underestimates.
    It is sized to keep that error within half of ``tolerance``.
    """
    num_counters = F.lit(math.ceil(7 / tolerance))
    return (
        charges.where(all_not_null("charge"))
        .withColumn("merge_task", F.spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("merge_task")
        .agg(
            F.count("*").alias("total_rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("charge"), num_counters
            ).alias("summary"),
        )
        # Group by a constant so that empty input, which has no sketches to combine, produces no rows.
        .groupBy(F.lit(True).alias("all"))
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.call_function(
                "approx_top_k_combine", F.col("summary"), num_counters
            ).alias("summary"),
        )
        .select(
            "total_rows",
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("summary"), num_counters)
            ),
        )
        .where(F.col("count") >= F.col("total_rows") * (min_support - tolerance / 2))
        .select(
            F.col("item").alias("charge"),
            F.col("count").alias("approx_rows"),
            "total_rows",
            is_speeding("item").alias("speeding"),
        )
    )


@job
def approx_frequent_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent charge texts in a long-tailed distribution, with estimated counts."""
    return estimate_frequent_charges(read_table(spark, data_dir, CHARGES))


def estimate_filing_delays(
    units: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the crash-to-filing delay in seconds per plate state. Each is an observed value."""
    delay = whole_seconds(F.col("report_ts") - F.col("crash_ts"))
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        units.where(all_not_null("crash_ts", "report_ts"))
        .groupBy("veh_lic_state_id")
        .agg(
            F.count("*").alias("filings"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


@job
def approx_filing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate filing delay quantiles per plate state, to determine when a period's reports are complete."""
    return estimate_filing_delays(read_table(spark, data_dir, UNITS))
