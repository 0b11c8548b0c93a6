"""Time series of key crash metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import any_true, sum_or_zero
from roadledger.functions.conditions import (
    all_not_null,
    is_female,
    is_insured_severe_car,
    is_killed,
    is_male,
    is_motorcycle,
)
from roadledger.functions.times import day_of, month_of
from roadledger.operators.groups import deduplicate_rows, union_by_name
from roadledger.plans.steps import casualty_rows
from roadledger.schemas import DAMAGES, PERSONS, UNIT_KEY, UNITS
from roadledger.sources.tables import read_table, read_tables


def compute_key_metrics_by_month(
    units: DataFrame, persons: DataFrame, damages: DataFrame
) -> DataFrame:
    """Compute the counts for reports 1, 2, 3 and 7 by month of each crash's earliest timestamp, which may be null."""
    true_lit = F.lit(True)
    male_killed = (is_killed() & is_male()).alias("male_killed")
    facts = union_by_name(
        [
            units.select(
                "crash_id",
                "crash_ts",
                true_lit.alias("filed"),
                is_insured_severe_car().alias("severe_car"),
            ),
            deduplicate_rows(
                units.where(is_motorcycle()), "crash_id", spread=False
            ).withColumn("motorcycle", true_lit),
            persons.select(
                "crash_id",
                true_lit.alias("filed"),
                male_killed,
                is_female().alias("female"),
            ),
            damages.select("crash_id", true_lit.alias("damage")),
        ]
    )
    crashes = (
        facts.where(all_not_null("crash_id"))
        .groupBy("crash_id")
        .agg(
            F.min("crash_ts").alias("crash_ts"),
            F.count("motorcycle").alias("motorcycles"),
            *(
                any_true(flag).alias(flag)
                for flag in ("filed", "severe_car", "male_killed", "female", "damage")
            ),
        )
        .where("filed")
    )
    return crashes.groupBy(month_of("crash_ts").alias("crash_month")).agg(
        F.count("*").alias("crashes"),
        F.count_if("male_killed").alias("male_fatality_crashes"),
        F.count_if("female").alias("female_crashes"),
        F.sum("motorcycles").alias("two_wheelers"),
        F.count_if(F.col("severe_car") & ~F.col("damage")).alias(
            "insured_severe_crashes"
        ),
    )


@job
def monthly_headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key report metrics for each crash month."""
    return compute_key_metrics_by_month(
        *read_tables(spark, data_dir, UNITS, PERSONS, DAMAGES)
    )


def summarise_daily_casualties(units: DataFrame, days: int = 28) -> DataFrame:
    """Count daily crashes and casualties, zero-filling gaps, and add a rolling mean of casualties over ``days``."""
    dated_units = units.where(all_not_null("crash_ts")).withColumn(
        "crash_day", day_of("crash_ts")
    )
    totals = (
        casualty_rows(dated_units, "crash_day", "crash_id")
        .groupBy("crash_day")
        .agg(
            F.count_distinct("crash_id").alias("crashes"),
            sum_or_zero("casualties").alias("casualty_count"),
        )
    )
    # An unpartitioned window is safe here: there is at most one row per calendar day, regardless of input size.
    day_window = Window.orderBy("crash_day")
    gap_days = F.coalesce(
        F.datediff(F.lead("crash_day").over(day_window), "crash_day") - 1, F.lit(0)
    )
    fill_exprs = {
        name: F.when(F.col("later") == 0, F.col(name)).otherwise(0)
        for name in ("crashes", "casualty_count")
    }
    daily = (
        totals.withColumn("quiet_days", gap_days)
        .withColumn("later", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .withColumns({"crash_day": F.date_add("crash_day", "later"), **fill_exprs})
        .select(*totals.columns)
    )
    return daily.withColumn(
        f"mean_{days}_days",
        F.avg("casualty_count").over(day_window.rowsBetween(1 - days, 0)),
    )


@job
def daily_casualty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily crashes and casualties, with a 28-day rolling mean of casualties."""
    return summarise_daily_casualties(read_table(spark, data_dir, UNITS))


def build_filing_development_triangle(units: DataFrame) -> DataFrame:
    """Count units by crash month and filing lag in calendar months, with the cumulative share filed.

    Each unit uses its earliest crash and report timestamps. Negative lags are clamped to zero.
    """
    lag_months = F.months_between(month_of("report_ts"), month_of("crash_ts")).cast(
        "int"
    )
    month_window = Window.partitionBy("crash_month")
    cumulative_filed = F.sum("units_filed").over(month_window.orderBy("months_later"))
    return (
        units.where(all_not_null(*UNIT_KEY, "crash_ts", "report_ts"))
        .groupBy(*UNIT_KEY)
        .agg(F.min("crash_ts").alias("crash_ts"), F.min("report_ts").alias("report_ts"))
        .groupBy(
            month_of("crash_ts").alias("crash_month"),
            F.greatest(lag_months, F.lit(0)).alias("months_later"),
        )
        .agg(F.count("*").alias("units_filed"))
        .withColumn(
            "share_on_file", cumulative_filed / F.sum("units_filed").over(month_window)
        )
    )


@job
def filing_completeness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crash month's filing completeness over time, to adjust recent months for reporting lag."""
    return build_filing_development_triangle(read_table(spark, data_dir, UNITS))
