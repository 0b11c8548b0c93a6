"""Casualty totals per filing month and make, maintained incrementally so report 4 need not rescan earlier months."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import all_not_null, is_known
from roadledger.functions.times import month_of
from roadledger.operators.ranking import filter_rank_range
from roadledger.plans.steps import split_by_filing_period, casualty_rows
from roadledger.schemas import UNITS
from roadledger.sources import files
from roadledger.sources.batch_tables import KeyedTable
from roadledger.sources.scratch import resolve_output_folder
from roadledger.sources.tables import read_table


def monthly_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        "report_month date, veh_make_id string, casualty_count bigint",
        ["report_month"],
    )


def upsert_monthly_totals(table: KeyedTable, units: DataFrame) -> None:
    """Upsert the totals for every filing month in ``units``, replacing the existing rows for those months.

    ``units`` must contain complete months. Exact duplicates share a filing timestamp, so they never span months.
    """
    dated_units = units.where(all_not_null("report_ts")).withColumn(
        "report_month", month_of("report_ts")
    )
    rows = casualty_rows(dated_units, "report_month", "veh_make_id")
    totals = rows.groupBy("report_month", "veh_make_id").agg(
        F.sum("casualties").alias("casualty_count")
    )
    table.upsert(totals, table.next_batch())


def rank_at_month_ends(totals: DataFrame, first: int = 5, last: int = 15) -> DataFrame:
    """Return the makes ranked ``first`` to ``last`` by cumulative casualties for each month with a known make."""
    totals = totals.where(is_known("veh_make_id"))
    make_window = Window.partitionBy("veh_make_id").orderBy("report_month")
    last_month = totals.agg(F.max("report_month")).scalar()
    # Forward-fill each make's running total through the month before its next filing.
    valid_until = F.coalesce(
        F.add_months(F.lead("report_month").over(make_window), -1), last_month
    )
    running_totals = (
        totals.withColumns(
            {
                "casualty_count": F.sum("casualty_count").over(make_window),
                "until": valid_until,
            }
        )
        .withColumn(
            "later",
            F.explode(
                F.sequence(
                    F.lit(0), F.months_between("until", "report_month").cast("int")
                )
            ),
        )
        .select(
            F.add_months("report_month", "later").alias("report_month"),
            "veh_make_id",
            "casualty_count",
        )
        .join(totals.select("report_month").distinct(), "report_month", "left_semi")
    )
    return filter_rank_range(
        running_totals,
        "casualty_count",
        first,
        last,
        "injury_rank",
        within=["report_month"],
    )


@job
def make_casualties_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Load the filing months incrementally and return report 4 as of each month end."""
    table = monthly_totals_table(
        spark,
        files.join(resolve_output_folder(spark, output_dir), "make_monthly_totals"),
    )
    for batch in split_by_filing_period(read_table(spark, data_dir, UNITS), increments):
        upsert_monthly_totals(table, batch)
    return rank_at_month_ends(table.read())
