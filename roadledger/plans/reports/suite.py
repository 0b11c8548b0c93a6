"""End-to-end batch pipeline that reads the five CSV files and writes all eight reports."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.concurrency import run_concurrently
from roadledger.functions.conditions import (
    null_to_false,
    is_alcohol_positive,
    is_car,
    is_killed,
    is_motorcycle,
    is_speeding,
)
from roadledger.operators.groups import deduplicate_rows, union_by_name
from roadledger.plans.reports import layouts, questions
from roadledger.schemas import CHARGES, PERSONS, RECORD_TABLES, UNITS, RecordTable
from roadledger.sources.csv_folder import read_with_header_fallback
from roadledger.sources.scratch import (
    resolve_output_folder,
    scratch_scope,
    stage,
    unsorted_writes,
)
from roadledger.sources.tables import CrashRecords


def run_reports(
    spark: SparkSession, input_dir: str, output_dir: str, **csv_options: str | bool
) -> None:
    """Read the five CSV files in ``input_dir`` and write the eight reports to ``output_dir``.

    Files and columns are validated before anything is written. The output folder is created if it is missing, and a
    rerun overwrites the reports in it.
    """
    with scratch_scope(spark):
        staged = read_with_header_fallback(
            spark,
            input_dir,
            partial(_stage_report_inputs, tables=RECORD_TABLES, spread=False),
            **csv_options
        )
        _write_all(staged, output_dir)


def write_reports(records: CrashRecords, output_dir: str) -> None:
    """Run all eight queries on ``records`` and write the reports concurrently.

    Units and persons feed several reports each, so they are staged first.
    """
    with scratch_scope(records.units.sparkSession):
        _write_all(_stage_report_inputs(records, (UNITS, PERSONS)), output_dir)


def _stage_report_inputs(
    records: CrashRecords, tables: Sequence[RecordTable], spread: bool = True
) -> CrashRecords:
    """Stage the rows and columns the reports need, partitioned by ``_partition_flags`` and with units deduplicated.

    ``spread`` is passed to ``deduplicate_rows``. It costs an extra scan and is unnecessary for CSV input, where each
    task already reads few enough rows.
    """

    def prepare_table(table: RecordTable) -> DataFrame:
        df = getattr(records, table.name)
        if table is CHARGES:
            # Wrap the predicate to prevent pushdown: the CSV parser would miss malformed lines that fail the filter.
            df = df.where(null_to_false(is_speeding()))
        return (
            deduplicate_rows(df, *table.required, spread=spread)
            if table is UNITS
            else df.select(*table.required)
        )

    def stage_table(table: RecordTable) -> DataFrame:
        partition_flags = _partition_flags(table)
        return stage(
            prepare_table(table).withColumns(partition_flags),
            partition_by=list(partition_flags),
        )

    spark = records.units.sparkSession
    with unsorted_writes(spark):
        staged = run_concurrently(
            spark, (partial(stage_table, table) for table in tables)
        )
    return replace(records, **{table.name: df for table, df in zip(tables, staged)})


def _partition_flags(table: RecordTable) -> dict[str, Column]:
    """Return the boolean partition columns for ``table``, so that reports filtering on them get partition pruning."""
    if table is UNITS:
        return {
            "car": null_to_false(is_car()),
            "motorcycle": null_to_false(is_motorcycle()),
        }
    if table is PERSONS:
        return {
            "killed_or_positive": null_to_false(is_killed() | is_alcohol_positive())
        }
    return {}


def _write_all(records: CrashRecords, output_dir: str) -> None:
    def write_report(report: layouts.Report, query: Callable[[], DataFrame]) -> None:
        report.write(query(), output_dir)

    run_concurrently(
        records.units.sparkSession,
        (
            partial(write_report, report, query)
            for report, query in _build_report_queries(records)
        ),
    )


def _build_report_queries(
    records: CrashRecords,
) -> list[tuple[layouts.Report, Callable[[], DataFrame]]]:
    units, persons = records.units, records.persons
    cars = units.where("car")
    motorcycles = units.where("motorcycle")
    killed_or_positive = persons.where("killed_or_positive")
    return [
        (
            layouts.MALE_FATALITIES,
            partial(questions.count_crashes_with_victim, killed_or_positive),
        ),
        (
            layouts.TWO_WHEELERS,
            partial(questions.count_units_of_style, motorcycles, deduplicated=True),
        ),
        (layouts.FEMALE_CRASH_STATE, partial(questions.find_top_state, units, persons)),
        (
            layouts.CASUALTY_MAKES,
            partial(questions.rank_makes_by_casualties, units, deduplicated=True),
        ),
        (
            layouts.STYLE_ETHNICITIES,
            partial(questions.find_top_ethnicities, units, persons, deduplicated=True),
        ),
        (
            layouts.ALCOHOL_ZIPS,
            partial(
                questions.rank_alcohol_zips, killed_or_positive, cars, deduplicated=True
            ),
        ),
        (
            layouts.NO_PROPERTY_DAMAGE,
            partial(
                questions.count_crashes_without_property_damage, cars, records.damages
            ),
        ),
        (
            layouts.SPEEDING_MAKES,
            partial(
                questions.rank_speeding_makes,
                units,
                records.restrictions,
                records.charges,
            ),
        ),
    ]


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the non-empty lines of the eight written reports, including headers."""
    lines = union_by_name(
        spark.read.text(report.path(output_dir)).select(
            F.lit(report.number).alias("report_no"), "value"
        )
        for report in layouts.REPORTS
    )
    return lines.where(F.col("value") != "").withColumnRenamed("value", "line_text")


@job
def all_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all eight reports from the stored tables in one run, and return the written lines."""
    output_dir = resolve_output_folder(spark, output_dir)
    write_reports(CrashRecords.read(spark, data_dir), output_dir)
    return read_reports(spark, output_dir)
