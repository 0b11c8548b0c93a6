"""Control totals for reconciling a folder of CSV files against the counts reported by its provider."""

from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_or_zero
from roadledger.functions.conditions import NOT_AVAILABLE
from roadledger.operators.groups import union_by_name
from roadledger.schemas import UNITS, RecordTable
from roadledger.sources.csv_folder import read_with_header_fallback
from roadledger.sources.scratch import stage


def summarise_load(
    spark: SparkSession, input_dir: str, **csv_options: str | bool
) -> DataFrame:
    """Load the five tables the same way as the reports and return one row of control totals per table.

    Each row has the row counts before and after deduplication, which applies only to units. Distinct crashes, null
    cells and ``NA`` cells are counted after deduplication.
    """
    return read_with_header_fallback(
        spark,
        input_dir,
        lambda records: stage(
            union_by_name(starmap(_summarise_table, records.items()))
        ),
        **csv_options
    )


def _summarise_table(table: RecordTable, rows: DataFrame) -> DataFrame:
    columns = [F.col(name) for name in rows.columns]
    if table is UNITS:
        loaded_rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("_times"))
    else:
        loaded_rows = rows.withColumn("_times", F.lit(1))
    control_totals = loaded_rows.agg(
        sum_or_zero("_times").alias("file_rows"),
        F.count("*").alias("loaded_rows"),
        F.count_distinct("crash_id").alias("crashes"),
        sum_or_zero(sum(column.isNull().cast("int") for column in columns)).alias(
            "null_cells"
        ),
        sum_or_zero(
            sum(column.eqNullSafe(NOT_AVAILABLE).cast("int") for column in columns)
        ).alias("na_cells"),
    )
    return control_totals.select(F.lit(table.name).alias("table_name"), "*")
