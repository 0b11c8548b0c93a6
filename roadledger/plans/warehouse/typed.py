"""Cast raw units from strings to typed columns and quarantine invalid rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.concurrency import run_concurrently
from roadledger.functions.conditions import null_to_false, all_not_null, is_known
from roadledger.functions.numbers import casualties, model_year
from roadledger.functions.times import month_of
from roadledger.operators.groups import distinct_rows
from roadledger.schemas import UNIT_KEY, UNITS
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import read_table


def reject_reason() -> Column:
    """Return the reason a units row is quarantined, or null if the row is valid."""
    return F.when(~all_not_null(*UNIT_KEY), "no_key").when(
        ~null_to_false(casualties() >= 0), "bad_count"
    )


def _typed_columns() -> list[Column | str]:
    return [
        *UNIT_KEY,
        "report_ts",
        month_of("crash_ts").alias("crash_month"),
        *(
            F.when(is_known(name), F.col(name)).alias(name)
            for name in ("veh_make_id", "veh_lic_state_id")
        ),
        model_year().alias("model_year"),
        casualties().alias("casualties"),
    ]


def cast_and_validate_units(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return typed valid rows and raw rejected rows with their ``reject_reason``, both deduplicated.

    Duplicates always have the same validation result, so rows are split first and each is shuffled only once.
    """
    valid_df = distinct_rows(units.where(reject_reason().isNull())).select(
        *_typed_columns()
    )
    rejected_df = distinct_rows(units.where(reject_reason().isNotNull())).withColumn(
        "reject_reason", reject_reason()
    )
    return valid_df, rejected_df


@job
def typed_units_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write typed units partitioned by crash month, and quarantine rows with missing keys or invalid counts."""
    output_dir = resolve_output_folder(spark, output_dir)
    valid_df, rejected_df = cast_and_validate_units(read_table(spark, data_dir, UNITS))
    # Rebalancing writes a small month to one file and splits a large month across tasks.
    rebalanced_df = valid_df.hint("rebalance", "crash_month")
    typed_df, quarantine_df = run_concurrently(
        spark,
        [
            partial(
                write_table,
                rebalanced_df,
                files.join(output_dir, "typed_units"),
                partition_by=["crash_month"],
            ),
            partial(
                write_table, rejected_df, files.join(output_dir, "quarantined_units")
            ),
        ],
    )
    return typed_df.unionByName(
        quarantine_df.select(*_typed_columns(), "reject_reason"),
        allowMissingColumns=True,
    )
