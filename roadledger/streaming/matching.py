"""Join two streams with out-of-order and arbitrarily late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import all_not_null, is_alcohol_positive, is_car
from roadledger.functions.text import row_digest
from roadledger.functions.times import period_index
from roadledger.operators.groups import union_by_name
from roadledger.operators.joins import pair_rows
from roadledger.schemas import PERSONS, UNIT_KEY, UNITS
from roadledger.sources import files
from roadledger.sources.batch_tables import AppendTable
from roadledger.sources.scratch import stage, stage_with_metrics
from roadledger.sources.tables import with_stored_schema
from roadledger.streaming.backfill import backfill
from roadledger.streaming.flow import StreamingPipeline


def match_alcohol_to_cars(
    persons: DataFrame,
    units: DataFrame,
    output_dir: str,
    within: timedelta = timedelta(days=30),
) -> StreamingPipeline:
    """Join alcohol-positive people to their car's distinct filings where report times differ by at most ``within``.

    A stream-stream join would keep all rows for a key in one task indefinitely, so the required columns are persisted
    to a table instead. Each batch reads that table once, pruned by key and time, and hot keys are split to handle skew.
    """
    spark = units.sparkSession
    match_columns = (*UNIT_KEY, "report_ts")
    people = persons.where(is_alcohol_positive() & all_not_null("drvr_zip")).select(
        *match_columns, "prsn_nbr", "drvr_zip"
    )
    cars = units.where(is_car()).select(
        *match_columns, "veh_make_id", row_digest(*units.columns).alias("digest")
    )
    filings = (
        union_by_name([people, cars])
        .where(all_not_null(*match_columns))
        .withColumn("period", period_index("report_ts", within))
    )

    path = files.join(output_dir, "alcohol_car_matches")
    state_table = AppendTable(spark, f"{path}.received", filings.schema, UNIT_KEY)
    matches = AppendTable(
        spark,
        path,
        "crash_id string, unit_nbr string, prsn_nbr string, drvr_zip string, person_report_ts timestamp_ntz, "
        "veh_make_id string, unit_report_ts timestamp_ntz",
    )

    def write_matches(batch_df: DataFrame, batch_id: int) -> None:
        staged = stage_with_metrics(batch_df, periods=F.collect_set("period"))
        candidate_periods = sorted(
            {
                period + offset
                for period in staged.totals["periods"]
                for offset in (-1, 0, 1)
            }
        )
        existing_df = stage(
            state_table.read(before=batch_id, near=staged.table).where(
                F.col("period").isin(candidate_periods)
            )
        )
        new_cars = (
            _filter_cars(staged.table)
            .distinct()
            .join(_filter_cars(existing_df), "digest", "left_anti")
        )
        state_table.append(
            union_by_name([_filter_people(staged.table), new_cars]), batch_id
        )

        new_df = state_table.read_batch(batch_id)
        matches.append(
            union_by_name(
                [
                    _join_people_to_cars(
                        new_df, union_by_name([existing_df, new_df]), within
                    ),
                    _join_people_to_cars(existing_df, new_df, within),
                ]
            ),
            batch_id,
        )

    return StreamingPipeline(
        filings, write_matches, matches.read, path, output_mode="append"
    )


def _filter_people(filings: DataFrame) -> DataFrame:
    return filings.where(F.col("digest").isNull())


def _filter_cars(filings: DataFrame) -> DataFrame:
    return filings.where(F.col("digest").isNotNull())


def _join_people_to_cars(
    left_df: DataFrame, right_df: DataFrame, within: timedelta
) -> DataFrame:
    """Range join people in ``left_df`` to cars in ``right_df``, replicating each person to both adjacent periods."""
    period = F.col("period")
    people = _filter_people(left_df).select(
        *UNIT_KEY,
        F.explode(F.array(period - 1, period, period + 1)).alias("period"),
        "prsn_nbr",
        "drvr_zip",
        F.col("report_ts").alias("person_report_ts"),
    )
    cars = _filter_cars(right_df).select(
        *UNIT_KEY, "period", "veh_make_id", F.col("report_ts").alias("unit_report_ts")
    )
    is_in_range = F.abs(F.col("person_report_ts") - F.col("unit_report_ts")) <= F.lit(
        within
    )
    return pair_rows(people, cars, [*UNIT_KEY, "period"]).where(is_in_range)


@job
def stream_alcohol_car_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match alcohol-positive people to their cars as both filings arrive on separate streams."""
    return backfill(
        spark,
        data_dir,
        output_dir,
        match_alcohol_to_cars,
        PERSONS,
        with_stored_schema(spark, data_dir, UNITS),
    )
