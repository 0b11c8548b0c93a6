"""Streaming sessionization of crash filings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import all_not_null
from roadledger.operators.groups import union_by_name
from roadledger.operators.intervals import merge_sessions
from roadledger.plans.steps import crash_ids
from roadledger.schemas import CHARGES, PERSONS, UNITS
from roadledger.sources import files
from roadledger.sources.batch_tables import KeyedTable
from roadledger.streaming.backfill import backfill
from roadledger.streaming.flow import StreamingPipeline


def track_filing_sessions(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    output_dir: str,
    gap: timedelta = timedelta(days=7),
) -> StreamingPipeline:
    """Sessionize each crash's filings, starting a new session after more than ``gap`` of inactivity.

    A late filing can extend or merge any sessions, so they never close. ``session_window`` would therefore rewrite all
    sessions in every batch. Instead, each batch is merged with the stored sessions of only the affected crashes.
    """

    def to_intervals(filings: DataFrame, is_charge: bool) -> DataFrame:
        return filings.where(all_not_null("crash_id", "report_ts")).select(
            "crash_id",
            F.col("report_ts").alias("first_report_ts"),
            F.col("report_ts").alias("last_report_ts"),
            F.lit(1).cast("long").alias("filings"),
            F.lit(is_charge).cast("long").alias("charge_filings"),
        )

    intervals = union_by_name(
        [
            to_intervals(units, False),
            to_intervals(persons, False),
            to_intervals(charges, True),
        ]
    )
    path = files.join(output_dir, "filing_sessions")
    sessions = KeyedTable(units.sparkSession, path, intervals.schema, ["crash_id"])

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        affected_intervals = union_by_name(
            [sessions.read(before=batch_id, keys_in=crash_ids(batch_df)), batch_df]
        )
        count_columns = ["filings", "charge_filings"]
        sessions.upsert(
            merge_sessions(
                affected_intervals,
                ["crash_id"],
                "first_report_ts",
                "last_report_ts",
                gap,
                count_columns,
            ),
            batch_id,
        )

    return StreamingPipeline(
        intervals, upsert_sessions, sessions.read, path, output_mode="append"
    )


@job
def stream_crash_filing_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each crash's incoming filings to show when filing activity stops and resumes."""
    tables = (
        table.only("crash_id", "report_ts") for table in (UNITS, PERSONS, CHARGES)
    )
    return backfill(spark, data_dir, output_dir, track_filing_sessions, *tables)
