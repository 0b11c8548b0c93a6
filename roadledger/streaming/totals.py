"""Running totals over the filings received so far."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import (
    all_not_null,
    is_killed,
    is_known,
    is_male,
    is_motorcycle,
)
from roadledger.functions.numbers import casualties
from roadledger.functions.text import row_digest
from roadledger.functions.times import day_of
from roadledger.operators.groups import union_by_name
from roadledger.operators.ranking import with_rank
from roadledger.schemas import PERSONS, UNITS
from roadledger.sources import files
from roadledger.sources.batch_tables import KeyedTable
from roadledger.sources.tables import with_stored_schema
from roadledger.streaming.backfill import backfill
from roadledger.streaming.flow import StreamingPipeline, deduplicate_stream


def register_male_fatalities(persons: DataFrame, output_dir: str) -> StreamingPipeline:
    """Maintain the count of male fatality rows per crash, with their first and last report timestamps."""
    fatalities_by_crash = (
        persons.where(is_killed() & is_male())
        .groupBy("crash_id")
        .agg(
            F.count("*").alias("person_rows"),
            F.min("report_ts").alias("first_report_ts"),
            F.max("report_ts").alias("last_report_ts"),
        )
    )
    path = files.join(output_dir, "male_fatality_register")
    table = KeyedTable(
        persons.sparkSession, path, fatalities_by_crash.schema, ["crash_id"]
    )
    return StreamingPipeline(fatalities_by_crash, table.upsert, table.read, path)


@job
def stream_male_fatality_crashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live table of the crashes with a male fatality, which report 1 is based on."""
    persons = PERSONS.only("crash_id", "prsn_injry_sev_id", "prsn_gndr_id", "report_ts")
    return backfill(spark, data_dir, output_dir, register_male_fatalities, persons)


def keep_make_ranking(units: DataFrame, output_dir: str) -> StreamingPipeline:
    """Overwrite the casualty ranking of all known makes after each batch, ignoring duplicate rows."""
    path = files.join(output_dir, "make_ranking")
    schema = "veh_make_id string, unit_rows bigint, casualty_count bigint, injury_rank bigint"
    ranking = KeyedTable(units.sparkSession, path, schema, ["veh_make_id"])

    def write_ranking(batch_df: DataFrame, batch_id: int) -> None:
        totals = (
            union_by_name(
                [
                    batch_df.withColumn("unit_rows", F.lit(1)),
                    ranking.read(before=batch_id),
                ]
            )
            .groupBy("veh_make_id")
            .agg(
                *(
                    F.sum(metric).alias(metric)
                    for metric in ("unit_rows", "casualty_count")
                )
            )
        )
        ranking.replace_all(
            with_rank(totals, "casualty_count", "injury_rank"), batch_id
        )

    filings = units.where(is_known("veh_make_id")).select(
        "veh_make_id",
        casualties().alias("casualty_count"),
        row_digest(*units.columns).alias("digest"),
    )
    return StreamingPipeline(
        deduplicate_stream(filings), write_ranking, ranking.read, path
    )


@job
def stream_make_casualty_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ranking of all makes by casualties as unit filings arrive."""
    return backfill(
        spark,
        data_dir,
        output_dir,
        keep_make_ranking,
        with_stored_schema(spark, data_dir, UNITS),
    )


def count_daily_filings(
    units: DataFrame, output_dir: str, late_after: timedelta = timedelta(days=30)
) -> StreamingPipeline:
    """Count filings per crash day and plate state. Each batch upserts only the changed counts."""
    counts = (
        units.where(all_not_null("crash_ts"))
        .groupBy(day_of("crash_ts").alias("crash_day"), "veh_lic_state_id")
        .agg(
            F.count("*").alias("filings"),
            F.count_if(
                F.col("report_ts") - F.col("crash_ts") > F.lit(late_after)
            ).alias("late_filings"),
            F.count_if(is_motorcycle()).alias("motorcycle_filings"),
        )
    )
    path = files.join(output_dir, "daily_state_counts")
    table = KeyedTable(
        units.sparkSession, path, counts.schema, ["crash_day", "veh_lic_state_id"]
    )
    return StreamingPipeline(counts, table.upsert, table.read, path)


@job
def stream_daily_state_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming filings by crash day and plate state, updating earlier days as late filings arrive."""
    units = UNITS.only("veh_lic_state_id", "veh_body_styl_id", "crash_ts", "report_ts")
    return backfill(spark, data_dir, output_dir, count_daily_filings, units)
