"""Streaming alerts for cars and crashes that need review as soon as their records arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import any_true
from roadledger.functions.conditions import (
    DAMAGE_RATING_COLUMNS,
    all_not_null,
    is_car,
    is_insured_severe_car,
    is_licensed,
    is_speeding,
)
from roadledger.operators.groups import cluster_by, union_by_name
from roadledger.plans.reports.top_lists import TopLists
from roadledger.plans.steps import unit_keys
from roadledger.schemas import CHARGES, DAMAGES, RESTRICTIONS, UNIT_KEY, UNITS
from roadledger.sources import files, zones
from roadledger.sources.batch_tables import AppendTable, KeyedTable
from roadledger.sources.scratch import stage
from roadledger.sources.tables import read_tables
from roadledger.streaming.backfill import backfill
from roadledger.streaming.flow import StreamingPipeline, deduplicate_stream


def raise_speeding_alerts(
    charges: DataFrame, output_dir: str, *, units: DataFrame, restrictions: DataFrame
) -> StreamingPipeline:
    """Alert on the first speeding charge for each car with a licence on record, once per recorded make.

    ``units`` and ``restrictions`` are static tables, so the candidate alerts are precomputed once.
    """
    cars = TopLists.of(units).mark(units.where(is_car() & all_not_null(*UNIT_KEY)))
    candidates = (
        cluster_by(cars, UNIT_KEY)
        .groupBy(*UNIT_KEY, "veh_make_id")
        .agg(F.max(F.col("top_state") & F.col("top_colour")).alias("in_top_lists"))
        .join(unit_keys(restrictions.where(is_licensed())), list(UNIT_KEY), "left_semi")
    )
    staged_candidates = stage(zones.cluster_by_zone(candidates, UNIT_KEY))
    path = files.join(output_dir, "speeding_alerts")
    alerts = AppendTable(charges.sparkSession, path, candidates.schema)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Staging gives Spark the batch size, so a small batch can be broadcast without shuffling the static side.
        keys = stage(batch_df)
        pruned_candidates = staged_candidates.where(
            zones.build_zone_filter(keys, UNIT_KEY)
        )
        alerts.append(
            pruned_candidates.join(keys, list(UNIT_KEY), "left_semi"), batch_id
        )

    speeding_keys = charges.where(is_speeding() & all_not_null(*UNIT_KEY)).select(
        *UNIT_KEY
    )
    return StreamingPipeline(
        deduplicate_stream(speeding_keys), write_alerts, alerts.read, path
    )


@job
def stream_speeding_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise one alert per licensed car as speeding charges arrive, enriched from the static vehicle records."""
    units, restrictions = read_tables(spark, data_dir, UNITS, RESTRICTIONS)
    build_pipeline = partial(
        raise_speeding_alerts, units=units, restrictions=restrictions
    )
    return backfill(
        spark, data_dir, output_dir, build_pipeline, CHARGES.only(*UNIT_KEY, "charge")
    )


def watch_crashes_without_damage(
    units: DataFrame, damages: DataFrame, output_dir: str
) -> StreamingPipeline:
    """Maintain a watchlist of crashes with an insured, severely damaged car and no damages row.

    Any damages row removes its crash permanently. A stream-stream anti join would have to wait indefinitely, so both
    streams are aggregated into one small state row per crash.
    """
    cars = units.where(is_insured_severe_car()).select(
        "crash_id", "report_ts", F.lit(True).alias("severe_car")
    )
    damage_flags = damages.where(all_not_null("crash_id")).select(
        "crash_id", F.lit(True).alias("damage")
    )
    crashes = (
        union_by_name([cars, damage_flags])
        .groupBy("crash_id")
        .agg(
            F.min("report_ts").alias("first_report_ts"),
            any_true("severe_car").alias("severe_car"),
            any_true("damage").alias("damage"),
        )
        .where("severe_car")
    )
    path = files.join(output_dir, "no_damage_watchlist")
    watchlist = KeyedTable(
        units.sparkSession,
        path,
        "crash_id string, first_report_ts timestamp_ntz",
        ["crash_id"],
    )
    return StreamingPipeline(
        crashes,
        partial(watchlist.upsert, removed=F.col("damage")),
        watchlist.read,
        path,
    )


@job
def stream_severe_no_damage_watchlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live watchlist of report 7's crashes, removing a crash if property damage is reported later."""
    units = UNITS.only(
        "crash_id",
        "veh_body_styl_id",
        "fin_resp_type_id",
        *DAMAGE_RATING_COLUMNS,
        "report_ts"
    )
    return backfill(
        spark,
        data_dir,
        output_dir,
        watch_crashes_without_damage,
        units,
        DAMAGES.only("crash_id"),
    )
