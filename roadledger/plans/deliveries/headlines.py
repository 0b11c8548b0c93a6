"""Per-delivery metrics for the three count reports, computed directly from raw CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import sum_or_zero
from roadledger.functions.conditions import (
    null_to_false,
    is_insured_severe_car,
    is_killed,
    is_male,
    is_motorcycle,
)
from roadledger.operators.groups import union_by_name
from roadledger.plans.deliveries.parsing import (
    BAD_QUOTES,
    FILE_KEY,
    QUARANTINE_COLUMNS,
    DeliveredFiles,
    is_table_file,
    other_columns,
)
from roadledger.schemas import CSV_LINES, DAMAGES, PERSONS, UNITS
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder, stage
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import read_table

_METRIC_COLUMNS = ("male_fatality_crashes", "two_wheelers", "insured_severe_crashes")


def _filter_relevant_lines(deliveries: DeliveredFiles) -> DataFrame:
    """Select the few lines that affect a metric or fail to parse, so the raw text is parsed only once."""
    flags = {
        "male_killed": is_table_file(PERSONS) & is_killed() & is_male(),
        "motorcycle": is_table_file(UNITS) & is_motorcycle(),
        "severe_car": is_table_file(UNITS) & is_insured_severe_car(),
        "damage": is_table_file(DAMAGES) & F.col("crash_id").isNotNull(),
        "unreadable": F.col("status") == BAD_QUOTES,
    }
    columns = list(dict.fromkeys(PERSONS.required + UNITS.required))
    return (
        deliveries.data_lines(PERSONS, UNITS, DAMAGES, columns=columns)
        .withColumns(
            {name: null_to_false(condition) for name, condition in flags.items()}
        )
        .where(F.greatest(*flags))
        .select(
            *FILE_KEY,
            "line_no",
            "crash_id",
            *flags,
            F.when(F.col("motorcycle"), other_columns(known=())).alias("whole_row"),
            F.when(F.col("unreadable"), F.col("line_text")).alias("line_text"),
        )
    )


def compute_key_metrics(deliveries: DeliveredFiles) -> tuple[DataFrame, DataFrame]:
    """Return per-delivery counts for reports 1, 2 and 7, and the lines excluded because of malformed quoting."""
    lines = stage(_filter_relevant_lines(deliveries))
    crash_counts = (
        lines.groupBy("delivery_id", "crash_id")
        .agg(
            *(
                F.max(flag).alias(flag)
                for flag in ("male_killed", "severe_car", "damage")
            )
        )
        .select(
            "delivery_id",
            F.col("male_killed").cast("int").alias("male_fatality_crashes"),
            (F.col("severe_car") & ~F.col("damage"))
            .cast("int")
            .alias("insured_severe_crashes"),
        )
    )
    motorcycles = (
        lines.where("motorcycle")
        .select("delivery_id", "whole_row")
        .distinct()
        .select("delivery_id", F.lit(1).alias("two_wheelers"))
    )
    counts = (
        union_by_name(
            [deliveries.headers.table.select("delivery_id"), crash_counts, motorcycles]
        )
        .groupBy("delivery_id")
        .agg(*(sum_or_zero(metric).alias(metric) for metric in _METRIC_COLUMNS))
    )
    return counts, lines.where("unreadable").select(*QUARANTINE_COLUMNS)


@job
def delivery_headline_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the three key metrics for each accepted delivery and quarantine unparseable lines."""
    deliveries = DeliveredFiles.of(read_table(spark, data_dir, CSV_LINES))
    counts, quarantined_lines = compute_key_metrics(deliveries.accepted())
    write_table(
        quarantined_lines,
        files.join(resolve_output_folder(spark, output_dir), "unreadable_lines"),
    )
    return counts
