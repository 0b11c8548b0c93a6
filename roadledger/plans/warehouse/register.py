"""Build the vehicle dimension missing from the source data, with one golden record per VIN."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import (
    NOT_AVAILABLE,
    UNDETERMINED,
    all_not_null,
    has_full_vin,
)
from roadledger.functions.times import since_epoch
from roadledger.operators.groups import cluster_by
from roadledger.schemas import UNITS
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import read_table

_VEHICLE_ATTRIBUTES = (
    "veh_make_id",
    "veh_mod_id",
    "veh_mod_year",
    "veh_body_styl_id",
    "veh_color_id",
)


def resolve_vehicle_attributes(units: DataFrame) -> DataFrame:
    """Return one row per full VIN with its ``crashes`` count, resolved attributes and ``disputed`` attribute names.

    Each attribute takes the known value reported in the most crashes. Ties go to the most recently reported value,
    then to the smallest.
    """
    valid_units = units.where(all_not_null("crash_id") & has_full_vin()).select(
        "vin", "crash_id", "report_ts", *_VEHICLE_ATTRIBUTES
    )
    # The VIN is present on every row, so its vote count equals the vehicle's crash count.
    attribute_structs = [
        F.struct(F.lit(name).alias("trait"), F.col(name).alias("value"))
        for name in ("vin", *_VEHICLE_ATTRIBUTES)
    ]
    # Each row is unpivoted into six rows, each about half as wide as a units row.
    votes = (
        cluster_by(valid_units, ["vin"], weight=len(attribute_structs) / 2)
        .select("vin", "crash_id", "report_ts", F.inline(F.array(*attribute_structs)))
        .where(~F.col("value").isin(NOT_AVAILABLE, UNDETERMINED))
        .groupBy("vin", "trait", "value")
        .agg(
            F.count_distinct("crash_id").alias("votes"),
            F.max("report_ts").alias("last_ts"),
        )
    )
    sort_key = F.struct(
        -F.col("votes"), F.isnull("last_ts"), -since_epoch("last_ts"), "value"
    )

    def is_attribute(name: str) -> Column:
        return F.col("trait") == name

    return votes.groupBy("vin").agg(
        F.max("votes").alias("crashes"),
        *(
            F.min(F.when(is_attribute(name), sort_key))["value"].alias(name)
            for name in _VEHICLE_ATTRIBUTES
        ),
        F.concat_ws(
            ",",
            *(
                F.when(F.count_if(is_attribute(name)) > 1, name)
                for name in sorted(_VEHICLE_ATTRIBUTES)
            ),
        ).alias("disputed"),
    )


@job
def vehicle_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one golden record per VIN and flag conflicting attributes, which can indicate a cloned VIN."""
    vehicles = resolve_vehicle_attributes(read_table(spark, data_dir, UNITS))
    return write_table(
        vehicles,
        files.join(resolve_output_folder(spark, output_dir), "vehicle_register"),
    )
