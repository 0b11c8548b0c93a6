"""Driver fault in two-vehicle crashes. Uncharged drivers are a proxy for each group's driving exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import any_true
from roadledger.functions.conditions import all_not_null, is_known
from roadledger.functions.numbers import age_band
from roadledger.operators.groups import union_by_name
from roadledger.schemas import CHARGES, PERSONS, UNIT_KEY, UNITS
from roadledger.sources.tables import read_tables

# The person number of a unit's driver, and the charge text prefix that means no charge was filed.
_DRIVER = "1"
_NO_CHARGE = "NOTHING CHARGED"


def compare_fault(
    units: DataFrame, persons: DataFrame, charges: DataFrame
) -> DataFrame:
    """Count charged and uncharged drivers by age band and gender, with their ratio (null if none are uncharged).

    Only includes crashes with exactly two units, where just one is charged and each has one unambiguous driver.
    """
    true_lit = F.lit(True)
    drivers = persons.where(F.col("prsn_nbr") == _DRIVER)
    valid_charges = charges.where(
        is_known("charge") & ~F.col("charge").startswith(_NO_CHARGE)
    )
    sources = [
        units.select(*UNIT_KEY, true_lit.alias("filed")),
        drivers.select(*UNIT_KEY, F.struct("prsn_age", "prsn_gndr_id").alias("driver")),
        valid_charges.select(*UNIT_KEY, true_lit.alias("charged")),
    ]
    unique_driver = F.when(F.min("driver") == F.max("driver"), F.min("driver")).alias(
        "driver"
    )
    per_unit = (
        union_by_name(sources)
        .where(all_not_null(*UNIT_KEY))
        .groupBy(*UNIT_KEY)
        .agg(
            any_true("filed").alias("filed"),
            any_true("charged").alias("charged"),
            unique_driver,
        )
        .where("filed")
    )
    drivers_by_charge_status = (
        F.max(F.when(F.col("charged") == is_charged, F.col("driver")))
        for is_charged in (False, True)
    )
    return (
        per_unit.groupBy("crash_id")
        .agg(
            F.count("*").alias("units"),
            F.array_compact(F.array(*drivers_by_charge_status)).alias("sides"),
        )
        .where((F.col("units") == 2) & (F.size("sides") == 2))
        .select(F.posexplode("sides").alias("side", "driver"))
        .select("side", "driver.*")
        .groupBy(age_band().alias("age_band"), "prsn_gndr_id")
        .agg(
            F.sum("side").alias("charged_drivers"),
            F.sum(1 - F.col("side")).alias("uncharged_drivers"),
        )
        .withColumn("fault_ratio", F.try_divide("charged_drivers", "uncharged_drivers"))
    )


@job
def driver_fault_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of charged to uncharged drivers in two-vehicle crashes, by age band and gender."""
    return compare_fault(*read_tables(spark, data_dir, UNITS, PERSONS, CHARGES))
