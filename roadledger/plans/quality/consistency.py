"""Consistency checks within and across tables. Keys are compared exactly, so ``01`` does not match ``1``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import sum_or_zero
from roadledger.functions.conditions import all_not_null, is_killed
from roadledger.functions.numbers import parse_digits
from roadledger.functions.text import plain_number
from roadledger.operators.groups import filter_duplicate_key_rows, union_by_name
from roadledger.operators.joins import salted_join
from roadledger.operators.skew import find_hot_keys
from roadledger.plans.steps import crash_ids, unit_keys
from roadledger.schemas import (
    CHARGES,
    CRASH_KEY,
    DAMAGES,
    PERSONS,
    RESTRICTIONS,
    UNIT_KEY,
    UNITS,
)
from roadledger.sources.scratch import stage
from roadledger.sources.tables import CrashRecords, read_tables


def _find_unmatched_keys(records: CrashRecords) -> DataFrame:
    """Return the ``row_count`` of each unit key in persons, restrictions and charges that has no match in units."""
    child_tables = [PERSONS.name, RESTRICTIONS.name, CHARGES.name]
    table_names = [UNITS.name, *child_tables]
    return (
        union_by_name(
            getattr(records, name).select(*UNIT_KEY, F.lit(True).alias(name))
            for name in table_names
        )
        .groupBy(*UNIT_KEY)
        .agg(*(F.count(name).alias(name) for name in table_names))
        .where((F.col(UNITS.name) == 0) | ~all_not_null(*UNIT_KEY))
        .unpivot(list(UNIT_KEY), child_tables, "table_name", "row_count")
        .where(F.col("row_count") > 0)
    )


def find_orphans(records: CrashRecords) -> DataFrame:
    """Return the keys in the four child tables that have no match in units, with the reason and row count."""
    unmatched_keys = stage(_find_unmatched_keys(records))
    damage_counts = records.damages.groupBy("crash_id").agg(
        F.count("*").alias("row_count")
    )
    candidates = union_by_name(
        [unmatched_keys, damage_counts.withColumn("table_name", F.lit(DAMAGES.name))]
    )

    has_unit_key = F.col("table_name") != DAMAGES.name
    reason = (
        F.when(
            F.col("crash_id").isNull() | (has_unit_key & F.col("unit_nbr").isNull()),
            "null_key",
        )
        .when(F.col("crash_found").isNull(), "no_crash")
        .when(has_unit_key, "no_unit")
    )
    crashes = crash_ids(records.units).withColumn("crash_found", F.lit(True))
    joined_df = salted_join(
        candidates, crashes, CRASH_KEY, "left", skewed_like=unmatched_keys
    )
    return joined_df.select(
        "table_name", *UNIT_KEY, reason.alias("reason"), "row_count"
    ).where(all_not_null("reason"))


@job
def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that match no vehicle and are therefore silently dropped from the reports."""
    return find_orphans(CrashRecords.read(spark, data_dir))


def suggest_key_repairs(records: CrashRecords) -> DataFrame:
    """Return orphaned unit keys that match exactly one unit after numeric normalisation, with that unit's key."""
    normalised_keys = {f"plain_{name}": plain_number(F.col(name)) for name in UNIT_KEY}
    unambiguous_units = (
        unit_keys(records.units)
        .withColumns(normalised_keys)
        .groupBy(*normalised_keys)
        .agg(
            F.count("*").alias("spellings"),
            *(F.min(name).alias(f"repaired_{name}") for name in UNIT_KEY),
        )
        .where(F.col("spellings") == 1)
    )
    repairs = (
        _find_unmatched_keys(records)
        .where(all_not_null(*UNIT_KEY))
        .withColumns(normalised_keys)
        .join(unambiguous_units, list(normalised_keys))
    )
    return repairs.select(
        "table_name", *UNIT_KEY, "row_count", *(f"repaired_{name}" for name in UNIT_KEY)
    )


@job
def orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records orphaned only by join key formatting, and suggest the key that would match."""
    return suggest_key_repairs(CrashRecords.read(spark, data_dir))


def find_key_conflicts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Return unit keys with conflicting rows, the columns that differ, and the extra rows from joining to persons."""
    keyed_units = units.where(all_not_null(*UNIT_KEY))
    non_key_cols = sorted(name for name in units.columns if name not in UNIT_KEY)

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    conflicts = (
        filter_duplicate_key_rows(keyed_units, find_hot_keys(keyed_units, UNIT_KEY))
        .groupBy(*units.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*UNIT_KEY)
        .agg(
            F.sum("_copies").alias("raw_rows"),
            F.count("*").alias("distinct_rows"),
            F.concat_ws(
                ",", *(F.when(has_conflict(name), name) for name in non_key_cols)
            ).alias("differing_columns"),
        )
        .where(F.col("distinct_rows") > 1)
    )
    person_counts = persons.groupBy(*UNIT_KEY).agg(F.count("*").alias("person_rows"))
    return (
        conflicts.join(person_counts, list(UNIT_KEY), "left")
        .fillna(0, ["person_rows"])
        .withColumn(
            "surplus_pairs", (F.col("distinct_rows") - 1) * F.col("person_rows")
        )
    )


@job
def unit_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units with multiple rows after exact deduplication, and measure how much they inflate person counts."""
    return find_key_conflicts(*read_tables(spark, data_dir, UNITS, PERSONS))


def reconcile_deaths(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Return crashes where the sum of each unit's maximum death count differs from the distinct persons killed."""
    death_count = parse_digits(F.col("death_cnt"))
    stated_deaths = (
        units.where(death_count > 0)
        .groupBy(*UNIT_KEY)
        .agg(F.max(death_count).alias("stated"))
    )
    killed_persons = (
        persons.where(is_killed())
        .select(*UNIT_KEY, "prsn_nbr")
        .distinct()
        .withColumn("killed", F.lit(1))
    )
    return (
        union_by_name([stated_deaths, killed_persons])
        .where(all_not_null("crash_id"))
        .groupBy("crash_id")
        .agg(
            sum_or_zero("stated").alias("stated_deaths"),
            sum_or_zero("killed").alias("killed_persons"),
        )
        .withColumn("difference", F.col("stated_deaths") - F.col("killed_persons"))
        .where(F.col("difference") != 0)
    )


@job
def death_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes where the vehicles' death counts do not match the number of persons recorded as killed."""
    return reconcile_deaths(*read_tables(spark, data_dir, UNITS, PERSONS))
