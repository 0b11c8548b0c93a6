"""Queries for the eight reports.

Exact duplicate rows in units are counted once. Queries that are sensitive to duplicates deduplicate the smallest
possible subset of rows. Pass ``deduplicated=True`` to skip this step if the input is already deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_or_zero
from roadledger.functions.conditions import (
    ALCOHOL_POSITIVE,
    CAR,
    FEMALE,
    KILLED,
    MALE,
    MOTORCYCLE,
    SEVERE_DAMAGE_PATTERN,
    SPEED,
    all_not_null,
    is_insured,
    is_known,
    is_licensed,
    is_severely_damaged,
)
from roadledger.functions.numbers import casualties
from roadledger.operators.groups import cluster_by, distinct_rows, deduplicate_rows
from roadledger.operators.joins import salted_join
from roadledger.operators.ranking import filter_rank_range, top_one, top_with_ties
from roadledger.operators.skew import find_hot_keys
from roadledger.plans.reports.top_lists import TOP_COLOURS, TOP_STATES, TopLists
from roadledger.plans.steps import casualty_rows, crash_ids, unit_keys
from roadledger.schemas import UNIT_KEY


def count_crashes_with_victim(
    persons: DataFrame, *, severity: str = KILLED, gender: str = MALE
) -> DataFrame:
    """Report 1: count crashes with a person of the given gender and injury severity. Null ids count as one crash."""
    victims = persons.where(
        (F.col("prsn_injry_sev_id") == severity) & (F.col("prsn_gndr_id") == gender)
    )
    return crash_ids(victims).agg(F.count("*").alias("crash_count"))


def count_units_of_style(
    units: DataFrame, *, style: str = MOTORCYCLE, deduplicated: bool = False
) -> DataFrame:
    """Report 2: count the unit filings whose body style equals ``style``."""
    matching = units.where(F.col("veh_body_styl_id") == style)
    return (matching if deduplicated else distinct_rows(matching, spread=False)).agg(
        F.count("*").alias("unit_count")
    )


def find_top_state(
    units: DataFrame, persons: DataFrame, *, gender: str = FEMALE
) -> DataFrame:
    """Report 3: return the plate state with the most crashes involving ``gender``, or no rows if there is none.

    All vehicles in a matching crash count, regardless of which one the person was in. ``NA`` and null are ranked like
    any other state.
    """
    matching_crashes = crash_ids(persons.where(F.col("prsn_gndr_id") == gender))
    states = (
        units.select("crash_id", "veh_lic_state_id")
        .distinct()
        .join(matching_crashes, "crash_id", "left_semi")
    )
    counts = states.groupBy("veh_lic_state_id").agg(F.count("*").alias("crash_count"))
    return top_one(counts, "crash_count", tie_breaker="veh_lic_state_id")


def sum_casualties_by_make(
    units: DataFrame, *, deduplicated: bool = False
) -> DataFrame:
    """Sum injuries and deaths per known make. The total is null for a make with no parseable count."""
    known = units.where(is_known("veh_make_id"))
    rows = (
        known.withColumn("casualties", casualties())
        if deduplicated
        else casualty_rows(known, "veh_make_id")
    )
    return rows.groupBy("veh_make_id").agg(F.sum("casualties").alias("casualty_count"))


def rank_makes_by_casualties(
    units: DataFrame, *, first: int = 5, last: int = 15, deduplicated: bool = False
) -> DataFrame:
    """Report 4: return the makes ranked ``first`` to ``last`` by injuries plus deaths."""
    totals = sum_casualties_by_make(units, deduplicated=deduplicated)
    return filter_rank_range(totals, "casualty_count", first, last, "injury_rank")


def count_people_by_style(
    units: DataFrame,
    persons: DataFrame,
    *,
    deduplicated: bool = False,
    with_empty: bool = False,
) -> DataFrame:
    """Count the unit-person row pairs that share a unit key, as ``person_count`` per body style and ethnicity.

    Persons are pre-aggregated per unit to avoid join fan-out on duplicate keys. ``with_empty`` adds a row with a null
    ethnicity and a count of 0 for each style that has an unmatched unit.
    """
    filings = units if with_empty else units.where(all_not_null(*UNIT_KEY))
    hot_keys = find_hot_keys(filings, UNIT_KEY)
    if not deduplicated:
        filings = deduplicate_rows(
            hot_keys.cluster(filings), *UNIT_KEY, "veh_body_styl_id", spread=False
        )
    valid_persons = cluster_by(
        persons.where(all_not_null(*UNIT_KEY, "prsn_ethnicity_id")), UNIT_KEY
    )
    person_counts = valid_persons.groupBy(*UNIT_KEY, "prsn_ethnicity_id").agg(
        F.count("*").alias("people")
    )
    return (
        hot_keys.join(
            filings.select(*UNIT_KEY, "veh_body_styl_id"),
            person_counts,
            "left" if with_empty else "inner",
        )
        .groupBy("veh_body_styl_id", "prsn_ethnicity_id")
        .agg(sum_or_zero("people").alias("person_count"))
    )


def find_top_ethnicities(
    units: DataFrame, persons: DataFrame, *, deduplicated: bool = False
) -> DataFrame:
    """Report 5: return the most frequent ethnic groups per body style. A style with none gets null and a count of 0."""
    counts = count_people_by_style(
        units, persons, deduplicated=deduplicated, with_empty=True
    )
    return top_with_ties(
        counts, "person_count", 1, "body_ethnic_rank", within=["veh_body_styl_id"]
    )


def rank_alcohol_zips(
    persons: DataFrame,
    units: DataFrame,
    *,
    top: int = 5,
    test_result: str = ALCOHOL_POSITIVE,
    style_contains: str = CAR,
    deduplicated: bool = False,
) -> DataFrame:
    """Report 6: return the top ZIP codes by alcohol-positive people in cars. A person counts once per car filing."""
    matching_persons = persons.where(
        (F.col("prsn_alc_rslt_id") == test_result) & all_not_null(*UNIT_KEY, "drvr_zip")
    )
    cars = units.where(
        F.col("veh_body_styl_id").contains(style_contains) & all_not_null(*UNIT_KEY)
    )
    if not deduplicated:
        cars = deduplicate_rows(
            salted_join(cars, unit_keys(matching_persons), UNIT_KEY, "left_semi"),
            *UNIT_KEY,
            spread=False,
        )
    filing_counts = cars.groupBy(*UNIT_KEY).agg(F.count("*").alias("filings"))
    person_counts = matching_persons.groupBy(*UNIT_KEY, "drvr_zip").agg(
        F.count("*").alias("people")
    )
    zip_counts = (
        person_counts.join(filing_counts, list(UNIT_KEY))
        .groupBy("drvr_zip")
        .agg(F.sum(F.col("filings") * F.col("people")).alias("person_count"))
    )
    return top_with_ties(zip_counts, "person_count", top, "zip_rank")


def find_crashes_without_property_damage(
    units: DataFrame,
    damages: DataFrame,
    *,
    style_contains: str = CAR,
    rating_pattern: str = SEVERE_DAMAGE_PATTERN,
) -> DataFrame:
    """Return the crashes with an insured, severely damaged car and no damages row. Null ids count as one crash."""
    is_car = F.col("veh_body_styl_id").contains(style_contains)
    crashes = crash_ids(
        units.where(is_car & is_insured() & is_severely_damaged(rating_pattern))
    )
    return crashes.join(crash_ids(damages), "crash_id", "left_anti")


def count_crashes_without_property_damage(
    units: DataFrame,
    damages: DataFrame,
    *,
    style_contains: str = CAR,
    rating_pattern: str = SEVERE_DAMAGE_PATTERN,
) -> DataFrame:
    """Report 7: count the crashes returned by ``find_crashes_without_property_damage``."""
    crashes = find_crashes_without_property_damage(
        units, damages, style_contains=style_contains, rating_pattern=rating_pattern
    )
    return crashes.agg(F.count("*").alias("crash_count"))


def find_licensed_offenders(
    restrictions: DataFrame, charges: DataFrame, charge_contains: str = SPEED
) -> DataFrame:
    """Return the unit keys with a matching charge and at least one restriction other than ``UNLICENSED``."""
    charged_keys = unit_keys(charges.where(F.col("charge").contains(charge_contains)))
    return charged_keys.join(
        unit_keys(restrictions.where(is_licensed())), list(UNIT_KEY)
    )


def rank_speeding_makes(
    units: DataFrame,
    restrictions: DataFrame,
    charges: DataFrame,
    *,
    top: int = 5,
    states: int = TOP_STATES,
    colours: int = TOP_COLOURS,
    charge_contains: str = SPEED,
    style_contains: str = CAR,
) -> DataFrame:
    """Report 8: return the makes with the most cars whose licensed driver was charged with speeding.

    Only cars with a top plate state and a top colour are included. ``NA`` and null are ranked like any other make.
    """
    cars = units.where(
        F.col("veh_body_styl_id").contains(style_contains) & all_not_null(*UNIT_KEY)
    )
    flagged_cars = TopLists.of(units, states, colours).mark(cars)
    eligible_cars = flagged_cars.where(F.col("top_state") & F.col("top_colour")).select(
        *UNIT_KEY, "veh_make_id"
    )
    offenders = find_licensed_offenders(restrictions, charges, charge_contains)
    # Deduplicating to one row per unit and make before the join rules out key skew.
    charged_cars = eligible_cars.distinct().join(offenders, list(UNIT_KEY), "left_semi")
    counts = charged_cars.groupBy("veh_make_id").agg(F.count("*").alias("unit_count"))
    return top_with_ties(counts, "unit_count", top, "make_rank")
