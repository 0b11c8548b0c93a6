"""Predicates for the business rules shared by reports, such as cars, insured vehicles and speeding charges.

String comparisons are case- and whitespace-sensitive. Null inputs yield null, which filters treat as false; use
``null_to_false`` to get a non-null boolean for storage.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crash record code values matched by the predicates.
NOT_AVAILABLE = "NA"
UNDETERMINED = "UNDETERMINED"
CAR = "CAR"
MOTORCYCLE = "MOTORCYCLE"
SEVERE_DAMAGE_PATTERN = "[5-9]"
KILLED = "KILLED"
MALE = "MALE"
FEMALE = "FEMALE"
ALCOHOL_POSITIVE = "Positive"
UNLICENSED = "UNLICENSED"
SPEED = "SPEED"
RESTRAINED = ("BELTED", "HELMET")
UNRESTRAINED = ("UNBELTED", "NO HELMET")

DAMAGE_RATING_COLUMNS = ("veh_dmag_scl_1_id", "veh_dmag_scl_2_id")
VIN_LENGTH = 17


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check whether all columns are non-null."""
    condition = F.col(columns[0]).isNotNull()
    for name in columns[1:]:
        condition &= F.col(name).isNotNull()
    return condition


def is_known(column: str) -> Column:
    """Check whether the column is neither null nor ``NA``."""
    return F.col(column) != NOT_AVAILABLE


def has_full_vin() -> Column:
    """Check whether the VIN is full length, which excludes placeholders and truncated values."""
    return F.length("vin") == VIN_LENGTH


def is_car() -> Column:
    """Check whether the body style contains the substring ``CAR``, even inside a word."""
    return F.col("veh_body_styl_id").contains(CAR)


def is_motorcycle() -> Column:
    """Check whether the body style is exactly ``MOTORCYCLE``. Substring matches are excluded."""
    return F.col("veh_body_styl_id") == MOTORCYCLE


def is_insured() -> Column:
    """Check whether any type of insurance is recorded."""
    return is_known("fin_resp_type_id")


def is_severely_damaged(pattern: str = SEVERE_DAMAGE_PATTERN) -> Column:
    """Check whether either damage rating matches ``pattern``. The default, ``[5-9]``, matches ``15`` but not ``10``."""
    first_matches, second_matches = (
        F.col(rating_col).rlike(pattern) for rating_col in DAMAGE_RATING_COLUMNS
    )
    return first_matches | second_matches


def is_insured_severe_car() -> Column:
    """Check whether the vehicle is an insured, severely damaged car, which makes a large claim likely."""
    return is_car() & is_insured() & is_severely_damaged()


def is_killed() -> Column:
    return F.col("prsn_injry_sev_id") == KILLED


def is_male() -> Column:
    return F.col("prsn_gndr_id") == MALE


def is_female() -> Column:
    return F.col("prsn_gndr_id") == FEMALE


def is_alcohol_positive() -> Column:
    return F.col("prsn_alc_rslt_id") == ALCOHOL_POSITIVE


def is_restrained() -> Column:
    return F.col("prsn_rest_id").isin(*RESTRAINED)


def is_unrestrained() -> Column:
    """Check whether the person is recorded as wearing no belt or helmet.

    An undetermined restraint counts as neither restrained nor unrestrained.
    """
    return F.col("prsn_rest_id").isin(*UNRESTRAINED)


def is_licensed() -> Column:
    """Check whether the driver is licensed. Any restriction other than ``UNLICENSED`` implies a licence."""
    return F.col("drvr_lic_restric_id") != UNLICENSED


def is_speeding(column: str = "charge") -> Column:
    """Check whether the charge contains the substring ``SPEED``, even inside a word."""
    return F.col(column).contains(SPEED)
