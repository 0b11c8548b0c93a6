"""Numeric parsing for string columns. Invalid input yields null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.functions.conditions import DAMAGE_RATING_COLUMNS

_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def parse_double(column: str) -> Column:
    """Parse a string column as a double, allowing a sign, decimals, an exponent and surrounding whitespace.

    The regex rejects values that a plain cast would accept, such as ``NaN``, ``2d`` and ``0x1p3``. Nearly all
    counts are a single character, so those skip the regex as a fast path.
    """
    text = F.col(column)
    return F.when(
        (F.octet_length(text) == 1) | text.rlike(_DECIMAL_PATTERN),
        text.try_cast("double"),
    )


def as_integer(number: Column) -> Column:
    """Cast to an integer, truncating toward zero. Return null for non-finite values or on 32-bit overflow."""
    return number.try_cast("int")


def parse_digits(text: Column, shortest: int = 1, longest: int = 9) -> Column:
    """Parse a string of ``shortest`` to ``longest`` ASCII digits as an integer. Return null for any other input."""
    return F.when(
        text.rlike(rf"\A[0-9]{{{shortest},{longest}}}\z"), text.try_cast("int")
    )


def injuries_plus_deaths() -> Column:
    """Sum a unit's injury and death counts as doubles. Return null if either cannot be parsed."""
    return parse_double("tot_injry_cnt") + parse_double("death_cnt")


def casualties() -> Column:
    """Sum a unit's injuries and deaths, then truncate to an integer: ``1.9`` and ``0.9`` give 2."""
    return as_integer(injuries_plus_deaths())


def damage_level() -> Column:
    """Return the higher of a unit's two damage ratings, each parsed from its first sequence of digits."""
    return F.greatest(
        *(
            parse_digits(F.regexp_extract(column, "[0-9]+", 0))
            for column in DAMAGE_RATING_COLUMNS
        )
    )


def model_year() -> Column:
    """Parse the model year, returning null unless it is exactly four digits."""
    return parse_digits(F.col("veh_mod_year"), 4, 4)


def age_band() -> Column:
    """Round a person's age down to a multiple of ten, returning null unless it is one or two digits."""
    age = parse_digits(F.col("prsn_age"), longest=2)
    return age - age % 10
