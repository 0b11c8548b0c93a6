"""Edge case tests for the column functions. The malformed strings are synthetic."""

import itertools
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadledger.functions.conditions import is_severely_damaged
from roadledger.functions.csv_text import header_names, split_fields
from roadledger.functions.numbers import casualties, damage_level
from roadledger.functions.text import plain_number, row_digest, standard_spelling, words
from roadledger.functions.times import period_index, whole_seconds
from roadledger.settings import session_settings
from roadledger.sources.tables import create_small_df
from tests.support.tables import timestamp_at


def results(spark, expression, schema, inputs) -> dict:
    """Evaluate ``expression`` and return a dict mapping each input (a scalar or tuple) to its result."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return dict(
        zip(
            inputs,
            (
                row[0]
                for row in create_small_df(spark, rows, schema)
                .select(expression)
                .collect()
            ),
        )
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casualties_are_summed_before_truncation(spark, ansi):
    expected = {
        ("1.9", "0.9"): 2,
        (" 2", "1e0 "): 3,
        ("+01", ".5"): 1,
        ("-1.9", "0"): -1,
        ("2147483647", "0.9"): 2147483647,
        ("99999999999", "-99999999998"): 1,
        ("2147483647", "1"): None,
        ("1e999", "-1e999"): None,
        **{
            (text, "1"): None
            for text in (
                None,
                "",
                " ",
                "?",
                "NA",
                "NaN",
                "Infinity",
                "2d",
                "0x1p3",
                "1,0",
                "５",
            )
        },
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            results(
                spark, casualties(), "tot_injry_cnt string, death_cnt string", expected
            )
            == expected
        )


def test_severity_matches_single_digits_and_damage_level_parses_full_number(spark):
    expected = {
        ("GRADE 15", None): (True, 15),
        ("GRADE 10", "NA"): (False, 10),
        (None, "GRADE 3-5"): (True, 3),
        ("GRADE ５", "UNMARKED"): (False, None),
        ("1234567890", "2"): (True, 2),
    }
    severity_and_level = F.struct(is_severely_damaged(), damage_level())
    assert (
        results(
            spark,
            severity_and_level,
            "veh_dmag_scl_1_id string, veh_dmag_scl_2_id string",
            expected,
        )
        == expected
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            standard_spelling,
            {
                "  tall   Wagon ": "TALL WAGON",
                "café\tß": "CAFé\tß",
                " ": "",
                None: None,
            },
        ),
        (
            plain_number,
            {"01": "1", "2.0 ": "2", "000": "0", "10": "10", "1.5": "1.5", " 0A": "0A"},
        ),
        (words, {'6" gas-pipe, CAFÉ2x': ["gas", "pipe", "CAFÉ", "x"], "12": []}),
        (
            header_names,
            {'\N{BYTE ORDER MARK}"crash_id",Vin': ["CRASH_ID", "VIN"], 'a,"b': None},
        ),
    ],
)
def test_text_functions(spark, function, expected):
    assert results(spark, function(F.col("text")), "text string", expected) == expected


def reference_split(line: str) -> list[str] | None:
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    values = [
        field[1:-1] if len(field) > 1 and field[0] == field[-1] == '"' else field
        for field in fields
    ]
    return None if any('"' in value for value in values) else values


def test_split_fields_matches_reference_on_short_and_long_lines(spark):
    lines = [
        "".join(line)
        for length in range(7)
        for line in itertools.product('a,"\n', repeat=length)
    ]
    lines += [",".join(['"a,b"'] * 20_000), '"' + "a" * 100_000]
    expected = {line: reference_split(line) for line in lines}
    assert results(spark, split_fields(F.col("line")), "line string", lines) == expected


def test_different_rows_have_different_digests(spark):
    texts = [None, "", "-", "a", "1:a", "0:", "a-"]
    rows = list(
        itertools.product(
            texts, texts, [None, timestamp_at(), timestamp_at(microseconds=1)]
        )
    )
    digests = results(
        spark,
        F.hex(row_digest("a", "b", "t")),
        "a string, b string, t timestamp_ntz",
        rows,
    )
    assert len(set(digests.values())) == len(rows)


def test_time_arithmetic_ignores_dst_and_floors_results(spark):
    seconds = {
        (timestamp_at(hours=1), timestamp_at(hours=4)): 10_800,
        (timestamp_at(), timestamp_at(hours=2.5)): 9000,
        (timestamp_at(microseconds=1), timestamp_at()): -1,
    }
    duration = whole_seconds(F.col("end") - F.col("start"))
    assert (
        results(spark, duration, "start timestamp_ntz, end timestamp_ntz", seconds)
        == seconds
    )
    periods = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
        datetime(1970, 1, 1): 0,
        datetime(1970, 1, 2): 24,
    }
    assert (
        results(
            spark,
            period_index("time", timedelta(hours=1)),
            "time timestamp_ntz",
            periods,
        )
        == periods
    )
