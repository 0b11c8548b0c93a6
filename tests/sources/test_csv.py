"""Round-trip tests for CSV and text I/O. The edge-case strings are synthetic."""

import itertools
import re
from dataclasses import replace

import pytest

from roadledger.schemas import CHARGES
from roadledger.sources.csv_folder import (
    InvalidInputError,
    load_csv_folder,
    read_csv_folder,
    read_with_header_fallback,
    write_csv_folder,
)
from roadledger.sources.scratch import stage
from roadledger.sources.sinks import read_csv, write_csv, write_lines
from roadledger.sources.tables import CrashRecords, create_small_df
from tests.support.plain_sql import assert_same_rows
from tests.support.tables import make_df
from tests.support.worked_example import write_example

COLUMNS = ("crash_id", "unit_nbr", "charge")
TEXTS = [
    "".join(chars)
    for length in range(5)
    for chars in itertools.product('a ,"\\\r\n', repeat=length)
]
TEXTS += [
    None,
    "NA",
    "007",
    "#",
    "\tx\t",
    "a\0b",
    "\N{BYTE ORDER MARK}x",
    "é🚗\x85",
    "null",
    "long " * 50_000,
]
ROWS = [(text, text, text) for text in TEXTS] + [
    COLUMNS,
    tuple(name.upper() for name in COLUMNS),
]


@pytest.fixture
def charges(spark):
    return make_df(spark, CHARGES, [dict(zip(COLUMNS, row)) for row in ROWS])


def test_csv_round_trip_preserves_values_except_surrounding_whitespace(
    spark, charges, tmp_path
):
    trim_chars = "".join(map(chr, range(33)))
    write_csv(charges.select(*COLUMNS), str(tmp_path))
    expected = [
        [(text or "").strip(trim_chars) or None for text in row] for row in ROWS
    ]
    assert_same_rows(read_csv(spark, str(tmp_path)).collect(), expected)


def test_part_files_have_headers_and_single_file_write_overwrites_them(spark, tmp_path):
    df = spark.range(9, numPartitions=3)
    write_csv(df, str(tmp_path))
    assert [file.read_text().splitlines()[0] for file in tmp_path.glob("*.csv")] == [
        '"id"'
    ] * 3
    write_csv(df, str(tmp_path), single_file=True)
    assert [len(file.read_text().splitlines()) for file in tmp_path.glob("*.csv")] == [
        10
    ]


def test_empty_text_report_overwrites_previous_output(spark, tmp_path):
    lines = create_small_df(spark, [('Café, "x"',)], "line_text string")
    assert write_lines(lines, str(tmp_path)).collect() == [('Café, "x"',)]
    assert write_lines(lines.limit(0), str(tmp_path)).isEmpty()


def test_csv_folder_round_trip_loses_only_line_breaks_and_empty_strings(
    spark, charges, empty_dir, tmp_path
):
    write_csv_folder(
        replace(CrashRecords.read(spark, empty_dir), charges=charges), str(tmp_path)
    )
    expected = [
        [re.sub("[\r\n]", " ", text or "") or None for text in row] for row in ROWS
    ]
    assert_same_rows(
        read_csv_folder(spark, str(tmp_path)).charges.select(*COLUMNS).collect(),
        expected,
    )


def test_load_deduplicates_only_units(spark, tmp_path):
    records = load_csv_folder(spark, write_example(tmp_path))
    assert (records.units.count(), records.persons.count()) == (10, 9)


def read_and_stage(spark, folder):
    return read_with_header_fallback(
        spark,
        folder,
        lambda records: CrashRecords(*(stage(df) for _, df in records.items())),
    )


@pytest.mark.parametrize("read", [read_csv_folder, read_and_stage])
def test_each_part_file_is_parsed_with_its_own_header(spark, tmp_path, read):
    part_files = {
        "Charges_use.csv": None,
        "Charges_use.csv/north.csv": "CRASH_ID,UNIT_NBR,CHARGE\n1,2,WRONG CRASH_ID GIVEN\n",
        "Charges_use.csv/south [2] 100%.csv": "\ncharge,desk,crash_id,unit_nbr\nSPEEDING,D,3,4\n",
        "Charges_use.csv/east.csv": "\N{BYTE ORDER MARK}UNIT_NBR,CRASH_ID,CHARGE\n6,5,NA\n",
        "Charges_use.csv/west.csv": "",
    }
    charges = read(spark, write_example(tmp_path, part_files)).charges.select(
        *COLUMNS, "desk"
    )
    expected = [
        ("1", "2", "WRONG CRASH_ID GIVEN", None),
        ("3", "4", "SPEEDING", "D"),
        ("5", "6", "NA", None),
    ]
    assert_same_rows(charges.collect(), expected)

    part_files["Charges_use.csv/west.csv"] = "7,8,NO HEADER\n"
    with pytest.raises(
        InvalidInputError, match="Charges_use.csv lacks CRASH_ID, UNIT_NBR, CHARGE"
    ):
        read(spark, write_example(tmp_path, part_files))
