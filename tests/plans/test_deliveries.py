"""Test CSV delivery processing against hand-computed results. The malformed lines are synthetic."""

from roadledger.plans.deliveries.headlines import delivery_headline_counts
from roadledger.plans.deliveries.parsing import DeliveredFiles, scan_files
from roadledger.plans.deliveries.validation import validate_deliveries
from roadledger.schemas import CHARGES, CSV_LINES
from tests.support.plain_sql import assert_same_rows
from tests.support.tables import (
    make_delivery_rows,
    make_df,
    header_only_files,
    write_tables,
)
from tests.support.worked_example import FILES


def test_each_file_is_parsed_with_its_own_header(spark):
    lines_by_delivery = {
        1: [
            "  ",
            '\N{BYTE ORDER MARK}"charge",crash_id,CHARGE',
            '" A, B",1,x',
            "",
            "NA",
            ",2,x,y",
            '"A""B",3,x',
        ],
        2: ["CRASH_ID,DESK", "4,x", "CRASH_ID,DESK"],
        3: ['CRASH_ID,"CHARGE', "5,A"],
    }
    rows = [
        row
        for delivery_id, lines in lines_by_delivery.items()
        for row in make_delivery_rows(delivery_id, {CHARGES.file_name: lines})
    ]
    assert_same_rows(
        scan_files(
            make_df(spark, CSV_LINES, rows[::-1]), CHARGES, ["crash_id", "charge"]
        ).collect(),
        [
            (1, 3, "ok", "1", " A, B"),
            (1, 5, "short", None, "NA"),
            (1, 6, "long", "2", None),
            (1, 7, "bad_quotes", None, None),
            (2, 2, "ok", "4", None),
            (2, 3, "ok", "CRASH_ID", None),
            (3, 2, "bad_quotes", None, None),
        ],
    )


def test_validation_reports_rejection_reasons_without_failing_other_deliveries(spark):
    invalid_files = {
        **header_only_files(),
        "Charges_use.csv": ["crash_id", "1", "1,2"],
        "Restrict_use.csv": [" "],
    }
    invalid_files["damages_use.csv"] = invalid_files.pop("Damages_use.csv")
    lines_df = make_df(
        spark,
        CSV_LINES,
        make_delivery_rows(1, invalid_files)
        + make_delivery_rows(2, header_only_files()),
    )
    assert_same_rows(
        validate_deliveries(DeliveredFiles.of(lines_df)).collect(),
        [
            (1, "Primary_Person_use.csv", True, "", 0, 0, False),
            (1, "Units_use.csv", True, "", 0, 0, False),
            (1, "Damages_use.csv", False, "CRASH_ID", 0, 0, False),
            (
                1,
                "Restrict_use.csv",
                True,
                "CRASH_ID,DRVR_LIC_RESTRIC_ID,UNIT_NBR",
                0,
                0,
                False,
            ),
            (1, "Charges_use.csv", True, "CHARGE,UNIT_NBR", 2, 1, False),
            *((2, name, True, "", 0, 0, True) for name in header_only_files()),
        ],
    )


def test_counts_are_per_delivery_and_malformed_lines_are_quarantined(spark, tmp_path):
    example_files = {name: text.splitlines() for name, text in FILES.items()}
    malformed_delivery = {
        **example_files,
        "Damages_use.csv": ["CRASH_ID,NOTE", '5,"FENCE'],
    }
    lines = (
        make_delivery_rows(1, example_files)
        + make_delivery_rows(2, malformed_delivery)
        + make_delivery_rows(3, header_only_files())
    )
    lines += make_delivery_rows(4, {**example_files, "Charges_use.csv": ["CRASH_ID"]})
    counts_df = delivery_headline_counts(
        spark, write_tables(tmp_path, csv_lines=lines), str(tmp_path / "out")
    )
    assert_same_rows(counts_df.collect(), [(1, 2, 2, 2), (2, 2, 2, 3), (3, 0, 0, 0)])
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "unreadable_lines"))
    assert quarantine_df.collect() == [(2, "Damages_use.csv", 2, '5,"FENCE')]
