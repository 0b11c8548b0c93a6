"""Tests for the batch job that runs all eight reports. All records, including the malformed line, are synthetic."""

from itertools import product

import pytest

from roadledger.plans.reports.suite import read_reports, run_reports
from roadledger.sources.csv_folder import write_csv_folder
from roadledger.sources.tables import CrashRecords
from tests.support.plain_sql import assert_same_rows
from tests.support.report_lines import expected_report_lines
from tests.support.tables import write_tables
from tests.support.work import WorkloadMetrics, measured_work
from tests.support.worked_example import write_example


def run_against_sql(spark, base_dir, **rows_by_table) -> WorkloadMetrics:
    data_dir = write_tables(base_dir, **rows_by_table)
    write_csv_folder(CrashRecords.read(spark, data_dir), str(base_dir / "in"))
    with measured_work(spark) as metrics:
        run_reports(spark, str(base_dir / "in"), str(base_dir / "out"))
    assert_same_rows(
        read_reports(spark, str(base_dir / "out")).collect(),
        expected_report_lines(data_dir),
    )
    return metrics


def make_unit_row(key: dict, style: str | None) -> dict:
    defaults = {
        "veh_make_id": "ACE",
        "veh_color_id": "RED",
        "veh_lic_state_id": "TX",
        "fin_resp_type_id": "FULL",
    }
    return {
        **key,
        **defaults,
        "veh_body_styl_id": style,
        "veh_dmag_scl_1_id": "GRADE 5",
    }


def person(
    key: dict, severity: str | None, gender: str | None, alcohol: str | None
) -> dict:
    return {
        **key,
        "prsn_injry_sev_id": severity,
        "prsn_gndr_id": gender,
        "prsn_alc_rslt_id": alcohol,
        "drvr_zip": "1",
    }


def test_failfast_mode_rejects_malformed_charge_unused_by_reports(spark, tmp_path):
    input_dir = write_example(
        tmp_path / "in",
        {"Charges_use.csv": "CRASH_ID,UNIT_NBR,CHARGE\n1,1,NO COVER,SURPLUS\n"},
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_reports(spark, input_dir, str(tmp_path / "out"), mode="FAILFAST")
    assert not (tmp_path / "out").exists()
