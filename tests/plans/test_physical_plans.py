"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from roadledger.plans.analysis.vehicles import vehicle_crash_history
from roadledger.plans.deliveries.parsing import csv_scan
from roadledger.plans.reports import questions
from roadledger.plans.reports.load_account import summarise_load
from roadledger.plans.warehouse.filings import build_unit_history
from roadledger.plans.warehouse.marts import summarise_crashes
from roadledger.settings import SMALL_INPUT_BYTES, session_settings
from roadledger.sources.csv_folder import write_csv_folder
from roadledger.sources.tables import CrashRecords
from tests.support.work import measured_work


@pytest.fixture
def records(spark, sample_dir):
    return CrashRecords.read(spark, sample_dir)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, conf):
        yield explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (hash|range)partitioning", plan))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, records):
    plan = plan_of(questions.count_crashes_with_victim(records.persons))
    assert "EqualTo(prsn_injry_sev_id,KILLED)" in plan
    assert (
        "ReadSchema: struct<crash_id:string,prsn_injry_sev_id:string,prsn_gndr_id:string>"
        in plan
    )


def test_rank_limit_is_applied_before_final_shuffle(plan_of, records):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(questions.rank_makes_by_casualties(records.units)),
    )


def test_units_and_persons_are_each_shuffled_once_for_deduplication_and_join(
    plan_of, records
):
    plan = plan_of(questions.count_people_by_style(records.units, records.persons))
    assert plan.count("Exchange hashpartitioning(crash_id") == 2
    assert count_shuffles(plan) == 3


def test_history_plans_use_single_shuffle(spark, plan_of, records, sample_dir):
    assert count_shuffles(plan_of(build_unit_history(records.units))) == 1
    assert count_shuffles(plan_of(vehicle_crash_history(spark, sample_dir))) == 1


def test_csv_parsing_uses_no_shuffle_or_python_udf(spark, plan_of, sample_dir):
    plan = plan_of(csv_scan(spark, sample_dir))
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


def test_crash_summary_uses_no_join(plan_of, records):
    assert "Join" not in plan_of(summarise_crashes(records))


def test_ethnicity_report_scans_each_table_once_after_hot_key_detection(spark, records):
    with session_settings(spark, {SMALL_INPUT_BYTES.key: "0"}), measured_work(
        spark
    ) as metrics:
        questions.find_top_ethnicities(records.units, records.persons).collect()
    assert metrics.rows_read <= 2 * (records.units.count() + records.persons.count())


def test_speeding_report_scans_units_at_most_twice(spark, records):
    with session_settings(spark, {SMALL_INPUT_BYTES.key: "0"}), measured_work(
        spark
    ) as metrics:
        questions.rank_speeding_makes(
            records.units, records.restrictions, records.charges
        ).collect()
    assert (
        metrics.rows_read
        < 2.1 * records.units.count()
        + records.restrictions.count()
        + records.charges.count()
    )


def test_multi_file_csv_tables_with_matching_headers_are_scanned_once(
    spark, records, tmp_path
):
    write_csv_folder(
        CrashRecords(*(df.repartition(3) for _, df in records.items())), str(tmp_path)
    )
    with measured_work(spark) as metrics:
        summary_df = summarise_load(spark, str(tmp_path))
    assert metrics.rows_read < 1.01 * sum(
        row["file_rows"] for row in summary_df.collect()
    )
