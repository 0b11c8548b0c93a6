"""Tests that larger inputs increase task count rather than task size, without changing results."""

import pytest

from roadledger.catalog import get_all_jobs, get_reference_sql
from roadledger.operators.groups import deduplicate_rows
from roadledger.schemas import UNITS
from roadledger.settings import TASK_INPUT_BYTES, session_settings
from roadledger.sources.scratch import stage
from roadledger.sources.tables import read_table
from tests.support.plain_sql import assert_matches_sql
from tests.support.tables import timestamp_at, vin, write_tables
from tests.support.work import measured_work

JOBS = get_all_jobs()
ROWS = 6000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    keys = [
        {
            "crash_id": str(n // 2),
            "unit_nbr": str(n % 2),
            "report_ts": timestamp_at(minutes=n),
        }
        for n in range(ROWS)
    ]
    units = [
        {
            **key,
            "vin": vin(n),
            "veh_make_id": "ABC"[n % 3],
            "tot_injry_cnt": str(n % 4),
            "death_cnt": "0",
        }
        for n, key in enumerate(keys)
    ]
    return write_tables(
        tmp_path_factory.mktemp("sized"), units=units + units[:100], persons=keys
    )


@pytest.fixture
def small_tasks(spark):
    conf = {
        TASK_INPUT_BYTES.key: "12000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    # With parallelismFirst disabled, AQE would coalesce all rows into one task unless the job sizes its partitions.
    with session_settings(
        spark,
        conf | {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"},
    ):
        yield


@pytest.fixture
def rows_held(spark, data_dir, small_tasks):
    def run_job(job_name):
        with measured_work(spark) as metrics:
            result = stage(JOBS[job_name](spark, data_dir))
        assert_matches_sql(result, get_reference_sql(JOBS[job_name]), data_dir)
        return metrics.rows_held_by_a_task

    return run_job


def test_vehicle_register_limits_rows_per_task(rows_held):
    assert rows_held("vehicle_register") < ROWS / 20


def test_deduplication_limits_rows_per_task(rows_held):
    assert rows_held("casualties_by_damage_level") < ROWS / 10


def test_hot_key_duplicates_are_removed_before_shuffle(spark, as_if_large, tmp_path):
    units = read_table(
        spark, write_tables(tmp_path, units=[{"crash_id": "1"}] * ROWS), UNITS
    )
    with session_settings(spark, {TASK_INPUT_BYTES.key: "100"}), measured_work(
        spark
    ) as metrics:
        assert deduplicate_rows(units, "crash_id").count() == 1
    assert metrics.rows_shuffled < 100


def test_casualty_cube_limits_rows_per_task(rows_held):
    assert rows_held("casualty_cube") < ROWS / 4


def test_column_profile_limits_rows_per_task(rows_held):
    assert rows_held("column_profile") < ROWS / 4


def test_no_task_holds_entire_output_partition(spark, data_dir, small_tasks):
    with measured_work(spark) as metrics:
        counts = [
            row["row_count"]
            for row in JOBS["repartition_by_size"](spark, data_dir).collect()
        ]
    assert (len(counts), sum(counts)) == (6, ROWS)
    assert all(abs(count - ROWS / 6) < 0.05 * ROWS / 6 for count in counts)
    assert metrics.rows_held_by_a_task < ROWS / 10


def test_crash_summary_limits_rows_per_task(rows_held):
    assert rows_held("crash_summary") < ROWS / 4
