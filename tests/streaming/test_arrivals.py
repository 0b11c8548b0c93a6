"""Tests for streaming output tables as input files arrive incrementally."""

import os
import uuid

import pytest

from roadledger.schemas import CHARGES, CSV_LINES, DAMAGES, PERSONS, UNITS
from roadledger.streaming import alerts, intake, sessions
from roadledger.streaming.flow import watch_folder
from tests.support.plain_sql import assert_same_rows
from tests.support.tables import (
    timestamp_at,
    make_delivery_rows,
    header_only_files,
    write_file,
)

DAMAGED_INSURED_CAR = {
    "veh_body_styl_id": "CAR",
    "fin_resp_type_id": "FULL COVER",
    "veh_dmag_scl_1_id": "GRADE 9",
}


@pytest.fixture
def arrive(tmp_path):
    def write_input_file(table, *rows):
        path = tmp_path / f"{table.name}.parquet" / f"{uuid.uuid4()}.parquet"
        write_file(path, table, rows)
        return path

    return write_input_file


@pytest.fixture
def stream(spark, tmp_path):
    def read_stream(table):
        input_dir = tmp_path / f"{table.name}.parquet"
        input_dir.mkdir(exist_ok=True)
        return watch_folder(spark, str(input_dir), table)

    return read_stream


def test_damage_record_permanently_removes_crash_from_watchlist(
    arrive, stream, tmp_path
):
    flow = alerts.watch_crashes_without_damage(
        stream(UNITS), stream(DAMAGES), str(tmp_path)
    )
    arrive(
        UNITS,
        {**DAMAGED_INSURED_CAR, "crash_id": "1"},
        {**DAMAGED_INSURED_CAR, "report_ts": timestamp_at(days=9)},
    )
    arrive(DAMAGES, {"crash_id": "2"})
    assert_same_rows(
        flow.drain().collect(), [("1", None), (None, timestamp_at(days=9))]
    )
    arrive(DAMAGES, {"crash_id": "1"}, {"crash_id": None})
    assert flow.drain().collect() == [(None, timestamp_at(days=9))]
    arrive(
        UNITS,
        {**DAMAGED_INSURED_CAR, "crash_id": "1"},
        {**DAMAGED_INSURED_CAR, "crash_id": "2"},
        {**DAMAGED_INSURED_CAR, "report_ts": timestamp_at(days=-900)},
    )
    assert flow.drain().collect() == [(None, timestamp_at(days=-900))]


def test_late_filing_merges_adjacent_sessions(arrive, stream, tmp_path):
    flow = sessions.track_filing_sessions(
        stream(UNITS), stream(PERSONS), stream(CHARGES), str(tmp_path)
    )
    arrive(
        UNITS,
        *(
            {"crash_id": "1", "report_ts": timestamp_at(days=day)}
            for day in (0, 14, 400)
        ),
    )
    assert flow.drain().count() == 3
    arrive(CHARGES, {"crash_id": "1", "report_ts": timestamp_at(days=7)})
    expected = [
        ("1", timestamp_at(), timestamp_at(days=14), 3, 1),
        ("1", timestamp_at(days=400), timestamp_at(days=400), 1, 0),
    ]
    assert_same_rows(flow.drain().collect(), expected)


def test_ingests_only_valid_deliveries_exactly_once_with_all_columns(
    spark, arrive, stream, tmp_path
):
    csv_files = {
        **header_only_files(),
        CHARGES.file_name: [
            "DESK,CHARGE,UNIT_NBR,CRASH_ID",
            "7,SPEEDING,1,5",
            '7,"OPEN,1,5',
        ],
    }
    arrive(
        CSV_LINES,
        *make_delivery_rows(1, csv_files),
        *make_delivery_rows(2, {CHARGES.file_name: csv_files[CHARGES.file_name]}),
    )
    flow = intake.ingest_deliveries(stream(CSV_LINES), str(tmp_path))
    assert {row["delivery_id"] for row in flow.drain().collect()} == {1}
    store = intake.DeliveryStore(spark, flow.path)
    assert store.records["charges"].read().collect() == [
        (1, "5", "1", "SPEEDING", None, [("DESK", "7")])
    ]
    assert store.quarantine.read().collect() == [
        (1, CHARGES.file_name, 3, '7,"OPEN,1,5')
    ]

    arrive(
        CSV_LINES, *make_delivery_rows(1, csv_files), *make_delivery_rows(2, csv_files)
    )
    charges = [
        row for row in flow.drain().collect() if row["file_name"] == CHARGES.file_name
    ]
    assert_same_rows(
        charges, [(1, CHARGES.file_name, 1, 1, 1), (2, CHARGES.file_name, 1, 1, 1)]
    )


def test_multi_file_table_streams_in_place_and_picks_up_new_files(
    spark, arrive, tmp_path
):
    for crash_id in "1213":
        arrive(UNITS, {"crash_id": crash_id})
    output_dir = tmp_path / "out"
    assert intake.stream_units_dedup(spark, str(tmp_path), str(output_dir)).count() == 3
    old_mtime = timestamp_at().timestamp()
    os.utime(
        arrive(UNITS, {"crash_id": "2"}, {"crash_id": "4"}), (old_mtime, old_mtime)
    )
    assert intake.stream_units_dedup(spark, str(tmp_path), str(output_dir)).count() == 4
    assert len(list((output_dir / "distinct_units").iterdir())) == 5
    assert not (output_dir / "backfill").exists()


def test_running_flow_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, arrive, stream, tmp_path
):
    original_conf = spark.conf.getAll
    arrive(UNITS, DAMAGED_INSURED_CAR, DAMAGED_INSURED_CAR)
    flow = intake.keep_distinct_units(stream(UNITS), str(tmp_path))
    query = flow.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert flow.read().count() == 1
        assert "rocksdb" in query.recentProgress[0].json
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
