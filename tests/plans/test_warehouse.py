"""Tests for warehouse table layout and rerun behaviour."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from roadledger.plans.analysis.casualties import crash_casualty_ranking
from roadledger.plans.warehouse.filings import latest_units_table, upsert_filings
from roadledger.plans.warehouse.monthly_totals import (
    upsert_monthly_totals,
    monthly_totals_table,
    rank_at_month_ends,
)
from roadledger.plans.warehouse.pieces import (
    compute_partition_count,
    repartition_by_size,
)
from roadledger.plans.warehouse.typed import typed_units_table
from roadledger.schemas import UNITS
from roadledger.settings import MIB, session_settings
from roadledger.sources import files
from tests.support.plain_sql import assert_same_rows, run_sql
from tests.support.tables import timestamp_at, make_df, write_file, write_tables

UNIT = {"crash_id": "1", "unit_nbr": "1", "tot_injry_cnt": "1", "death_cnt": "0"}


def test_rerun_overwrites_typed_and_quarantine_tables(spark, tmp_path):
    first_load = [
        {**UNIT, "crash_ts": timestamp_at(days=40)},
        {**UNIT, "unit_nbr": None},
    ]
    second_load = [
        {**UNIT, "crash_ts": timestamp_at()},
        UNIT,
        {**UNIT, "death_cnt": "two"},
    ]
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for units in (first_load, second_load):
            typed_units_table(
                spark, write_tables(tmp_path / "in", units=units), str(tmp_path)
            )
    partitions = {
        path.name for path in (tmp_path / "typed_units").glob("crash_month=*")
    }
    assert partitions == {
        "crash_month=2022-03-01",
        "crash_month=__HIVE_DEFAULT_PARTITION__",
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantined_units"))
    assert quarantine_df.columns == [*UNITS.columns, "reject_reason"]
    assert quarantine_df.select("death_cnt", "reject_reason").collect() == [
        ("two", "bad_count")
    ]


def test_upsert_replaces_filing_only_when_newer(spark, tmp_path):
    table = latest_units_table(spark, str(tmp_path))

    def upsert(*filings):
        rows = [
            {**UNIT, "unit_nbr": unit_nbr, "report_ts": ts, "vin": vin}
            for unit_nbr, ts, vin in filings
        ]
        upsert_filings(table, make_df(spark, UNITS, rows))
        return dict(table.read().select("unit_nbr", "vin").collect())

    assert upsert(("1", timestamp_at(days=2), "A"), ("2", None, "B")) == {
        "1": "A",
        "2": "B",
    }
    batch = [
        ("1", timestamp_at(days=1), "LATE"),
        ("2", timestamp_at(), None),
        ("01", timestamp_at(), "C"),
        (None, timestamp_at(), "D"),
    ]
    assert upsert(*batch) == upsert(*batch) == {"1": "A", "2": None, "01": "C"}
    assert [
        pq.read_table(batch_dir).num_rows for batch_dir in sorted(tmp_path.iterdir())
    ] == [2, 2, 0]


def test_reloading_month_replaces_its_totals(spark, tmp_path):
    table = monthly_totals_table(spark, str(tmp_path))

    def load(*filings):
        upsert_monthly_totals(
            table,
            make_df(
                spark,
                UNITS,
                [
                    {**UNIT, "veh_make_id": make, "report_ts": ts}
                    for make, ts in filings
                ],
            ),
        )

    load(("A", timestamp_at()), ("WITHDRAWN", timestamp_at()))
    load(("B", timestamp_at(days=60)), ("B", timestamp_at(days=61)))
    load(("A", timestamp_at()), ("A", timestamp_at()))
    march, may = date(2022, 3, 1), date(2022, 5, 1)
    ranks = rank_at_month_ends(table.read(), first=1)
    assert_same_rows(
        ranks.collect(), [(march, "A", 1, 1), (may, "B", 2, 1), (may, "A", 1, 2)]
    )


@pytest.mark.parametrize(
    ("mebibytes", "pieces"),
    [(0, 6), (832, 6), (833, 7), (960, 8), (100 * 2**20, 819_200)],
)
def test_partition_count_scales_with_input_size(mebibytes, pieces):
    assert compute_partition_count(mebibytes * MIB) == pieces


def test_total_size_counts_only_data_files(spark, tmp_path):
    for name in ("a.parquet", "month=1/b.parquet", "_temporary/c.parquet"):
        write_file(tmp_path / name, UNITS, [UNIT])
    size = (tmp_path / "a.parquet").stat().st_size
    assert [
        files.total_size(spark, str(path))
        for path in (tmp_path, tmp_path / "a.parquet")
    ] == [2 * size, size]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_partitions_are_balanced_and_contain_all_distinct_rows(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    distinct_rows = run_sql(data_dir, "SELECT DISTINCT * FROM units")
    partition_ids, counts, totals = zip(
        *sorted(repartition_by_size(spark, data_dir, str(tmp_path)).collect())
    )
    assert partition_ids == tuple(range(6))
    assert set(totals) == {sum(counts)} == {len(distinct_rows)}
    assert max(counts) - min(counts) <= 8
    stored_df = spark.read.schema(UNITS.schema).parquet(str(tmp_path / "unit_pieces"))
    assert_same_rows(stored_df.select(*UNITS.columns).collect(), distinct_rows)


def test_crash_ranking_is_sorted_across_part_files(spark, sample_dir, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        crash_casualty_ranking(spark, sample_dir, str(tmp_path))
    part_files = sorted((tmp_path / "crash_ranking").glob("*.parquet"))
    positions = [
        position
        for file in part_files
        for position in pq.read_table(file)["list_position"].to_pylist()
    ]
    assert len(part_files) > 1
    assert positions == list(range(1, len(positions) + 1))
