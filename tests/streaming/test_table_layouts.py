"""Streaming results must match the batch results across table layouts and incremental loads."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadledger.catalog import get_all_jobs, get_reference_sql
from roadledger.schemas import CSV_LINES, RECORD_TABLES, RESTRICTIONS, UNITS
from roadledger.streaming import alerts, intake, totals
from tests.support.odd_rows import make_edge_case_tables
from tests.support.plain_sql import assert_matches_sql
from tests.support.tables import write_file, write_part, write_tables

STREAMS = {
    name: job
    for name, job in get_all_jobs().items()
    if job.__module__.startswith("roadledger.streaming")
}
TABLES = make_edge_case_tables(seed=2)
PARTITIONED_BY = {"units": "veh_lic_state_id", "persons": "prsn_gndr_id"}


def grow_file_by_file(spark, job, folder: Path) -> None:
    static_tables = (
        (UNITS, RESTRICTIONS) if job is alerts.stream_speeding_alerts else ()
    )
    for table in static_tables:
        write_file(
            folder / "tables" / f"{table.name}.parquet" / "whole.parquet",
            table,
            TABLES[table.name],
        )
    for part in range(3):
        data_dir = write_part(
            folder / "tables",
            TABLES | {table.name: [] for table in static_tables},
            part,
        )
        assert_matches_sql(
            job(spark, data_dir, str(folder / "out")), get_reference_sql(job), data_dir
        )


def add_desk_column(path: Path) -> None:
    table = pq.read_table(path)
    pq.write_table(
        table.append_column(
            "desk", pa.array([[7, 8, None][n % 3] for n in range(len(table))])
        ),
        path,
    )


def partition_and_add_a_column(spark, job, folder: Path) -> None:
    unpartitioned_dir = Path(write_tables(folder / "plain", **TABLES))
    add_desk_column(unpartitioned_dir / "units.parquet")
    for table in (*RECORD_TABLES, CSV_LINES):
        name = f"{table.name}.parquet"
        if table.name in PARTITIONED_BY:
            df = spark.read.parquet(str(unpartitioned_dir / name))
            df.write.parquet(str(folder / name), partitionBy=PARTITIONED_BY[table.name])
            # Partition paths cannot distinguish empty strings from nulls, so base the expected result on the stored data.
            pq.write_table(
                spark.read.parquet(str(folder / name)).select(*df.columns).toArrow(),
                unpartitioned_dir / name,
            )
        else:
            shutil.copyfile(unpartitioned_dir / name, folder / name)
    assert_matches_sql(
        job(spark, str(folder)), get_reference_sql(job), unpartitioned_dir
    )


@pytest.fixture(scope="module", params=[grow_file_by_file, partition_and_add_a_column])
def checks(request, spark, tmp_path_factory):
    """Check all streaming jobs concurrently, since each is mostly idle on small tables."""

    def run_check(job, folder):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        request.param(session, job, folder)

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_check, job, tmp_path_factory.mktemp(name))
            for name, job in STREAMS.items()
        }


@pytest.mark.parametrize(
    "job", [intake.stream_units_dedup, totals.stream_make_casualty_ranking]
)
def test_handles_column_added_between_runs(spark, tmp_path, job):
    session = spark.newSession()
    tables = {"units": [{"veh_make_id": "A"}] * 6}
    session.conf.set("spark.sql.parquet.mergeSchema", "true")
    job(session, write_part(tmp_path, tables, 0, parts=2), str(tmp_path / "out"))
    add_desk_column(
        Path(write_part(tmp_path, tables, 1, parts=2))
        / "units.parquet"
        / "part-1.parquet"
    )
    rows = job(session, str(tmp_path), str(tmp_path / "out")).collect()
    assert sum(row.asDict().get("unit_rows", 1) for row in rows) == 3
