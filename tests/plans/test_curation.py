from collections import Counter

from roadledger.catalog import get_reference_sql
from roadledger.plans.warehouse.curation import curated_dataset
from roadledger.schemas import RECORD_TABLES
from roadledger.settings import session_settings
from roadledger.sources.tables import read_table
from tests.support.plain_sql import assert_matches_sql
from tests.support.tables import write_tables
from tests.support.work import measured_work


def test_every_record_is_shuffled_once(spark, tmp_path):
    rows = [{"crash_id": str(n // 100), "unit_nbr": str(n % 100)} for n in range(2000)]
    data_dir = write_tables(
        tmp_path, units=rows, persons=rows, charges=rows, restrictions=rows
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured_work(spark) as metrics:
        audit_rows = curated_dataset(spark, data_dir).collect()
    assert {(row["outcome"], row["row_count"]) for row in audit_rows} == {("kept", 100)}
    # Expect one shuffle for each of the four tables, plus one of the unit keys for each of the three child tables.
    assert metrics.rows_shuffled < 7.1 * len(rows)


def test_duplicate_orphans_are_all_quarantined_with_raw_values(
    spark, either_size, tmp_path
):
    row_counts = {
        ("7", "1", "orphan"): 2001,
        ("07", "1.0", "orphan"): 1000,
        ("07", None, "no_key"): 2,
    }
    persons = [
        {"crash_id": crash, "unit_nbr": unit}
        for crash, unit, _ in Counter(row_counts).elements()
    ]
    data_dir = write_tables(
        tmp_path, units=[{"crash_id": "1", "unit_nbr": "1"}], persons=persons
    )
    audit_df = curated_dataset(spark, data_dir, str(tmp_path)).where(
        "table_name = 'persons'"
    )
    assert sorted(row[1:] for row in audit_df.collect()) == [
        ("7", "no_key", 2),
        ("7", "orphan", 3001),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / "persons.parquet"))
    assert (
        Counter(
            map(
                tuple, quarantine_df.select("crash_id", "unit_nbr", "outcome").collect()
            )
        )
        == row_counts
    )


def test_rejected_records_and_unit_keys_require_no_extra_scans(spark, tmp_path):
    rows = [{"crash_id": str(n // 100), "unit_nbr": str(n % 100)} for n in range(2000)]
    child_rows = [*rows, {"crash_id": "1"}, {"crash_id": "99", "unit_nbr": "1"}]
    data_dir = write_tables(
        tmp_path,
        units=rows,
        persons=child_rows,
        charges=child_rows,
        restrictions=child_rows,
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured_work(spark) as metrics:
        curated_dataset(spark, data_dir)
    # Expect three scans per table (clean, write, count), two for spelling variants and two of units, one per key type.
    assert metrics.rows_read < (4 * 3 + 2 + 2 + 0.1) * len(rows)


def test_null_key_records_are_distributed_across_tasks(spark, tmp_path):
    charges = [{"charge": str(n)} for n in range(2000)]
    data_dir = write_tables(
        tmp_path, units=[{"crash_id": "1", "unit_nbr": "1"}], charges=charges
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Read each file in its own task, so the quarantine has one file per task that joined records to units.
        "spark.sql.files.openCostInBytes": "1g",
    }
    with session_settings(spark, conf):
        curated_dataset(spark, data_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / "charges.parquet"))
    rows_per_task = [
        row["count"]
        for row in quarantine_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == len(charges)
    assert max(rows_per_task) < len(charges) / 4


def test_dirty_records_are_curated_or_quarantined_with_all_columns(
    spark, either_size, tmp_path
):
    # Synthetic records with null, empty and non-canonical keys, and null text values.
    matched_counts = {
        ("1", "1", None): 2,
        (" 01", "1.0", None): 1,
        ("1", "1", ""): 1,
        (" ", "", "A"): 1,
    }
    rejected_counts = {
        (None, None, None, "no_key"): 1500,
        (None, "01", "A", "no_key"): 2,
        (None, "1", "A", "no_key"): 1,
        ("01", None, "A", "no_key"): 1,
        ("1", "", None, "orphan"): 2,
    }
    raw_rows = [
        *Counter(matched_counts).elements(),
        *Counter(rejected_counts).elements(),
    ]
    data_dir = write_tables(
        tmp_path,
        units=[{"crash_id": "1", "unit_nbr": "1"}, {"crash_id": "", "unit_nbr": ""}]
        * 2,
        charges=[
            dict(zip(("crash_id", "unit_nbr", "charge"), row)) for row in raw_rows
        ],
        damages=[{}, {}],
    )
    assert_matches_sql(
        curated_dataset(spark, data_dir, str(tmp_path)),
        get_reference_sql(curated_dataset),
        data_dir,
    )

    expected = {
        ("curated", "units"): {("1", "1", *[None] * 14): 1, ("", "", *[None] * 14): 1},
        ("curated", "charges"): {
            ("1", "1", None, None): 1,
            ("1", "1", "", None): 1,
            ("", "", "A", None): 1,
        },
        ("quarantine", "charges"): {
            (*row[:3], None, row[3]): count for row, count in rejected_counts.items()
        },
        ("quarantine", "damages"): {(None, None, None, "no_key"): 2},
    }
    for table in RECORD_TABLES:
        for folder, columns in (
            ("curated", table.columns),
            ("quarantine", [*table.columns, "outcome"]),
        ):
            output_df = read_table(spark, str(tmp_path / folder), table)
            assert output_df.columns == columns
            assert Counter(map(tuple, output_df.collect())) == expected.get(
                (folder, table.name), {}
            )
