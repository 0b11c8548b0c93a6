import pytest
from pyspark.sql import functions as F

from roadledger.settings import session_settings
from roadledger.sources import files
from roadledger.sources.batch_tables import AppendTable, KeyedTable
from roadledger.sources.tables import create_small_df
from tests.support.plain_sql import assert_same_rows
from tests.support.work import measured_work

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


def test_append_is_idempotent_per_batch_id(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path / "new"), SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(rows(("a", 1)), batch_id)
    assert table.read().collect() == [("a", 1)] * 2


def test_upsert_replaces_or_deletes_all_rows_for_matching_keys(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    initial_rows = [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)]
    table.upsert(rows(*initial_rows), 0)
    table.upsert(
        rows(("a", 6), ("b", -1), (None, None), ("d", 7), ("d", 8)),
        1,
        removed=F.col("value") < 0,
    )
    assert_same_rows(
        table.read().collect(), [("a", 6), ("c", 4), (None, None), ("d", 7), ("d", 8)]
    )
    assert_same_rows(table.read(before=1).collect(), initial_rows)
    assert table.read(keys_in=rows(("a", 0), ("b", 0))).collect() == [("a", 6)]


def test_failure_before_commit_preserves_last_committed_state(
    spark, rows, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows(("a", 1)), 0)
    with monkeypatch.context() as patch:
        patch.setattr(files, "mark_complete", lambda *_: None)
        table.upsert(rows(("a", 2), ("lost", 2)), 1)
    assert table.read().collect() == [("a", 1)]
    table.upsert(rows(("a", 3)), table.next_batch())
    assert table.read().collect() == [("a", 3)]


def test_compaction_limits_directories_read(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    for batch_id in range(6):
        changes = rows(
            ("latest", batch_id), (f"own {batch_id}", 0), (f"own {batch_id - 2}", None)
        )
        table.upsert(changes, batch_id, removed=F.col("value").isNull())
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 2
    assert_same_rows(
        table.read().collect(), [("latest", 5), ("own 4", 0), ("own 5", 0)]
    )


def test_append_table_limits_directories_read_over_many_batches(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, compact_after=4)
    for batch_id in range(50):
        table.append(rows(("a", batch_id)), batch_id)
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 8
    assert_same_rows(
        table.read().collect(), [("a", batch_id) for batch_id in range(50)]
    )
    assert_same_rows(
        table.read(before=19).collect(), [("a", batch_id) for batch_id in range(19)]
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, rows, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, compact_after=2)
    mark_complete = files.mark_complete
    table.append(rows(("a", 0)), 0)
    with monkeypatch.context() as patch:
        patch.setattr(
            files,
            "mark_complete",
            lambda _, path: path.endswith("since-0") or mark_complete(spark, path),
        )
        table.append(rows(("a", 1)), 1)
    for batch_id in (2, 3):
        assert table.read().count() == batch_id
        table.append(rows(("a", batch_id)), batch_id)
    assert_same_rows(table.read().collect(), [("a", batch_id) for batch_id in range(4)])


def test_key_lookup_scans_small_fraction_of_large_table(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    # Write many small files to simulate the row groups of a large table.
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "5000"}):
        table.upsert(
            spark.range(500_000, 1_000_000).selectExpr(
                "string(id) AS key", "int(id) AS value"
            ),
            0,
        )
    lookup_rows = [(str(n), n) for n in (500_007, 730_000, *range(998_900, 999_100))]
    with measured_work(spark) as metrics:
        assert_same_rows(table.read(keys_in=rows(*lookup_rows)).collect(), lookup_rows)
    assert metrics.rows_read < 500_000 / 10
