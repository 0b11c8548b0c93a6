import itertools
import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from roadledger.llm import jobs
from roadledger.llm.sharding import shard_by_bytes, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    random_prose,
    read_rows,
    with_clashing_columns,
)


def assert_contiguous(rows, n_shards):
    for shard in range(n_shards):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert {row.shard for row in rows} <= set(range(n_shards))


def assert_balanced(rows, n_shards, tolerance=0.002):
    sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(n_shards)
    ]
    max_deviation = max(
        tolerance * sum(sizes) / n_shards, max(row.size for row in rows) / 2
    )
    for count, cumulative_size in enumerate(itertools.accumulate(sizes), 1):
        assert abs(cumulative_size - sum(sizes) * count / n_shards) <= max_deviation


def test_job_assigns_all_documents_to_balanced_shards(spark, sample_dir):
    rows = jobs.document_shards(spark, sample_dir).collect()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts
    )
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert_contiguous(rows, 24)
    assert_balanced(rows, 24)


def test_splits_only_hot_keys_and_is_independent_of_input_order(spark):
    rng = random.Random(1)
    texts = (
        [random_prose(rng, rng.randint(1, 30)) for _ in range(1500)] * 2
        + [random_prose(rng, 20)] * 2000
        + ["y" * 900]
    )
    input_rows = list(enumerate(texts))
    rows = shard_by_bytes(documents(spark, input_rows), 10).collect()
    assert_contiguous(rows, 10)
    assert_balanced(rows, 10)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[3000]
    ]
    assert sorted(rows) == sorted(
        shard_by_bytes(documents(spark, input_rows[::-1]).repartition(5), 10).collect()
    )


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_assigns_slots_to_all_edge_case_rows(spark, shards):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "a"),
        *[(1, "repeated")] * 5,
    ]
    sharded_df = shard_by_bytes(
        with_clashing_columns(documents(spark, input_rows)), shards
    )
    assert_passed_through(sharded_df, replaced=["size"])
    rows = sharded_df.collect()
    assert len(rows) == len(input_rows) and all(
        row.size == len((row.text or "").encode()) + 8 for row in rows
    )
    assert_contiguous(rows, shards)


def test_shards_with_single_shuffle_and_writes_sorted_files(spark, tmp_path, capsys):
    sharded_df = shard_by_bytes(
        spark.range(3000).selectExpr("id AS doc_id", "string(id % 1700) AS text"), 2
    )
    sharded_df.explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(2):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for part_file in part_files
            for slot in pq.ParquetFile(part_file).read()["slot"].to_pylist()
        ]
        assert len(part_files) > 2 and slots == list(range(len(slots)))
