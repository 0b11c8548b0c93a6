import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from roadledger.llm import jobs
from roadledger.llm.plane_files import PlaneReader, PlaneWriter
from roadledger.llm.token_store import read_tokens, write_tokens
from roadledger.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    read_rows,
    with_clashing_columns,
)


def stored(spark, store_dir):
    return sorted(
        read_tokens(spark, str(store_dir)).collect(), key=lambda row: row.start
    )


def test_job_offsets_and_checksums_match_reference_tokenizer(
    spark, sample_dir, byte_bpe
):
    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    encodings = Tokenizer.from_file(str(byte_bpe)).encode_batch(
        [text for _, text in rows], add_special_tokens=False
    )
    expected, offset = [], 0
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert sorted(map(tuple, jobs.token_files(spark, sample_dir).collect())) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_tokens_round_trip_across_blocks_and_files(spark, tmp_path, name):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\u00a0",
        "\u2003",
        "'s",
        "a",
        "é",
        "à",
        "7",
        "!",
        "語",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(rng, 50_000),
        *("".join(rng.choices(fragments, k=12)) for _ in range(2000)),
    ]
    docs_df = with_clashing_columns(
        documents(spark, reversed(list(enumerate(texts, -5))))
    )
    write_tokens(
        docs_df,
        str(tmp_path / "a b"),
        resolve_vocabulary_path(name),
        end_id=2**31 - 1,
        block_ids=1000,
        file_ids=5000,
    )

    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    rows = stored(spark, tmp_path / "a b")
    assert [row.doc_id for row in rows] == list(range(-5, len(texts) - 5))
    for row, text in zip(rows, texts):
        assert row.ids == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2**31 - 1,
        ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]


def test_sorts_null_ids_first_and_preserves_duplicate_rows(spark, tmp_path, byte_bpe):
    write_tokens(
        documents(spark, [(2, "b"), (None, "a"), (2, "b"), (1, None)]),
        str(tmp_path),
        byte_bpe,
    )
    assert [(row.doc_id, row.start) for row in stored(spark, tmp_path)] == [
        (None, 0),
        (1, 2),
        (2, 3),
        (2, 5),
    ]
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark, [(3, "c")]), str(tmp_path), byte_bpe)


def test_special_tokens_can_be_encoded_as_plain_text(spark, tmp_path, byte_bpe):
    write_tokens(
        documents(spark, [(1, "a <|endoftext|>")]),
        str(tmp_path),
        byte_bpe,
        specials_as_text=True,
    )
    assert max(stored(spark, tmp_path)[0].ids) < 50256


def test_ignores_orphan_file_from_failed_attempt(spark, tmp_path, byte_bpe):
    (tmp_path / "part-00000-0000-lost.planes").write_bytes(b"half a file")
    write_tokens(documents(spark, [(1, "a")]), str(tmp_path), byte_bpe)
    assert len(stored(spark, tmp_path)) == 1


def test_range_read_skips_unrelated_blocks_and_detects_corruption():
    ids = np.random.default_rng(0).integers(0, 50_000, 2500)
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, block_ids=1000, level=3)
    writer.add(pa.array([7]), np.array([len(ids)]), ids)
    writer.finish()
    content = bytearray(sink.getvalue())
    # Deliberately corrupt one byte in the first block.
    content[100] ^= 1
    reader = PlaneReader(pa.BufferReader(content))
    assert reader.chunks["n_ids"].to_pylist() == [1000, 1000, 500]
    assert max(reader.chunks["plane_bytes"][0].as_py()[2:]) < 30
    assert reader.read(1990, 2500).tolist() == ids[1990:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(content[:-1]))
