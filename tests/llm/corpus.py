"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.sources.tables import create_small_df

SCHEMAS = {
    "documents": dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    ),
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "  Leading and trailing  ",
    "It's 12:30, isn't it?\r\nYes --- it's\u00a0late.\u2003 \n\n  Go!",
    "Größe ÉTÉ İstanbul ǅ 日本語のテキスト 😀👩‍👩‍👧 \u0085 \u3000 é\u0301 à \n b",
    "nul\x00byte \x1f unit \x0b tab \x7f",
    "a <|endoftext|> b  <|endoftext|>\n<s> </s> <0x0A> <unk>",
    "x" * 30_000,
    " " * 70 + "wide" + " " * 33 + "gaps" + "\n" * 5,
]

# Names that collide with the operators' intermediate and output columns.
_CLASHING_COLUMNS = "row key id doc low size tie held group payload lines dropped kept count label _salt _slices a.b".split()
_SYLLABLES = "ba do fi gu ke lo mi nu pa re si tu ve wo xa zy".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in _CLASHING_COLUMNS}
        | {"tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def assert_passed_through(result: DataFrame, replaced: Sequence[str] = ()) -> None:
    """Assert that each column added by ``with_clashing_columns`` appears once and is unchanged, unless ``replaced``."""
    assert len(set(result.columns)) == len(result.columns)
    row = result.first().asDict()
    assert row["tags"] == {"k": 1}
    assert all(row[name] == name for name in _CLASHING_COLUMNS if name not in replaced)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty and omitted trailing columns are null."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.pop(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), data_dir / f"{name}.parquet"
        )
    assert not tables
    return str(data_dir)
