"""Tokenise a corpus into a directory of plane files, ordered by document id, and read it back.

Each task streams its range of documents into uniquely named files. The manifest is written last and lists only files
from successful task attempts, so readers never see partial output from a lost executor.
"""

import itertools
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    lists,
    run_start_mask,
)
from roadledger.llm.plane_files import PlaneReader, PlaneWriter
from roadledger.llm.segments import CHUNK_BYTES
from roadledger.llm.tasks import iter_chunk_slices, map_batches
from roadledger.llm.token_codecs import Codec, create_codec
from roadledger.llm.vocabularies import load_task_tokenizer
from roadledger.sources import files

_MANIFEST = "manifest"
_IDS_PER_READ = 1 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    *,
    end_id: int = 0,
    block_ids: int = 1 << 16,
    file_ids: int = 1 << 28,
    level: int = 3,
    specials_as_text: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id``, and write the token ids in ascending order of ``id_col``.

    Each block holds ``block_ids`` tokens, and a file rolls over once it reaches ``file_ids`` tokens. Special token
    strings in a text are encoded as special tokens unless ``specials_as_text`` is set. ``path`` must not already
    contain a token store, and must be accessible to both Spark and Arrow: a shared filesystem, HDFS, S3 or GCS.

    A null or empty text is stored as just ``end_id``. Null document ids sort first. Rows with duplicate ids are all
    kept, ordered by text hash. An empty input produces an empty store.
    """
    spark = docs.sparkSession
    path = _qualify_path(spark, path)
    broadcast_model = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_dir = _resolve_filesystem(path)
        partition_id = TaskContext.get().partitionId()
        chunks = _encode_chunks(
            batches, _load_codec(broadcast_model.value, specials_as_text), end_id
        )
        for file_index, first_chunk in enumerate(chunks):
            file_name = (
                f"part-{partition_id:05d}-{file_index:04d}-{uuid.uuid4().hex}.planes"
            )
            filesystem.create_dir(base_dir)
            with filesystem.open_output_stream(files.join(base_dir, file_name)) as sink:
                writer = PlaneWriter(sink, block_ids, level)
                for chunk in itertools.chain([first_chunk], chunks):
                    writer.add(*chunk)
                    if writer.n_ids >= file_ids:
                        break
                writer.finish()
            entry = {
                "part": [partition_id],
                "number": [file_index],
                "file": [file_name],
                "first_doc_id": first_chunk[0][:1],
            }
            yield pa.record_batch(
                {**entry, "n_docs": [writer.n_docs], "n_ids": [writer.n_ids]}
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    schema = f"part long, number long, file string, first_doc_id {texts.dtypes[0][1]}, n_docs long, n_ids long"
    written_files = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_partition,
        schema,
    )
    start_offset = F.sum("n_ids").over(Window.orderBy("part", "number")) - F.col(
        "n_ids"
    )
    manifest = written_files.select(
        "file", "first_doc_id", "n_docs", "n_ids", start_offset.alias("start")
    )
    manifest.write.parquet(files.join(path, _MANIFEST))


def read_tokens(spark: SparkSession, path: str, *, packed: bool = False) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array column, or a binary column of little-endian uint32 values if ``packed`` is set.
    """
    path = _qualify_path(spark, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_dir = _resolve_filesystem(path)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(
                files.join(base_dir, entry["file"])
            ) as source:
                yield from _read_document_batches(
                    PlaneReader(source), entry["start"], packed
                )

    manifest = spark.read.parquet(files.join(path, _MANIFEST))
    id_type = dict(manifest.dtypes)["first_doc_id"]
    schema = f"doc_id {id_type}, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        manifest.select("file", "start").repartition(max(manifest.count(), 1)),
        read_files,
        schema,
    )


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], codec: Codec, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES):
            token_ids = codec.encode(batch["text"][chunk_slice])
            offsets = token_ids.offsets.to_numpy()
            # Copy the document ids: the writer retains them, and a slice would keep the whole text batch in memory.
            doc_ids = batch["doc_id"].take(
                np.arange(chunk_slice.start, chunk_slice.stop)
            )
            yield doc_ids, np.diff(offsets) + 1, np.insert(
                token_ids.values.to_numpy(), offsets[1:], end_id
            )


def _read_document_batches(
    reader: PlaneReader, file_start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    doc_ids = reader.documents["doc_id"].combine_chunks()
    offsets = lengths_to_offsets(reader.documents["n_tokens"].to_numpy())
    batch_starts = np.flatnonzero(run_start_mask(offsets[:-1] // _IDS_PER_READ))
    for start, stop in itertools.pairwise([*batch_starts, len(doc_ids)]):
        token_ids = reader.read(offsets[start], offsets[stop])
        local_offsets = offsets[start : stop + 1] - offsets[start]
        doc_tokens = (
            unflatten_bytes(token_ids, 4 * local_offsets).cast(pa.binary())
            if packed
            else lists(token_ids.astype(np.int32), local_offsets)
        )
        global_offsets = file_start + offsets[start:stop]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": global_offsets,
                "n_tokens": np.diff(local_offsets),
                "ids": doc_tokens,
            }
        )


@lru_cache(maxsize=1)
def _load_codec(model: str, specials_as_text: bool) -> Codec:
    tokenizer = load_task_tokenizer(model)
    tokenizer.encode_special_tokens = specials_as_text
    return create_codec(tokenizer)


def _qualify_path(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = files.resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
