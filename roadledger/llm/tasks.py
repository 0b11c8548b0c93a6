"""Helpers for running this package's vectorised code in Spark tasks, on Arrow batches of bounded size."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import roadledger
from roadledger.sources import files
from roadledger.sources.scratch import shared_folder

# Vectorised code needs tens of bytes of memory per byte of text, and is fastest when its arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD = 64

_ship_lock = Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of texts or lists totalling about ``chunk_size`` bytes or elements. A value is never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(
        lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    )
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            int(np.searchsorted(end_offsets, start_offset + chunk_size, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    run_size: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to bounded chunks of one column. No other column leaves the JVM."""
    _ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk_slice in iter_chunk_slices(values, run_size):
                yield func(values[chunk_slice])

    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first making this package available on the executors."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per SparkContext. If it was loaded from an archive, Spark already has."""
    package_dir = Path(roadledger.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        # The archive must outlive any scratch scope, since executors that start later also fetch it.
        path = files.join(shared_folder(spark), f"roadledger-{uuid.uuid4().hex}.zip")
        files.write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
