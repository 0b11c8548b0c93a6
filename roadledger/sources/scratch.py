"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are read more than once or reused across iterations are materialised there as Parquet. Unlike cached data,
they survive executor loss and give the optimizer accurate size statistics for downstream plans.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadledger.settings import session_settings
from roadledger.sources import files

_MAX_OPEN_FILES = 8

_local_folder_lock = Lock()
_own_folders: set[str] = set()
_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    with _local_folder_lock:
        return Path(_local_folder().name).as_uri()


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return this process's temporary folder, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="roadledger-", ignore_cleanup_errors=True)


def new_folder(spark: SparkSession, label: str) -> str:
    """Allocate a unique scratch path in the shared checkpoint folder."""
    folder = files.join(shared_folder(spark), f"roadledger-{label}-{uuid.uuid4().hex}")
    _own_folders.add(folder)
    _scope.get([]).append(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder allocated by ``new_folder`` in this process. Raises ``ValueError`` for any other path."""
    if folder not in _own_folders:
        raise ValueError(f"{folder} is not a scratch folder of this run")
    fs, hadoop_path = files.resolve(spark, folder)
    fs.delete(hadoop_path, True)
    _own_folders.remove(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block when it exits. DataFrames backed by them become unreadable."""
    created_folders: list[str] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in _own_folders.intersection(created_folders):
            discard(spark, folder)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch folder if it is None."""
    return new_folder(spark, "output") if output_dir is None else str(output_dir)


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back, truncating its lineage.

    Filters on the ``partition_by`` columns benefit from partition pruning. Use columns with a few fixed values, and
    stage partitioned tables inside ``unsorted_writes``.
    """
    return _materialise(df, new_folder(df.sparkSession, "stage"), partition_by)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent file writers so that tasks writing only a few partitions skip the sort."""
    return session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    )


@dataclass(frozen=True)
class StagedTable:
    """A staged table with its row count and any additional metrics."""

    table: DataFrame
    folder: str
    rows: int
    totals: dict[str, Any]

    def discard(self) -> None:
        discard(self.table.sparkSession, self.folder)


def stage_with_metrics(df: DataFrame, **metrics: Column) -> StagedTable:
    """Stage ``df``, computing its row count and the aggregates in ``metrics`` in the same pass."""
    folder = new_folder(df.sparkSession, "stage")
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    staged_df = _materialise(
        df.observe(observation, F.count("*").alias("_rows"), *metric_columns), folder
    )
    metric_values = dict(observation.get)
    return StagedTable(staged_df, folder, metric_values.pop("_rows"), metric_values)


class AppendableStagingTable:
    """A staging table for iterative appends. It is read in a single scan, so appends do not grow the query plan."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parts: list[StagedTable] = []

    def add(self, df: DataFrame, **metrics: Column) -> StagedTable:
        self._parts.append(stage_with_metrics(df, **metrics))
        return self._parts[-1]

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._parts[0].table.schema).parquet(
            *(part.folder for part in self._parts)
        )


def _materialise(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
