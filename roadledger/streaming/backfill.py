"""Backfill and incrementally update a streaming pipeline's output tables from source table files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadledger import settings
from roadledger.schemas import Table
from roadledger.sources.scratch import resolve_output_folder
from roadledger.sources.tables import table_path
from roadledger.streaming.flow import StreamingPipeline, watch_folder

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    build_pipeline: Callable[..., StreamingPipeline],
    *tables: Table,
    in_one_batch: bool = False,
) -> DataFrame:
    """Run ``build_pipeline(*streams, output_dir)`` over all available data in ``tables`` and return its result.

    Tables are read in place, with at most a third of their files per micro-batch unless ``in_one_batch`` is set.
    Rerunning with the same ``output_dir`` resumes from the checkpoint and processes newly added files.
    """
    is_one_off = output_dir is None
    streams, scan_tasks = [], 0
    for table in tables:
        path = table_path(data_dir, table)
        source_df = spark.read.schema(table.schema).parquet(path)
        files_per_batch = min(
            max(len(source_df.inputFiles()) // MIN_BATCHES, 1), MAX_FILES_PER_BATCH
        )
        streams.append(
            watch_folder(spark, path, table, None if in_one_batch else files_per_batch)
        )
        scan_tasks = max(scan_tasks, source_df.rdd.getNumPartitions())
    pipeline = build_pipeline(*streams, resolve_output_folder(spark, output_dir))

    # Each state partition costs a commit per batch. One-off runs never resume, so cap partitions at the scan task count.
    num_partitions = settings.SHUFFLE_PARTITIONS.get(spark)
    if is_one_off:
        num_partitions = min(num_partitions, max(scan_tasks, 1))
    with settings.session_settings(
        spark, {settings.SHUFFLE_PARTITIONS.key: str(num_partitions)}
    ):
        query = pipeline.start()
    query.awaitTermination()
    return pipeline.read()
