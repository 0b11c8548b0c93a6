"""Partition sizing: scale the partition count with the input to keep per-task memory bounded.

Spark sizes tasks by compressed bytes and by the number of cores. An aggregate with nearly as many groups as rows needs
many times those bytes in memory.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame

from roadledger import settings
from roadledger.sources import files

_MAX_PARTITIONS = 20_000
_UNKNOWN_SIZE = 2**63 - 1
_PARTITION_SIZE_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def estimate_num_partitions(*tables: DataFrame, weight: float = 1) -> int | None:
    """Estimate a partition count from input file sizes. Return None if Spark's default is enough or there are no files.

    ``weight`` is the step's memory requirement, as a multiple of the memory needed to hold each row once.
    """
    spark = tables[0].sparkSession
    input_bytes = sum(files.input_size(df) or 0 for df in tables)
    num_partitions = math.ceil(
        input_bytes * weight / settings.TASK_INPUT_BYTES.get(spark)
    )
    shuffle_partitions = settings.SHUFFLE_PARTITIONS.get(spark)
    if input_bytes >= _UNKNOWN_SIZE or num_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return min(num_partitions, max(_MAX_PARTITIONS, shuffle_partitions))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], weight: float = 1
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the input size."""
    num_partitions = estimate_num_partitions(df, weight=weight)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def limit_partition_size(
    *tables: DataFrame, weight: float = 1
) -> AbstractContextManager[None]:
    """Return a context manager that limits partition size for the whole session, based on the size of ``tables``.

    Use this for aggregates that must combine hot keys before the shuffle, which ``repartition_by_keys`` would prevent.
    """
    num_partitions = estimate_num_partitions(*tables, weight=weight)
    if not num_partitions:
        return nullcontext()
    spark = tables[0].sparkSession
    max_bytes = math.ceil(settings.TASK_INPUT_BYTES.get(spark) / weight)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: min(max_bytes, parse_bytes(spark.conf.get(key)))
        for key in _PARTITION_SIZE_CONF_KEYS
    }
    overrides[settings.SHUFFLE_PARTITIONS.key] = max(
        num_partitions, settings.SHUFFLE_PARTITIONS.get(spark)
    )
    return settings.session_settings(
        spark, {key: str(value) for key, value in overrides.items()}
    )
