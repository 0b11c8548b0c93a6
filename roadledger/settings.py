"""Tuning settings read from the Spark session (``--conf``). They affect how a job runs, never its results."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1024 * 1024


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count for a hot key. Smaller keys are never split, regardless of their share of the table.
HOT_KEY_ROWS = Setting("spark.roadledger.hotKeyRows", 50_000)

# Inputs up to this size cannot overload a task, so hot key detection is skipped.
SMALL_INPUT_BYTES = Setting("spark.roadledger.smallInputBytes", 8 * MIB)

# Broadcast threshold for a lookup table's measured, uncompressed size. Larger tables are shuffled.
BROADCAST_BYTES = Setting("spark.roadledger.broadcastBytes", 64 * MIB)

# Target input size for a task that holds its rows in memory, where Parquet data expands tenfold or more.
TASK_INPUT_BYTES = Setting("spark.roadledger.taskInputBytes", 8 * MIB)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A stream started in the block keeps the overrides after it exits."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, values: dict[str, str]
) -> AbstractContextManager[None]:
    """Like ``session_settings``, but apply only the keys that are not already set in the session."""
    return session_settings(
        spark, {key: values[key] for key in values if spark.conf.get(key, None) is None}
    )
