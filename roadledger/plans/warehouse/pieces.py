"""Rewrite a table into balanced partitions, with the partition count based on the source size."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import sum_or_zero
from roadledger.operators.groups import distinct_rows
from roadledger.schemas import UNITS
from roadledger.settings import MIB, session_settings
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import read_table, table_path

TARGET_PARTITION_BYTES = 128 * MIB
MIN_PARTITIONS = 6


def compute_partition_count(
    source_bytes: int,
    target_bytes: int = TARGET_PARTITION_BYTES,
    min_partitions: int = MIN_PARTITIONS,
) -> int:
    """Return ``source_bytes / target_bytes`` rounded half to even, with a lower bound of ``min_partitions``."""
    return max(round(Fraction(source_bytes, target_bytes)), min_partitions)


def write_balanced_partitions(
    df: DataFrame, path: str, num_partitions: int
) -> DataFrame:
    """Write ``df`` with round-robin partitioning to avoid key skew, and return the row count of each partition."""
    partitioned_df = df.repartition(num_partitions).withColumn(
        "piece_no", F.spark_partition_id()
    )
    # Each task writes one partition. Allowing a second concurrent writer lets Spark skip the sort before the write.
    with session_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "2"}
    ):
        stored_df = write_table(partitioned_df, path, partition_by=["piece_no"])
    counts = stored_df.groupBy("piece_no").agg(F.count("*").alias("row_count"))
    partition_ids = df.sparkSession.range(num_partitions).select(
        F.col("id").cast("int").alias("piece_no")
    )
    total = counts.agg(sum_or_zero("row_count")).scalar()
    return (
        partition_ids.join(counts, "piece_no", "left")
        .fillna(0, ["row_count"])
        .withColumn("total_rows", total)
    )


@job
def repartition_by_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate units and write them as balanced partitions, about one per 128 MiB of source files."""
    num_partitions = compute_partition_count(
        files.total_size(spark, table_path(data_dir, UNITS))
    )
    path = files.join(resolve_output_folder(spark, output_dir), "unit_pieces")
    return write_balanced_partitions(
        distinct_rows(read_table(spark, data_dir, UNITS)), path, num_partitions
    )
