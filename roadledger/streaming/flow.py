"""Structured Streaming helpers for running checkpointed queries, reading file sources and deduplicating."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadledger.schemas import Table
from roadledger.settings import session_defaults
from roadledger.sources import files
from roadledger.sources.scratch import scratch_scope

# State store defaults, unless overridden by the session: keep state on disk in RocksDB, checkpoint only each batch's
# changelog, and skip the read before each write that is only needed for the row count in progress metrics.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CLOCK_TICK_SECONDS = 0.002


@dataclass(frozen=True)
class StreamingPipeline:
    """A streaming DataFrame with functions to write each micro-batch and read the output.

    The checkpoint is stored next to ``path``, so restarting the same pipeline resumes it. Spark may then replay the
    last batch, which the sink tables detect by its batch ID.
    """

    rows: DataFrame
    write: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    path: str
    output_mode: str = "update"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write_batch)
            .option("checkpointLocation", f"{self.path}.checkpoint")
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with session_defaults(self.rows.sparkSession, _STATE_DEFAULTS):
            return writer.start()

    def drain(self) -> DataFrame:
        """Process all available input and return the stored output."""
        self.start().awaitTermination()
        return self.read()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.time()
        with scratch_scope(batch_df.sparkSession):
            self.write(batch_df, batch_id)
        # ``deduplicate_stream`` needs strictly increasing batch timestamps, even if the clock was just set back.
        time.sleep(max(start_time + _CLOCK_TICK_SECONDS - time.time(), 0))


def watch_folder(
    spark: SparkSession,
    path: str,
    table: Table,
    files_per_batch: int | None = None,
    *,
    recursive: bool = False,
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream with the table's declared schema.

    Subdirectories named ``column=value`` supply partition columns. With ``recursive`` (e.g. for a landing directory
    with one subdirectory per delivery), all subdirectories are read and partition discovery is disabled. A single file
    is streamed as one batch.
    """
    # With the default maxFileAge, Spark would skip files moved in with a modification time more than a week old.
    reader = spark.readStream.schema(table.schema).options(
        recursiveFileLookup=recursive, maxFileAge="36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark's file source rejects a path to a single file, but accepts a glob that matches only that file.
    source = f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    return reader.parquet(source).select(*table.columns)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation combines them before
    the shuffle. ``current_timestamp`` is fixed per batch, so a row is new if its min and max batch times are equal.
    """
    return (
        stream.select(
            F.struct(*stream.columns).alias("row"),
            F.current_timestamp().alias("batch_time"),
        )
        .groupBy("row")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .select("row.*")
    )
