"""Streaming ingestion: load CSV deliveries into the five record tables and deduplicate unit filings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadledger.catalog import job
from roadledger.concurrency import run_concurrently
from roadledger.functions.aggregates import any_true
from roadledger.operators.groups import union_by_name
from roadledger.plans.deliveries.parsing import (
    BAD_QUOTES,
    FILE_KEY,
    DeliveredFiles,
    other_columns,
)
from roadledger.plans.deliveries.validation import check_headers
from roadledger.schemas import CSV_LINES, RECORD_TABLES, UNITS, RecordTable
from roadledger.sources import files
from roadledger.sources.batch_tables import AppendTable
from roadledger.sources.tables import with_stored_schema, read_table
from roadledger.streaming.backfill import backfill
from roadledger.streaming.flow import StreamingPipeline, deduplicate_stream

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def keep_distinct_units(units: DataFrame, output_dir: str) -> StreamingPipeline:
    """Deduplicate ``units`` across batches and append the new rows to the output table."""
    path = files.join(output_dir, "distinct_units")
    table = AppendTable(units.sparkSession, path, units.schema)
    # The state schema cannot change, so serialize extra columns into one JSON string to allow schema evolution.
    extra_schema = StructType(
        [field for field in units.schema if field.name not in UNITS.columns]
    )
    serialized = units.withColumn(
        "_further", F.to_json(F.struct(*extra_schema.names), _LOSSLESS_JSON_OPTIONS)
    ).drop(*extra_schema.names)
    deduplicated = deduplicate_stream(serialized).withColumn(
        "_further", F.from_json("_further", extra_schema, _LOSSLESS_JSON_OPTIONS)
    )
    return StreamingPipeline(
        deduplicated.select("*", "_further.*").select(*units.columns),
        table.append,
        table.read,
        path,
    )


@job
def stream_units_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream unit filings into a table, dropping exact duplicates."""
    return backfill(
        spark,
        data_dir,
        output_dir,
        keep_distinct_units,
        with_stored_schema(spark, data_dir, UNITS),
    )


class DeliveryStore:
    """Sink for deliveries: five record tables for accepted data, a quarantine table and a validation log.

    Each stored row has its ``delivery_id``, the table's columns as strings, and any extra columns from the CSV header
    in ``other_columns``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.records = {
            table.name: AppendTable(
                spark, files.join(path, table.name), self._record_schema(table)
            )
            for table in RECORD_TABLES
        }
        self.quarantine = AppendTable(
            spark, files.join(path, "quarantine"), CSV_LINES.schema
        )
        self.checks = AppendTable(
            spark,
            files.join(path, "checks"),
            "delivery_id bigint, file_name string, file_present boolean, missing_columns string, accepted boolean",
            keys=["delivery_id"],
        )

    @staticmethod
    def _record_schema(table: RecordTable) -> str:
        columns_ddl = ", ".join(f"{name} string" for name in table.columns)
        return f"delivery_id bigint, {columns_ddl}, other_columns array<struct<name: string, value: string>>"

    def take_in(self, lines: DataFrame, batch_id: int) -> None:
        """Validate the complete deliveries in ``lines`` and store the accepted ones. The log is written last.

        A resent delivery is skipped if it was already stored, and revalidated if it was rejected.
        """
        deliveries = DeliveredFiles.of(
            lines, skip=self.checks.read(before=batch_id, near=lines).where("accepted")
        )
        accepted = deliveries.accepted()
        malformed_lines = accepted.data_lines(*RECORD_TABLES).where(
            F.col("status") == BAD_QUOTES
        )
        writes = [
            partial(self._store_records, accepted, table, batch_id)
            for table in RECORD_TABLES
        ]
        run_concurrently(
            lines.sparkSession,
            [*writes, partial(self.quarantine.append, malformed_lines, batch_id)],
        )
        self.checks.append(check_headers(deliveries), batch_id)

    def _store_records(
        self, accepted: DeliveredFiles, table: RecordTable, batch_id: int
    ) -> None:
        records = (
            accepted.data_lines(table, columns=table.columns)
            .where(F.col("status") != BAD_QUOTES)
            .select(
                "delivery_id",
                *table.columns,
                other_columns(table.columns).alias("other_columns"),
            )
        )
        self.records[table.name].append(
            records.distinct() if table is UNITS else records, batch_id
        )

    def tally(self) -> DataFrame:
        """Count stored rows, quarantined lines and distinct crashes per file of each fully ingested delivery."""
        true_lit = F.lit(True)
        stored = (
            self.records[table.name]
            .read()
            .select(
                "delivery_id",
                F.lit(table.file_name).alias("file_name"),
                "crash_id",
                true_lit.alias("stored"),
            )
            for table in RECORD_TABLES
        )
        quarantined = self.quarantine.read().select(
            *FILE_KEY, true_lit.alias("quarantined")
        )
        return (
            union_by_name(
                [*stored, quarantined, self.checks.read().select(*FILE_KEY, "accepted")]
            )
            .groupBy(*FILE_KEY)
            .agg(
                any_true("accepted").alias("accepted"),
                F.count("stored").alias("stored_rows"),
                F.count("quarantined").alias("quarantined_lines"),
                F.count_distinct("crash_id").alias("crashes"),
            )
            .where("accepted")
            .drop("accepted")
        )


def ingest_deliveries(lines: DataFrame, output_dir: str) -> StreamingPipeline:
    """Ingest deliveries as they arrive. All lines of a delivery must be in the same micro-batch."""
    path = files.join(output_dir, "deliveries")
    store = DeliveryStore(lines.sparkSession, path)
    return StreamingPipeline(
        lines, store.take_in, store.tally, path, output_mode="append"
    )


@job
def stream_delivery_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest deliveries as a stream: validate each, store its records once and quarantine malformed lines.

    A delivery must not be split across batches. If any spans multiple files, all available input runs as one batch.
    """
    source_files = read_table(spark, data_dir, CSV_LINES).select(
        "delivery_id", F.col("_metadata.file_path").alias("file")
    )
    spans_multiple_files = (
        not source_files.distinct()
        .groupBy("delivery_id")
        .count()
        .where(F.col("count") > 1)
        .isEmpty()
    )
    return backfill(
        spark,
        data_dir,
        output_dir,
        ingest_deliveries,
        CSV_LINES,
        in_one_batch=spans_multiple_files,
    )
