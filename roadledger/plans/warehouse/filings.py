"""Latest-filing and change history (SCD Type 2) tables for units, which can be filed more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import all_not_null
from roadledger.operators.sequences import with_position_and_neighbour
from roadledger.operators.skew import find_hot_keys
from roadledger.plans.steps import split_by_filing_period
from roadledger.schemas import UNIT_KEY, UNITS
from roadledger.sources import files
from roadledger.sources.batch_tables import KeyedTable
from roadledger.sources.scratch import resolve_output_folder, scratch_scope, stage
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import read_table

# The stored columns of a filing, in order of precedence for selecting the latest filing. Nulls sort lowest.
PRECEDENCE_COLUMNS = (
    "report_ts",
    "vin",
    "veh_make_id",
    "fin_resp_type_id",
    "veh_dmag_scl_1_id",
    "tot_injry_cnt",
    "death_cnt",
)
_TRACKED_COLUMNS = ("tot_injry_cnt", "death_cnt", "fin_resp_type_id")


def latest_units_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, UNITS.only(*UNIT_KEY, *PRECEDENCE_COLUMNS).schema, UNIT_KEY
    )


def upsert_filings(table: KeyedTable, units: DataFrame) -> None:
    """Insert the new units in a batch, and update existing units for which the batch has a later filing.

    Filings are totally ordered, so the upsert is idempotent and independent of batch order. Only changed rows are
    written.
    """
    filing = F.struct(*PRECEDENCE_COLUMNS)
    should_upsert = F.col("stored").isNull() | (F.col("offered") > F.col("stored"))
    with scratch_scope(units.sparkSession):
        incoming = stage(
            units.where(all_not_null(*UNIT_KEY))
            .groupBy(*UNIT_KEY)
            .agg(F.max(filing).alias("offered"))
        )
        existing = table.read(keys_in=incoming).select(
            *UNIT_KEY, filing.alias("stored")
        )
        changes = (
            incoming.join(existing, list(UNIT_KEY), "left")
            .where(should_upsert)
            .select(*UNIT_KEY, "offered.*")
        )
        table.upsert(changes, table.next_batch())


@job
def units_upsert_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert all unit filings in batches into a table that holds the latest filing of each unit."""
    table = latest_units_table(
        spark, files.join(resolve_output_folder(spark, output_dir), "latest_units")
    )
    for batch in split_by_filing_period(read_table(spark, data_dir, UNITS), batches):
        upsert_filings(table, batch)
    return table.read()


def build_unit_history(units: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a unit's casualty counts and insurance.

    Ties between filings with the same timestamp are broken by taking the greatest tracked values.
    """
    dated_units = units.where(all_not_null(*UNIT_KEY, "report_ts"))
    hot_keys = find_hot_keys(dated_units, UNIT_KEY)
    filings = (
        hot_keys.cluster(dated_units)
        .groupBy(*UNIT_KEY, "report_ts")
        .agg(F.max(F.struct(*_TRACKED_COLUMNS)).alias("tracked"))
    )
    changes = (
        with_position_and_neighbour(filings, hot_keys, ["report_ts"], carry="tracked")
        .where(~F.col("tracked").eqNullSafe(F.col("neighbour")))
        .select(*filings.columns)
    )
    return with_position_and_neighbour(
        changes, hot_keys, ["report_ts"], carry="report_ts", step=1
    ).select(
        *UNIT_KEY,
        F.col("position").alias("version_no"),
        "tracked.*",
        F.col("report_ts").alias("valid_from"),
        F.col("neighbour").alias("valid_to"),
    )


@job
def unit_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the change history of each unit's casualty counts and insurance, with each version's validity period."""
    history = build_unit_history(read_table(spark, data_dir, UNITS))
    return write_table(
        history, files.join(resolve_output_folder(spark, output_dir), "unit_versions")
    )
