"""Clean all five tables in one run and produce audit counts covering every input row."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.concurrency import run_concurrently
from roadledger.functions.conditions import all_not_null
from roadledger.functions.text import plain_number
from roadledger.operators.groups import cluster_by, union_by_name
from roadledger.operators.joins import Lookup, salted_join
from roadledger.operators.sizing import limit_partition_size
from roadledger.plans.quality.columns import (
    CODE_COLUMNS_BY_TABLE,
    find_spelling_variants,
)
from roadledger.plans.steps import crash_ids
from roadledger.plans.warehouse.filings import PRECEDENCE_COLUMNS
from roadledger.schemas import (
    CRASH_KEY,
    DAMAGES,
    RECORD_TABLES,
    UNIT_KEY,
    UNITS,
    RecordTable,
)
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder, stage, unsorted_writes
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import CrashRecords, table_path

_MAX_REPEATS_PER_CHUNK = 1000


def curate(records: CrashRecords, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the valid rows to ``clean_dir`` and return row counts by table, normalised crash id and outcome.

    Keys are normalised and codes are mapped to their canonical spelling. A row's outcome is then ``no_key`` if a key
    is null, ``orphan`` if it matches no unit, ``copy`` if it is a duplicate, ``superseded`` if its unit has a later
    filing, and otherwise ``kept``. ``no_key`` and ``orphan`` rows are written to ``quarantine_dir`` with their raw
    values. Existing outputs are overwritten.
    """
    spark = records.units.sparkSession
    spellings = Lookup.of(find_spelling_variants(records.units, records.persons))

    def write_outputs(
        table: RecordTable, valid: DataFrame, rejected: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        rejected = write_table(rejected, table_path(quarantine_dir, table))
        curated = write_table(valid.select("row.*"), table_path(clean_dir, table))

        per_crash = valid.select(
            "row.crash_id", F.lit(1).alias("kept"), "copy", "superseded"
        )
        outcomes = per_crash.unpivot("crash_id", None, "outcome", "row_count")
        crash_id = plain_number(F.col("crash_id")).alias("crash_id")
        counts = union_by_name(
            [
                outcomes,
                rejected.select(crash_id, "outcome", F.lit(1).alias("row_count")),
            ]
        )
        return curated, counts.withColumn("table_name", F.lit(table.name))

    def clean_units(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        cleaned = _clean_rows(
            df.where(all_not_null(*UNIT_KEY)),
            CODE_COLUMNS_BY_TABLE[UNITS.name],
            spellings,
        )
        rejected = df.where(~all_not_null(*UNIT_KEY)).select(
            "*", F.lit("no_key").alias("outcome")
        )
        return stage(_latest_filings(cleaned, _normalise_keys(UNITS, df))), rejected

    def clean_child_table(
        table: RecordTable, df: DataFrame, units: DataFrame
    ) -> DataFrame:
        cleaned = _clean_rows(df, CODE_COLUMNS_BY_TABLE.get(table.name, ()), spellings)
        parent_keys = crash_ids(units) if table is DAMAGES else units.select(*UNIT_KEY)
        row_outcomes = _count_row_outcomes(
            cleaned, parent_keys, _normalise_keys(table, df)
        )
        return row_outcomes.withColumnRenamed("row", table.name).withColumn(
            "table_name", F.lit(table.name)
        )

    # Each table is shuffled separately, and the largest is about half of the input.
    with limit_partition_size(
        *(df for _, df in records.items()), weight=0.5
    ), unsorted_writes(spark):
        units, unit_outcomes = write_outputs(UNITS, *clean_units(records.units))
        child_rows = union_by_name(
            clean_child_table(table, df, units)
            for table, df in records.items()
            if table is not UNITS
        )
        # Stage the child tables together so they share one scan and shuffle of the unit keys.
        staged = stage(child_rows, partition_by=["table_name", "refused"])
        write_tasks = [
            partial(write_outputs, table, *_split_clean_and_quarantine(staged, table))
            for table in RECORD_TABLES
            if table is not UNITS
        ]
        outcomes = union_by_name(
            [
                unit_outcomes,
                *(counts for _, counts in run_concurrently(spark, write_tasks)),
            ]
        )
        grouped_outcomes = outcomes.where(F.col("row_count") > 0).groupBy(
            "table_name", "crash_id", "outcome"
        )
        return stage(grouped_outcomes.agg(F.sum("row_count").alias("row_count")))


def _keys(table: RecordTable) -> tuple[str, ...]:
    return CRASH_KEY if table is DAMAGES else UNIT_KEY


def _normalise_keys(table: RecordTable, df: DataFrame) -> DataFrame:
    """Select only the normalised keys, so that hot key detection does not clean every row a second time."""
    keys = _keys(table)
    return df.where(all_not_null(*keys)).select(
        *(plain_number(F.col(key)).alias(key) for key in keys)
    )


def _clean_rows(
    df: DataFrame, code_columns: tuple[str, ...], spellings: Lookup
) -> DataFrame:
    """Return each row as two structs: the original values (``raw``) and the cleaned values (``row``)."""
    with_raw = df.select(F.struct("*").alias("raw"))
    cleaned_row = F.col("raw")
    for key in set(UNIT_KEY) & set(df.columns):
        cleaned_row = cleaned_row.withField(key, plain_number(F.col("raw")[key]))
    for column in code_columns:
        lookup = spellings.where(F.col("column_name") == column).select(
            "spelling", F.col("usual_spelling").alias(column)
        )
        with_raw = lookup.join_to(
            with_raw.withColumn("spelling", F.col("raw")[column]), ["spelling"], "left"
        )
        cleaned_row = cleaned_row.withField(
            column, F.coalesce(column, F.col("raw")[column])
        )
    return with_raw.select("raw", cleaned_row.alias("row"))


def _count_row_outcomes(
    cleaned: DataFrame, parent_keys: DataFrame, skewed_like: DataFrame
) -> DataFrame:
    """Return each distinct ``row``, a ``refused`` flag if it has no parent key, and its duplicate count (``copy``).

    Rejected rows keep their raw values; all others are deduplicated on their cleaned values. The grouping includes the
    join keys, so the join and the aggregation share one shuffle. Raw values are shuffled only if cleaning changed the
    row or a key is null, and rows with a null key carry no cleaned values.
    """
    keys = parent_keys.columns
    columns = cleaned.select("row.*").columns
    raw = F.col("raw")
    keyed = cleaned.withColumn(
        "row", F.when(all_not_null(*(f"raw.{key}" for key in keys)), F.col("row"))
    )
    join_input = keyed.select(
        "row.*", F.when(~raw.eqNullSafe(F.col("row")), raw).alias("_raw")
    )
    # Salt null keys to spread them across tasks. The salt never matches, as no normalised key starts with a space.
    null_key_salt = F.concat(F.lit(" "), F.hash(F.spark_partition_id(), "_raw"))
    join_input = join_input.withColumns(
        {key: F.coalesce(key, null_key_salt) for key in keys}
    )

    parent_keys = parent_keys.withColumn("_known", F.lit(True)).hint("shuffle_hash")
    is_rejected = F.isnull("_known")
    joined = salted_join(join_input, parent_keys, keys, "left", skewed_like=skewed_like)
    grouped = joined.groupBy(
        *columns, F.when(is_rejected, F.col("_raw")).alias("_raw"), "_known"
    )
    return grouped.agg(F.count("*").alias("_rows")).select(
        F.coalesce("_raw", F.struct(*columns)).alias("row"),
        is_rejected.alias("refused"),
        (F.col("_rows") - 1).alias("copy"),
    )


def _split_clean_and_quarantine(
    row_outcomes: DataFrame, table: RecordTable
) -> tuple[DataFrame, DataFrame]:
    """Filter the combined row outcomes to ``table`` and split them into valid rows and rows to quarantine."""
    table_rows = row_outcomes.where(F.col("table_name") == table.name).select(
        F.col(table.name).alias("row"), "refused", "copy"
    )
    valid = table_rows.where(~F.col("refused")).withColumn("superseded", F.lit(0))
    outcome = F.when(all_not_null(*_keys(table)), "orphan").otherwise("no_key")
    return valid, _expand_orphan_rows(table_rows).select("*", outcome.alias("outcome"))


def _expand_orphan_rows(row_outcomes: DataFrame) -> DataFrame:
    """Return the rows that match no unit, with duplicates restored. Exploding in chunks limits the array size."""
    last_index = F.col("copy")
    chunk_size = F.lit(_MAX_REPEATS_PER_CHUNK)
    chunks = row_outcomes.where("refused").withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_index, chunk_size))
    )
    expanded = chunks.withColumn(
        "repeat",
        F.explode(
            F.sequence("start", F.least(F.col("start") + chunk_size - 1, last_index))
        ),
    )
    return expanded.select("row.*")


def _latest_filings(cleaned: DataFrame, skewed_like: DataFrame) -> DataFrame:
    """Return the latest ``row`` per unit, with counts of the dropped duplicate (``copy``) and ``superseded`` rows."""
    keyed = cleaned.select(*(f"row.{key}" for key in UNIT_KEY), "row")
    filings = cluster_by(keyed, UNIT_KEY, skewed_like=skewed_like)
    distinct_filings = filings.groupBy(*UNIT_KEY, "row").agg(
        (F.count("*") - 1).alias("copy")
    )
    latest = F.max(F.struct(*(f"row.{name}" for name in PRECEDENCE_COLUMNS), "row"))[
        "row"
    ].alias("row")
    by_unit = distinct_filings.groupBy(*UNIT_KEY)
    return by_unit.agg(
        latest, F.sum("copy").alias("copy"), (F.count("*") - 1).alias("superseded")
    ).drop(*UNIT_KEY)


@job
def curated_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write all five tables, quarantine the records that match no vehicle, and return audit counts."""
    folder = resolve_output_folder(spark, output_dir)
    return curate(
        CrashRecords.read(spark, data_dir),
        files.join(folder, "curated"),
        files.join(folder, "quarantine"),
    )
