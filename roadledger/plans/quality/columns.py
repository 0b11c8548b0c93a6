"""Profile string columns and detect inconsistent code spellings. Counts include duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import most_frequent, sum_or_zero
from roadledger.functions.conditions import NOT_AVAILABLE
from roadledger.functions.text import standard_spelling
from roadledger.operators.groups import union_by_name
from roadledger.operators.sizing import limit_partition_size
from roadledger.schemas import PERSONS, UNITS
from roadledger.sources.scratch import stage
from roadledger.sources.tables import CrashRecords, read_tables, create_small_df

CODE_COLUMNS_BY_TABLE = {
    UNITS.name: ("veh_body_styl_id", "veh_make_id", "veh_color_id", "veh_lic_state_id"),
    PERSONS.name: (
        "prsn_injry_sev_id",
        "prsn_gndr_id",
        "prsn_ethnicity_id",
        "prsn_alc_rslt_id",
    ),
}


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``column_name`` and ``value`` in a single scan."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row of exact statistics per string column in ``tables``, including columns of empty tables."""
    value_counts = []
    for name, df in tables.items():
        columns = [column for column, dtype in df.dtypes if dtype == "string"]
        column_names_df = create_small_df(
            df.sparkSession, [(column,) for column in columns], "column_name string"
        )
        value_counts.append(
            union_by_name([_count_values(df, columns), column_names_df]).withColumn(
                "table_name", F.lit(name)
            )
        )
    value, row_count = F.col("value"), F.col("rows")
    profile = (
        union_by_name(value_counts)
        .groupBy("table_name", "column_name")
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("null_count"),
            sum_or_zero(F.when(value == NOT_AVAILABLE, row_count)).alias("na_count"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent("value", "rows").alias("top_value"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
        )
    )
    with limit_partition_size(*tables.values()):
        return stage(profile)


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column: null, ``NA`` and distinct counts, maximum length and most frequent value."""
    return profile_columns(
        {table.name: df for table, df in CrashRecords.read(spark, data_dir).items()}
    )


def find_spelling_variants(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Find code values that differ from their most frequent spelling only in ASCII case or spacing."""
    value_counts = union_by_name(
        _count_values(df, CODE_COLUMNS_BY_TABLE[table.name])
        for table, df in ((UNITS, units), (PERSONS, persons))
    )
    variant_window = Window.partitionBy(
        "column_name", standard_spelling(F.col("value"))
    )
    return value_counts.select(
        "column_name",
        F.col("value").alias("spelling"),
        F.col("rows").alias("spelling_rows"),
        F.first("value")
        .over(variant_window.orderBy(F.desc("rows"), "value"))
        .alias("usual_spelling"),
        F.max("rows").over(variant_window).alias("usual_rows"),
    ).where(F.col("spelling") != F.col("usual_spelling"))


@job
def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List code variants that the reports' exact comparisons miss or split, with their most frequent spelling."""
    return find_spelling_variants(*read_tables(spark, data_dir, UNITS, PERSONS))
