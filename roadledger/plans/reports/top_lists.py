"""The most frequent plate states and vehicle colours, used to filter the speeding report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import all_not_null, is_known
from roadledger.operators.joins import Lookup
from roadledger.operators.ranking import top_with_ties
from roadledger.schemas import UNIT_KEY, UNITS
from roadledger.sources.tables import read_table

TOP_STATES = 25
TOP_COLOURS = 10

_FLAG_COLUMNS = {"veh_lic_state_id": "top_state", "veh_color_id": "top_colour"}


def count_units_by(units: DataFrame, *columns: str) -> DataFrame:
    """Count distinct unit keys as ``unit_count``, grouped by ``columns``. Keys containing nulls are included."""
    return (
        units.select(*columns, *UNIT_KEY)
        .distinct()
        .groupBy(*columns)
        .agg(F.count("*").alias("unit_count"))
    )


def rank_top_values(
    units: DataFrame, column: str, top: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the ``top`` known values of ``column`` by unit count, including ties."""
    return top_with_ties(
        count_units_by(units.where(is_known(column)), column),
        "unit_count",
        top,
        rank_column,
    )


@dataclass(frozen=True)
class TopLists:
    """Lookup of top states and colours, built in one pass over units. Ties can inflate it, so its size is checked."""

    members: Lookup

    @classmethod
    def of(
        cls, units: DataFrame, states: int = TOP_STATES, colours: int = TOP_COLOURS
    ) -> "TopLists":
        exploded_columns = F.posexplode(F.array(*_FLAG_COLUMNS)).alias(
            "list_no", "value"
        )
        unpivoted = units.select(*UNIT_KEY, exploded_columns)
        counts = count_units_by(unpivoted.where(is_known("value")), "list_no", "value")
        ranked = top_with_ties(
            counts, "unit_count", max(states, colours), within=["list_no"]
        )
        return cls(
            Lookup.of(
                ranked.where(
                    F.col("rank") <= F.lit([states, colours])[F.col("list_no")]
                )
            )
        )

    def mark(self, units: DataFrame) -> DataFrame:
        """Add the flags ``top_state`` and ``top_colour``."""
        for list_no, (column, flag) in enumerate(_FLAG_COLUMNS.items()):
            lookup = self.members.where(F.col("list_no") == list_no).select(
                F.col("value").alias(column), "list_no"
            )
            units = (
                lookup.join_to(units, [column], "left")
                .withColumn(flag, all_not_null("list_no"))
                .drop("list_no")
            )
        return units


@job
def top_licence_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 plate states with the most crashed vehicles."""
    return rank_top_values(
        read_table(spark, data_dir, UNITS), "veh_lic_state_id", TOP_STATES, "state_rank"
    )


@job
def top_vehicle_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 colours with the most crashed vehicles."""
    return rank_top_values(
        read_table(spark, data_dir, UNITS), "veh_color_id", TOP_COLOURS, "colour_rank"
    )
