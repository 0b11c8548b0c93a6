"""Connected components, 2-core and hop distances in the crash-vehicle graph, for claims investigation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import all_not_null, has_full_vin
from roadledger.operators.graphs import (
    find_connected_components,
    find_nearest_sources,
    find_two_core,
)
from roadledger.operators.groups import filter_duplicate_key_rows, union_by_name
from roadledger.operators.joins import salted_join
from roadledger.operators.skew import find_hot_keys
from roadledger.plans.reports.questions import find_crashes_without_property_damage
from roadledger.plans.steps import crash_ids
from roadledger.schemas import DAMAGES, UNITS
from roadledger.sources.scratch import stage
from roadledger.sources.tables import read_table, read_tables


def build_crash_vehicle_edges(units: DataFrame) -> DataFrame:
    """Return distinct (crash, vehicle) edges, excluding the many single-crash vehicles, which link no crashes."""
    edges = units.where(has_full_vin() & all_not_null("crash_id")).select(
        "crash_id", "vin"
    )
    hot_keys = find_hot_keys(edges, ["vin"])
    return stage(
        filter_duplicate_key_rows(hot_keys.cluster(edges).distinct(), hot_keys)
    )


def find_crash_components(units: DataFrame) -> DataFrame:
    """Label each crash with the smallest crash id in its connected component and the component's size."""
    members = find_connected_components(
        build_crash_vehicle_edges(units), node="crash_id", hub="vin"
    )
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_crashes"))
    components = union_by_name(
        [
            salted_join(members, sizes, ["group_id"]),
            sizes.withColumn("crash_id", F.col("group_id")),
        ]
    )
    return (
        crash_ids(units.where(all_not_null("crash_id")))
        .join(components, "crash_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "crash_id"))
        .fillna(1, ["group_crashes"])
    )


@job
def linked_crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group crashes that are directly or transitively connected through shared vehicles."""
    return find_crash_components(read_table(spark, data_dir, UNITS))


def find_repeat_colliders(units: DataFrame) -> DataFrame:
    """Return the vehicles in the graph's 2-core: those with at least two crashes involving other such vehicles."""
    edges = build_crash_vehicle_edges(units)
    core_counts = (
        find_two_core(edges, node="crash_id", hub="vin")
        .groupBy("vin")
        .agg(F.count("*").alias("core_crashes"))
    )
    return core_counts.join(
        edges.groupBy("vin").agg(F.count("*").alias("all_crashes")), "vin"
    )


@job
def repeat_collision_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that repeatedly crash with other repeat vehicles, a pattern typical of staged collisions."""
    return find_repeat_colliders(read_table(spark, data_dir, UNITS))


def compute_hop_distances(units: DataFrame, flagged_crashes: DataFrame) -> DataFrame:
    """Return each reachable crash's nearest flagged crash and hop distance, breaking ties by smallest crash id."""
    distances = find_nearest_sources(
        build_crash_vehicle_edges(units),
        flagged_crashes.where(all_not_null("crash_id")),
        node="crash_id",
        hub="vin",
    )
    return distances.withColumnRenamed("source", "nearest_flagged")


@job
def crash_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all crashes reachable from those in report 7 through shared vehicles, with their hop distances."""
    units, damages = read_tables(spark, data_dir, UNITS, DAMAGES)
    return compute_hop_distances(
        units, find_crashes_without_property_damage(units, damages)
    )
