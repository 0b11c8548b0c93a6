"""Cluster stored tables into zones to enable data skipping when looking up a batch of keys.

A zone is a hash bucket of the key prefix, so keys that differ only in their last characters share a zone. IDs are
assigned sequentially, so a batch's keys fall into few zones and Parquet skips the row groups and pages of all others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZONE_COLUMN = "_zone"
_NUM_ZONES = 16_384
_IGNORED_CHARACTERS = 3


def _zone_of(keys: Sequence[str]) -> Column:
    key_strings = (F.col(key).cast("string") for key in keys)
    prefixes = (
        F.left(key_string, F.length(key_string) - _IGNORED_CHARACTERS)
        for key_string in key_strings
    )
    return F.pmod(F.xxhash64(*prefixes), F.lit(_NUM_ZONES)).cast("int")


def cluster_by_zone(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the zone column and cluster rows by it for writing. The rebalance hint lets Spark split skewed zones."""
    return (
        df.withColumn(ZONE_COLUMN, _zone_of(keys))
        .hint("rebalance", ZONE_COLUMN)
        .sortWithinPartitions(ZONE_COLUMN)
    )


def build_zone_filter(batch_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a zone predicate that matches every row whose key is in ``batch_df``. False positives are possible."""
    zones = batch_df.agg(F.collect_set(_zone_of(keys))).first()[0]
    if not zones or len(zones) > _NUM_ZONES // 2:
        return F.lit(bool(zones))
    return F.expr(f"{ZONE_COLUMN} IN ({', '.join(map(str, sorted(zones)))})")
