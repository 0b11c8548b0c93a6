"""Equi-joins that handle skewed join keys. Null keys never match."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger import settings
from roadledger.functions.aggregates import sum_or_zero
from roadledger.operators.skew import SALT_COLUMN, find_hot_keys
from roadledger.sources.scratch import stage_with_metrics


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``left``, which may have hot keys, to ``right``, which has few rows per key.

    Hot key detection evaluates ``left`` an extra time. If that is expensive, pass the table it was derived from as
    ``skewed_like``.
    """
    return find_hot_keys(left if skewed_like is None else skewed_like, on).join(
        left, right, how
    )


def pair_rows(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join where either or both sides may have hot keys.

    Each side salts the rows of its own hot keys and replicates its rows for the other side's, so every matching pair
    is produced by exactly one task. ``skewed_like`` replaces ``left`` for hot key detection, as in ``salted_join``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    hot_left = find_hot_keys(left if skewed_like is None else skewed_like, on)
    hot_right = find_hot_keys(right.dropna(subset=list(on)), on)
    if not hot_right:
        return hot_left.join(left, right, how)

    replicated_left = hot_right.replicate(left).withColumnRenamed(
        SALT_COLUMN, "_right_salt"
    )
    salted_right = hot_right.salt(right).withColumnRenamed(SALT_COLUMN, "_right_salt")
    pairs = hot_left.salt(replicated_left).join(
        hot_left.replicate(salted_right), [*hot_left.salted_keys, "_right_salt"]
    )
    pairs = pairs.drop(SALT_COLUMN, "_right_salt")
    if how == "inner":
        return pairs
    unmatched = hot_left.join(left, right.select(*on).distinct(), "left_anti")
    return pairs.unionByName(unmatched, allowMissingColumns=True)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key that is usually small, but not guaranteed to be.

    It is materialized and measured once. If it fits within ``spark.roadledger.broadcastBytes``, it is broadcast to
    avoid shuffling the large side. Otherwise the join falls back to salting.
    """

    table: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        staged = stage_with_metrics(
            df, size=sum_or_zero(F.octet_length(F.struct(*df.columns).cast("string")))
        )
        estimated_bytes = staged.totals["size"] + staged.rows * 8 * (
            len(df.columns) + 1
        )
        return cls(
            staged.table,
            estimated_bytes <= settings.BROADCAST_BYTES.get(df.sparkSession),
        )

    def where(self, condition: Column) -> "Lookup":
        return replace(self, table=self.table.where(condition))

    def select(self, *columns: Column | str) -> "Lookup":
        return replace(self, table=self.table.select(*columns))

    def join_to(
        self, left: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        if self.fits_broadcast:
            return left.join(F.broadcast(self.table), list(on), how)
        return salted_join(left, self.table, on, how)
