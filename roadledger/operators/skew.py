"""Hot key detection and salting for skewed data.

Adaptive execution splits a skewed join only when both sides come straight from a shuffle, and never splits a window.
The jobs here join to aggregates and use windows, so they detect hot keys explicitly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger import settings
from roadledger.operators.sizing import repartition_by_keys
from roadledger.sources import files
from roadledger.sources.tables import create_small_df

SALT_COLUMN = "_salt"
_SLICES_COLUMN = "_slices"

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SLICES_PER_PARTITION = 16


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the ``keys`` columns, each stored in ``slices`` with its number of salt buckets.

    There are at most two hot keys per shuffle partition, so the list is always small enough to broadcast. If there
    are none, the instance is falsy and no salt is added to the query plan.
    """

    keys: tuple[str, ...]
    slices: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.slices is not None

    @property
    def salted_keys(self) -> list[str]:
        """The columns to shuffle on after ``salt``."""
        return [*self.keys, SALT_COLUMN] if self else list(self.keys)

    @property
    def is_salted(self) -> Column:
        """Whether the row has a hot key. Only valid after ``salt``."""
        return F.col(SALT_COLUMN) > 0 if self else F.lit(False)

    def salt(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes the rows of each hot key across its salt buckets.

        The salt depends on a row's values and its input partition, so exact duplicates are spread out too. It does not
        depend on row order, so a retried task assigns the same salts.
        """
        if not self:
            return df
        hashable_cols = [
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        salt_bucket = (
            F.pmod(
                F.xxhash64(F.spark_partition_id(), *hashable_cols),
                F.col(_SLICES_COLUMN),
            )
            + 1
        )
        return (
            self._match(df, "left")
            .withColumn(SALT_COLUMN, F.coalesce(salt_bucket, F.lit(0)))
            .drop(_SLICES_COLUMN)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key to all of its salt buckets."""
        if not self:
            return df
        salt_buckets = F.coalesce(
            F.sequence(F.lit(1), F.col(_SLICES_COLUMN)), F.array(F.lit(0))
        )
        return (
            self._match(df, "left")
            .withColumn(SALT_COLUMN, F.explode(salt_buckets))
            .drop(_SLICES_COLUMN)
        )

    def cluster(self, df: DataFrame, weight: float = 1) -> DataFrame:
        """Repartition by the keys once, so that downstream aggregates, joins and windows on them need no shuffle.

        If any key is hot, return ``df`` unchanged. Each downstream aggregate then combines rows map-side before it
        shuffles on its own, finer-grained key. See ``estimate_num_partitions`` for ``weight``.
        """
        return df if self else repartition_by_keys(df, self.keys, weight)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a regular key and rows with a hot key."""
        if not self:
            return df, df.limit(0)
        return self._match(df, "left_anti"), self._match(df, "left_semi")

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a salted equi-join on the keys, with ``left`` as the skewed side."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A salted join cannot keep unmatched right rows: how={how!r}"
            )
        return (
            self.salt(left)
            .join(self.replicate(right), self.salted_keys, how)
            .drop(SALT_COLUMN)
        )

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        aliases = [f"_hot_{key}" for key in self.keys]
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias))
            for key, alias in zip(self.keys, aliases)
        ]
        return df.join(
            F.broadcast(self.slices.toDF(*aliases, _SLICES_COLUMN)), join_condition, how
        ).drop(*aliases)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys, including null, that would fill more than half of an average shuffle partition.

    This reads only the key columns and counts a sample of them. A misclassified key is still processed in full; only
    its partitioning changes. Every reported key has at least two rows, and no other key is split across tasks.
    """
    keys = tuple(keys)
    if _is_small_input(df):
        return HotKeys(keys)
    spark = df.sparkSession
    shuffle_partitions = settings.SHUFFLE_PARTITIONS.get(spark)
    min_rows = max(settings.HOT_KEY_ROWS.get(spark), 2)
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / min_rows, 1.0)

    sample = df.select(*keys).sample(fraction, seed=0)
    counts = sample.groupBy(*keys).agg(F.count("*").alias("_rows"))
    # The subquery reuses the shuffle of the counts, so the table is still scanned only once.
    partition_share = (
        F.col("_rows") * shuffle_partitions / counts.agg(F.sum("_rows")).scalar()
    )
    hot_key_counts = counts.where(
        (F.col("_rows") >= min_rows * fraction) & (partition_share >= 0.5)
    )
    buckets_per_key = hot_key_counts.select(
        *keys, F.ceil(_SLICES_PER_PARTITION * partition_share).alias(_SLICES_COLUMN)
    )
    hot_key_rows = buckets_per_key.collect()
    return (
        HotKeys(keys, create_small_df(spark, hot_key_rows, buckets_per_key.schema))
        if hot_key_rows
        else HotKeys(keys)
    )


def _is_small_input(df: DataFrame) -> bool:
    input_bytes = files.input_size(df)
    return input_bytes is not None and input_bytes <= settings.SMALL_INPUT_BYTES.get(
        df.sparkSession
    )
