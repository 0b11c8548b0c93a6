"""Parquet tables that are written incrementally in batches and stay readable after a partial write.

Batch IDs are consecutive from 0. Each batch is written to its own folder, which becomes visible to readers once it has
a completion marker. Committed folders are immutable, so no atomic rename is needed. Concurrent writers to the same
table are not supported.

Compaction is tiered: every ``compact_after`` folders spanning the same number of batches are merged into a new one.
Read and write amplification therefore grow only logarithmically with the batch count. Folders superseded by compaction
are no longer read, but their completion markers must be kept.
"""

import bisect
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadledger.sources import files, zones
from roadledger.sources.tables import create_small_df

_COMPACT_AFTER = 8


class _BatchFolders:
    """Folders that each store a batch range, clustered by zone if ``keys`` are given.

    Folders are found by checking their expected paths, never by listing the table directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int,
    ):
        if compact_after < 2:
            raise ValueError(f"compact_after must be at least 2, not {compact_after}")
        self._spark = spark
        self._path = path
        self._keys = keys
        self._compact_after = compact_after
        self._columns = schema.names
        self._schema = StructType(list(schema.fields)).add(zones.ZONE_COLUMN, "integer")

    def count(self) -> int:
        """Return the number of committed batches, using exponential search."""

        def is_missing(batch_id: int) -> bool:
            return not (
                self._has(range(batch_id, batch_id + 1))
                or self._has(range(batch_id + 1))
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def cover(self, before: int | None) -> list[range]:
        """Return the fewest committed ranges covering the batch IDs below ``before``, or all batches if it is None."""
        batch_ranges, stop = [], self.count() if before is None else before
        while stop:
            candidates = (
                batch_range
                for batch_range in [range(stop), *reversed(self._merged_runs(stop))]
                if self._has(batch_range)
            )
            batch_ranges.append(next(candidates, range(stop - 1, stop)))
            stop = batch_ranges[-1].start
        return batch_ranges

    def read(
        self, batch_ranges: Sequence[range], near: DataFrame | None = None
    ) -> DataFrame:
        if not batch_ranges:
            return create_small_df(self._spark, [], self._schema).drop(
                zones.ZONE_COLUMN
            )
        df = self._spark.read.schema(self._schema).parquet(
            *map(self._folder, batch_ranges)
        )
        return (
            df if near is None else df.where(zones.build_zone_filter(near, self._keys))
        ).drop(zones.ZONE_COLUMN)

    def write(self, df: DataFrame, batch_range: range) -> None:
        if self._has(batch_range):
            # A stream that replays a batch after a restart commits its state only if the rows are recomputed.
            df.write.format("noop").mode("append").save()
            return
        output_df = df.select(*self._columns)
        (
            zones.cluster_by_zone(output_df, self._keys) if self._keys else output_df
        ).write.mode("overwrite").parquet(self._folder(batch_range))
        files.mark_complete(self._spark, self._folder(batch_range))

    def add(
        self, df: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write a batch and run any compactions that it triggers."""
        self.write(df, range(batch_id, batch_id + 1))
        for target_range in self._merged_runs(batch_id + 1):
            source_ranges = [
                source
                for source in self.cover(batch_id + 1)
                if source.stop > target_range.start
            ]
            if len(source_ranges) > 1 and source_ranges[-1].start == target_range.start:
                self.write(merge(self.read(source_ranges)), target_range)

    def _merged_runs(self, stop: int) -> list[range]:
        sizes = (self._compact_after**level for level in range(1, stop.bit_length()))
        return [range(stop - size, stop) for size in sizes if stop % size == 0]

    def _has(self, batch_range: range) -> bool:
        return files.is_complete(self._spark, self._folder(batch_range))

    def _folder(self, batch_range: range) -> str:
        return files.join(self._path, f"{batch_range[-1]:010d}-since-{batch_range[0]}")


def _as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class AppendTable:
    """An append-only table. Setting ``keys`` enables data skipping on reads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        compact_after: int = _COMPACT_AFTER,
    ):
        self._folders = _BatchFolders(
            spark, path, _as_schema(schema), keys, compact_after
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df``, unless ``batch_id`` is already committed."""
        self._folders.add(df, batch_id, merge=lambda merged_df: merged_df)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read all batches, or only those with an ID below ``before``.

        If ``near`` is given, only the zones of its keys are read. The result may still include other keys.
        """
        return self._folders.read(self._folders.cover(before), near)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._folders.read([range(batch_id, batch_id + 1)])


class KeyedTable:
    """A merge-on-read table in which each batch upserts rows by key. A key may have a few rows.

    A batch stores only its own rows, and reads return each key's rows from the latest batch that contains it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = _COMPACT_AFTER,
    ):
        schema = _as_schema(schema)
        self._columns = schema.names
        self._keys = list(keys)
        storage_schema = (
            StructType(list(schema.fields))
            .add("_batch", "long")
            .add("_removed", "boolean")
        )
        self._folders = _BatchFolders(spark, path, storage_schema, keys, compact_after)

    def next_batch(self) -> int:
        return self._folders.count()

    def upsert(
        self, df: DataFrame, batch_id: int, removed: Column | None = None
    ) -> None:
        """Upsert ``df`` by key, unless ``batch_id`` is already committed.

        Rows matching ``removed`` are written as tombstones that delete their keys.
        """
        self._folders.add(
            self._stamp(df, batch_id, removed), batch_id, merge=self._latest
        )

    def replace_all(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as a full snapshot of the table as of ``batch_id``."""
        self._folders.write(self._stamp(df, batch_id), range(batch_id + 1))

    def read(
        self, before: int | None = None, keys_in: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        If ``keys_in`` is given, only its non-null keys are returned and only their zones are read.
        """
        batch_ranges = self._folders.cover(before)
        df = self._folders.read(batch_ranges, near=keys_in)
        if keys_in is not None:
            df = df.join(keys_in.select(*self._keys), self._keys, "left_semi")
        return (
            (self._latest(df) if len(batch_ranges) > 1 else df)
            .where(~F.col("_removed"))
            .select(*self._columns)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("_batch"))
        )
        return df.withColumn("_age", recency_rank).where(F.col("_age") == 1)

    @staticmethod
    def _stamp(
        df: DataFrame, batch_id: int, removed: Column | None = None
    ) -> DataFrame:
        is_removed = (
            F.lit(False) if removed is None else F.coalesce(removed, F.lit(False))
        )
        return df.withColumns(
            {"_batch": F.lit(batch_id).cast("long"), "_removed": is_removed}
        )
