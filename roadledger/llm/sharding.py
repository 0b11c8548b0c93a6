"""Byte-balanced sharding by histogram sort, using only built-in Spark functions.

As in Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993), no row is shuffled until the splitters
are known. Each pass counts the exact bytes between candidate boundaries (probes), and refines the ranges where a
splitter is still too far from its target. The counts also divide the shards into balanced partitions and give each its
first slot, so one exchange sorts the whole table, and no shard has to pass through a single task.
"""

import bisect
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger import settings
from roadledger.llm.frames import columns, document_key, pack, unpack
from roadledger.sources.scratch import stage_with_metrics
from roadledger.sources.tables import create_small_df

# The sort key is the text hash followed by the id hash. Each pass splits a range into 2 ** _PROBE_BITS equal buckets.
_TEXT_BITS, _ID_BITS, _PROBE_BITS = 42, 21, 7
_SHIFTS = range(_TEXT_BITS + _ID_BITS - _PROBE_BITS, -1, -_PROBE_BITS)
# A range with more than this fraction of a task's bytes or rows is refined further.
_HEAVY_LOAD = 0.25


@dataclass(frozen=True, order=True)
class _KeyRange:
    """A histogram bucket: statistics for the rows between two adjacent probes, with lower bound ``low``."""

    low: int
    first_key: int
    last_key: int
    rows: int
    size: int

    @property
    def holds_one_text(self) -> bool:
        return self.first_key >> _ID_BITS == self.last_key >> _ID_BITS


class _RangePlacement(NamedTuple):
    """The shard and task assigned to a key range. ``first_slot`` is the slot of the task's first row."""

    low: str
    shard: int
    task: int
    first_slot: int


def shard_by_bytes(
    docs: DataFrame,
    num_shards: int,
    *,
    tolerance: float = 0.002,
    row_overhead: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus ``row_overhead``), ``shard`` (from 0) and ``slot`` (consecutive from 0).

    Rows follow a deterministic pseudorandom order in which identical texts are adjacent, regardless of input order.
    Each splitter deviates from its target by at most ``tolerance`` of a shard's bytes, or half the largest row if that
    is more. Identical texts stay in one shard unless that bound requires splitting them.

    A null text counts as zero bytes, and a null id is treated like any other id. Rows with the same id and text get
    adjacent slots in the same shard, so they count as one row in the bound. Small inputs may leave some shards empty.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be at least 1, not {num_shards}")
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + row_overhead
    key_prefix = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(text_col), 64 - _TEXT_BITS), _ID_BITS
    )
    key = key_prefix + F.shiftrightunsigned(F.xxhash64(id_col), 64 - _ID_BITS)
    packed = pack(docs, key=key, size=size, tie=document_key(id_col, text_col))

    staged_keys = stage_with_metrics(
        packed.select("key", "size"), size=F.sum("size"), largest=F.max("size")
    )
    total_bytes = staged_keys.totals["size"] or 0
    max_row_bytes = staged_keys.totals["largest"] or 0
    targets = [total_bytes * shard / num_shards for shard in range(1, num_shards)]
    num_partitions = settings.SHUFFLE_PARTITIONS.get(spark)

    def compute_load(key_range: _KeyRange) -> float:
        return num_partitions * max(
            key_range.size / max(total_bytes, 1), key_range.rows / staged_keys.rows
        )

    ranges = _build_histogram(staged_keys.table, _SHIFTS[0])
    refine_filters = []
    new_ranges = set(ranges)
    for shift, next_shift in itertools.pairwise(_SHIFTS):
        oversized = {
            key_range
            for key_range in new_ranges
            if compute_load(key_range) > _HEAVY_LOAD
        }
        to_refine = oversized | _find_ranges_to_refine(
            ranges, targets, tolerance * total_bytes / num_shards, max_row_bytes
        )
        to_refine = {
            key_range
            for key_range in to_refine
            if key_range.first_key != key_range.last_key
        }
        if not to_refine:
            break
        refine_filters.append(
            _floor_key(shift).isin(sorted(key_range.low for key_range in to_refine))
        )
        new_ranges = set(
            _build_histogram(staged_keys.table.where(refine_filters[-1]), next_shift)
        )
        ranges = sorted(new_ranges | set(ranges) - to_refine)
    staged_keys.discard()

    lower_bound = _floor_key(_SHIFTS[len(refine_filters)])
    for shift, is_refined in reversed(list(zip(_SHIFTS, refine_filters))):
        lower_bound = F.when(is_refined, lower_bound).otherwise(_floor_key(shift))
    placements = list(_places(ranges, targets, compute_load))
    # The number of ranges depends on the shard and partition counts, not on the data size.
    placement_df = create_small_df(
        spark, placements, "low string, shard int, task int, first_slot long"
    )
    # Use a string join key: numeric bounds have so many trailing zero bits that they would collide in the hash table.
    assigned = packed.withColumn("low", lower_bound.cast("string")).join(
        F.broadcast(placement_df), "low"
    )
    repartitioned = assigned.repartitionById(
        placements[-1].task + 1 if placements else 1, "task"
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("task").orderBy("key", "tie"))
        - 1
    )
    return unpack(
        repartitioned.withColumn("slot", slot), columns("size", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``shard_by_bytes`` output partitioned by shard. Reading a shard's files in name order gives slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _floor_key(shift: int) -> Column:
    return F.shiftleft(F.shiftright("key", shift), shift)


def _build_histogram(keys: DataFrame, shift: int) -> list[_KeyRange]:
    histogram = keys.groupBy(_floor_key(shift)).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    return sorted(_KeyRange(*row) for row in histogram.collect())


def _find_ranges_to_refine(
    ranges: list[_KeyRange],
    targets: list[float],
    tolerance_bytes: float,
    max_row_bytes: int,
) -> set[_KeyRange]:
    """Return the ranges that contain a target byte offset but have neither boundary within tolerance of it."""
    byte_offsets = [0, *itertools.accumulate(key_range.size for key_range in ranges)]
    to_refine = set()
    for target in targets:
        index = bisect.bisect_right(byte_offsets, target) - 1
        if index < len(ranges):
            max_error = (
                max(tolerance_bytes, max_row_bytes / 2)
                if ranges[index].holds_one_text
                else tolerance_bytes
            )
            if (
                min(target - byte_offsets[index], byte_offsets[index + 1] - target)
                > max_error
            ):
                to_refine.add(ranges[index])
    return to_refine


def _places(
    ranges: list[_KeyRange],
    targets: list[float],
    compute_load: Callable[[_KeyRange], float],
) -> Iterator[_RangePlacement]:
    """Assign the ranges to shards and tasks in order. Using their midpoints puts each splitter at the nearest probe."""
    byte_offset = 0
    shard_row_counts = [0] * (len(targets) + 1)
    task, task_load, first_slot = -1, 0.0, 0
    for key_range in ranges:
        shard = bisect.bisect_left(targets, byte_offset + key_range.size / 2)
        if not shard_row_counts[shard] or task_load >= 1:
            task = task + 1
            task_load = 0.0
            first_slot = shard_row_counts[shard]
        yield _RangePlacement(str(key_range.low), shard, task, first_slot)
        byte_offset = byte_offset + key_range.size
        task_load = task_load + compute_load(key_range)
        shard_row_counts[shard] += key_range.rows
