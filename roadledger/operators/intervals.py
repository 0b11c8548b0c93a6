"""Sessionization and temporal co-occurrence of events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.times import period_index
from roadledger.operators.joins import pair_rows, salted_join
from roadledger.operators.skew import find_hot_keys
from roadledger.sources.scratch import stage

_SLICE_DURATION = timedelta(seconds=1)


def merge_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals into sessions, summing ``sum_cols``. A gap over ``max_gap`` starts a new session.

    An interval may be a single event or an existing session. Intervals that start in the same period of length
    ``max_gap`` always share a session, so they are pre-aggregated before the shuffle. Each key's window therefore
    processes at most one row per period, regardless of its event count.
    """
    aggs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    window = Window.partitionBy(*keys).orderBy(start)
    gap = F.col(start) - F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, period_index(start, max_gap).alias("_period"))
        .agg(*aggs)
        .withColumn("_after_pause", gap > F.lit(max_gap))
        .withColumn("_session", F.count_if("_after_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(*aggs)
        .drop("_session")
    )


def find_co_occurrences(
    events: DataFrame, key: str, label: str, time: str, within: timedelta
) -> DataFrame:
    """Find label pairs (``first``, ``second``) per key with events at most ``within`` apart, and their minimum ``gap``.

    Events are bucketed into periods of length ``within`` and aggregated to one interval per label and period, so a
    high-volume label's events are never self-joined. Each interval is joined to those in the same and the next period.
    All intervals within one period form valid pairs, which keeps the cost proportional to the output size.
    """
    bucket_keys = [key, "_period"]
    bucketed = events.select(
        key,
        period_index(time, within).alias("_period"),
        F.col(label).alias("label"),
        time,
    )
    intervals = stage(
        bucketed.groupBy(*bucket_keys, "label").agg(
            F.min(time).alias("start"), F.max(time).alias("end")
        )
    )
    other_intervals = intervals.toDF(*bucket_keys, "other", "other_start", "other_end")
    hot_keys = find_hot_keys(intervals, bucket_keys)
    pair_cols = (
        F.least("label", "other").alias("first"),
        F.greatest("label", "other").alias("second"),
    )
    labels_differ = F.col("label") != F.col("other")

    gap = F.col("other_start") - F.col("end")
    replicated = other_intervals.withColumn(
        "_period", F.explode(F.array(F.col("_period"), F.col("_period") - 1))
    )
    disjoint = hot_keys.join(intervals, replicated).where(
        labels_differ & gap.between(F.lit(timedelta(0)), F.lit(within))
    )

    # The gap depends on individual events only when two intervals overlap.
    overlaps = (F.col("start") < F.col("other_end")) & (
        F.col("other_start") < F.col("end")
    )
    interleaved = hot_keys.join(
        intervals.where(F.col("start") < F.col("end")), other_intervals
    ).where(labels_differ & overlaps)
    inner_gaps = _compute_interleaved_gaps(
        bucketed,
        interleaved.select(*bucket_keys, *pair_cols).distinct(),
        bucket_keys,
        time,
    )

    gaps = disjoint.select(key, *pair_cols, gap.alias("gap")).unionByName(
        inner_gaps.drop("_period")
    )
    return gaps.groupBy(key, "first", "second").agg(F.min("gap").alias("gap"))


def _compute_interleaved_gaps(
    bucketed: DataFrame, pairs: DataFrame, bucket_keys: Sequence[str], time: str
) -> DataFrame:
    """Compute candidate gaps between adjacent events of each pair's two labels. The minimum gap is always included.

    Each period is split into slices. One window processes only each label's first and last timestamp per slice.
    Individual events are sorted per slice, and only in slices where the two labels overlap.
    """
    pair_keys = [*bucket_keys, "first", "second"]

    def explode_labels(df: DataFrame) -> DataFrame:
        return df.withColumn("label", F.explode(F.array("first", "second")))

    def compute_gaps(points: DataFrame, *extra_keys: str) -> DataFrame:
        window = Window.partitionBy(*pair_keys, *extra_keys).orderBy(time)
        gap = F.when(
            F.lag("label").over(window) != F.col("label"),
            F.col(time) - F.lag(time).over(window),
        )
        return points.select(*pair_keys, gap.alias("gap"))

    events = bucketed.withColumn("_slice", period_index(time, _SLICE_DURATION))
    intervals = events.groupBy(*bucket_keys, "label", "_slice").agg(
        F.min(time).alias("start"), F.max(time).alias("end")
    )
    intervals = stage(
        pair_rows(
            intervals,
            explode_labels(stage(pairs)),
            [*bucket_keys, "label"],
            skewed_like=bucketed,
        )
    )
    overlaps = (F.max("start") <= F.min("end")) & (F.count("*") == 2)
    overlap_slices = (
        intervals.groupBy(*pair_keys, "_slice")
        .agg(overlaps.alias("overlap"))
        .where("overlap")
        .drop("overlap")
    )
    overlap_events = salted_join(
        events, explode_labels(stage(overlap_slices)), [*bucket_keys, "label", "_slice"]
    ).distinct()
    return compute_gaps(
        intervals.withColumn(time, F.explode(F.array("start", "end")))
    ).union(compute_gaps(overlap_events, "_slice"))
