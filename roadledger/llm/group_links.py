"""Connect the similar members of each group without materialising all pairs.

Each task compares a bounded tile of members and emits only a spanning forest of the matches, so the output is linear
in the number of members. A group that fits in one tile takes a single pass. An oversized group is hash-partitioned
into blocks, and a small sample of its members (the pivots) is replicated to every block. The largest set of members
connected to the same pivot forms the core. Core members are already connected and need no further comparison with each
other, so a huge group of near duplicates takes linear work. Non-core members that provably have no match are pruned.
Only the rest are compared with the whole group, tile by tile, so no connection is lost.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger import settings
from roadledger.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from roadledger.llm.tasks import map_batches
from roadledger.operators.joins import salted_join
from roadledger.sources.scratch import StagedTable, stage, stage_with_metrics

# Maps the payloads of n members to an n x n boolean similarity matrix. Each member is similar to itself.
Similarity = Callable[[pa.Array], np.ndarray]
# Given a table of distinct ``member`` values, returns a subset that is guaranteed to match no other member.
IsolatedMemberFinder = Callable[[DataFrame], DataFrame]

_PANEL_BLOCK_FRACTION = 1 / 16
# With up to this many non-core blocks in a group, comparing them is cheaper than searching for isolated members.
_SMALL_GROUP_BLOCKS = 8


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    similarity_fn: Similarity,
    find_isolated: IsolatedMemberFinder,
) -> DataFrame:
    """Return edges (``high``, ``low``) that connect two ids iff a chain of similar members within a group does.

    ``members`` has ``group``, ``member`` and ``load``, the fraction of a block that the member fills. ``payloads`` has
    ``member``, the ``payload`` passed to ``similarity_fn``, and the ``id`` used in the output edges.
    """
    members = members.withColumn("load", F.least("load", F.lit(1.0)))
    sizes = members.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("blocks"), F.count("*").alias("size")
    )
    with_block_counts = salted_join(
        members, stage(sizes.where(F.col("size") > 1).drop("size")), ["group"]
    )
    with_payloads = payloads.join(with_block_counts.hint("shuffle_hash"), "member")

    is_pivot = (F.col("blocks") > 1) & (
        _hash_bucket("panel", F.ceil(F.col("blocks") / _PANEL_BLOCK_FRACTION)) == 0
    )
    block_id = _hash_bucket("block", F.col("blocks"))
    tiles = F.when(
        is_pivot, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    ).otherwise(F.array(block_id))
    tiled = with_payloads.withColumn("tile", F.explode(tiles)).withColumns(
        {
            "on_panel": is_pivot,
            "goes_on": (F.col("blocks") > 1) & (F.col("tile") == block_id),
        }
    )
    first_pass = stage_with_metrics(
        _compare_tiles(tiled, similarity_fn), crowded=F.count("payload")
    )
    edges = first_pass.table
    if first_pass.totals["crowded"]:
        oversized = first_pass.table.where(F.col("payload").isNotNull())
        layouts = _plan_block_layouts(oversized)
        if layouts.rows and layouts.totals["most_loose_blocks"] > _SMALL_GROUP_BLOCKS:
            oversized = stage(
                oversized.join(
                    find_isolated(oversized.select("member").distinct()),
                    "member",
                    "left_anti",
                )
            )
            layouts = _plan_block_layouts(oversized)
        if layouts.rows:
            edges = edges.union(
                _compare_tiles(
                    _tiles_beyond_core(oversized, layouts.table), similarity_fn
                )
            )
    return edges.select(
        F.greatest("id", "root").alias("high"), F.least("id", "root").alias("low")
    )


def _hash_bucket(salt: str, num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("group", "member", F.lit(salt)), num_buckets)


def _plan_block_layouts(crowded: DataFrame) -> StagedTable:
    """Compute the core's root and the core and non-core block counts for each group that is not yet connected."""
    components = crowded.groupBy("group", "root").agg(F.sum("load").alias("load"))
    largest = F.max(F.struct("load", "root")).alias("core")
    groups = components.groupBy("group").agg(
        largest, F.sum("load").alias("load"), F.count("*").alias("parts")
    )
    layouts = groups.where(F.col("parts") > 1).select(
        "group",
        F.col("core.root").alias("core_root"),
        F.ceil(F.col("load") - F.col("core.load")).alias("loose_blocks"),
        F.ceil("core.load").alias("core_blocks"),
    )
    return stage_with_metrics(layouts, most_loose_blocks=F.max("loose_blocks"))


def _tiles_beyond_core(crowded: DataFrame, layouts: DataFrame) -> DataFrame:
    """Reassign each group's members to blocks, non-core first, and pair each non-core block with every other block."""
    in_core = F.col("root") == F.col("core_root")
    n_non_core = F.col("loose_blocks")
    n_core = F.col("core_blocks")
    block_id = F.when(in_core, n_non_core + _hash_bucket("again", n_core)).otherwise(
        _hash_bucket("again", n_non_core)
    )
    partners = F.sequence(
        F.lit(0).cast("long"),
        F.when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1,
    )
    paired = salted_join(crowded, layouts, ["group"]).withColumn("home", block_id)
    paired = paired.withColumn("partner", F.explode(partners)).where(
        F.col("partner") != F.col("home")
    )
    tile = F.least("home", "partner") * (n_non_core + n_core) + F.greatest(
        "home", "partner"
    )
    return paired.withColumns(
        {"tile": tile, "on_panel": F.lit(False), "goes_on": F.lit(False)}
    )


def _compare_tiles(tiled: DataFrame, similarity_fn: Similarity) -> DataFrame:
    """Assign each member a ``root``: the first member of its connected component in the tile, sorting pivots first.

    Members that are their own root are dropped, unless they continue to the second pass and so retain their payload.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, offsets = batch["members"].flatten(), lengths_to_offsets(
                batch["members"].value_lengths().to_numpy()
            )
            ids = members.field("id").to_numpy()
            payloads = members.field("payload")
            roots = np.empty_like(ids)
            for start, stop in itertools.pairwise(offsets.tolist()):
                roots[start:stop] = ids[start:stop][
                    _find_component_roots(similarity_fn(payloads[start:stop]))
                ]
            needs_second_pass = members.field("goes_on").to_numpy(zero_copy_only=False)
            output_idx = np.flatnonzero(needs_second_pass | (roots != ids))
            groups = batch["group"].take(offsets_to_row_indices(offsets)[output_idx])
            member_cols = {
                name: members.field(name).take(output_idx)
                for name in ("member", "load", "id")
            }
            output_payloads = payloads.take(
                pa.array(output_idx, mask=~needs_second_pass[output_idx])
            )
            yield pa.record_batch(
                {
                    "group": groups,
                    **member_cols,
                    "root": roots[output_idx],
                    "payload": output_payloads,
                }
            )

    # Tiles are compute-heavy relative to their size in bytes, so partitions must not be coalesced by size.
    repartitioned = tiled.repartition(
        settings.SHUFFLE_PARTITIONS.get(tiled.sparkSession), "group", "tile"
    )
    member = F.struct(
        (~F.col("on_panel")).alias("off_panel"),
        "id",
        "member",
        "load",
        "goes_on",
        "payload",
    )
    tiles = repartitioned.groupBy("group", "tile").agg(
        F.sort_array(F.collect_set(member)).alias("members")
    )
    schema = f"group long, member long, load double, id long, root long, payload {dict(tiled.dtypes)['payload']}"
    return map_batches(tiles, compare, schema)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    if adjacency[0].all():
        return np.zeros(len(adjacency), np.int64)
    roots = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        frontier = unvisited.argmax(keepdims=True)
        root = frontier[0]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
