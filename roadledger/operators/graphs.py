"""Bipartite graph algorithms on a table of distinct edges between nodes and hubs, such as crashes and vehicles.

Two nodes are neighbours if they share a hub. A hub's node pairs are never enumerated, so the cost of a large hub is
linear in its edges. Every loop runs to convergence, and each iteration is staged, which truncates the lineage and lets
the job survive executor loss.
"""

import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.operators.groups import filter_duplicate_key_rows, union_by_name
from roadledger.operators.joins import salted_join
from roadledger.operators.skew import find_hot_keys
from roadledger.sources.scratch import (
    AppendableStagingTable,
    StagedTable,
    stage,
    stage_with_metrics,
)

# Most graphs converge within these passes. Beyond them, the extra work to traverse long chains quickly pays off.
_PLAIN_SEARCH_PASSES = 8
_PLAIN_PEELING_PASSES = 6
_PEELS_PER_PASS = 3
_PASSES_BETWEEN_PRUNINGS = 4
_MAX_WALKS = 16


def find_connected_components(edges: DataFrame, node: str, hub: str) -> DataFrame:
    """Return each ``node`` with ``group_id``, the smallest node in its component. That smallest node is omitted."""
    min_node_per_hub = edges.groupBy(hub).agg(F.min(node).alias("low"))
    star_edges = salted_join(edges, min_node_per_hub, [hub]).select(
        F.col(node).alias("high"), "low"
    )
    return contract_to_stars(star_edges).toDF(node, "group_id")


def contract_to_stars(pairs: DataFrame) -> DataFrame:
    """Contract ``high``-to-``low`` edges into one edge from each node to the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log n iterations.
    """
    edges = stage_with_metrics(
        pairs.where(F.col("high") != F.col("low")).distinct(), moved=F.count("*")
    )
    while edges.totals["moved"]:
        stars = _small_star(_large_star(edges.table), skewed_like=edges.table)
        edges = _replace_staged_result(edges, stars, moved=F.count_if("moved"))
    return edges.table.select("high", "low")


def _replace_staged_result(
    previous: StagedTable, df: DataFrame, **metrics: Column
) -> StagedTable:
    """Stage an iteration's result and free the storage used by the previous one."""
    staged = stage_with_metrics(df, **metrics)
    previous.discard()
    return staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect the low endpoint of every edge to that node's own smallest neighbour."""
    # Deriving the join key from an aggregate function forces a new shuffle, which Spark needs to split a skewed join.
    parents = (
        edges.groupBy("high")
        .agg(F.max("high").alias("low"), F.min("low").alias("lower"))
        .drop("high")
    )
    return salted_join(edges, parents, ["low"], "left").select(
        "high",
        F.coalesce("lower", "low").alias("low"),
        F.col("lower").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, skewed_like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them. Hot nodes are processed per salt bucket."""
    hot_keys = find_hot_keys(skewed_like, ["high"])
    is_lowest = F.col("low") == F.col("lowest")
    return (
        hot_keys.salt(edges)
        .withColumn(
            "lowest", F.min("low").over(Window.partitionBy(*hot_keys.salted_keys))
        )
        .select(
            F.when(is_lowest, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | ~is_lowest | hot_keys.is_salted).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, node: str, hub: str
) -> DataFrame:
    """Return each reachable node's nearest ``source`` and distance in ``hops``, breaking ties by smallest source.

    Each iteration propagates only the frontier: the labels that the previous one improved. Every few iterations, nodes
    with final labels are pruned along with their edges, so later iterations process less data. A long-running search
    also uses shortcuts through sparse regions of the graph, whose length doubles every iteration.
    """
    spark = edges.sparkSession
    edges = edges.select(F.col(node).alias("node"), F.col(hub).alias("hub"))
    hot_nodes = find_hot_keys(edges, ["node"])
    hot_hubs = find_hot_keys(edges, ["hub"])
    min_label = F.min("label").alias("label")
    min_hops = F.min("label.hops")

    def add_hops(hops: Column | int) -> Column:
        return (
            F.col("label").withField("hops", F.col("label.hops") + hops).alias("label")
        )

    labels = AppendableStagingTable(spark)
    previous_labels = []
    shortcut_tables = None
    initial_label = F.struct(F.lit(0).alias("hops"), F.col(node).alias("source"))
    frontier = labels.add(
        sources.select(F.col(node).alias("node"), initial_label.alias("label"))
    )
    for iteration in itertools.count():
        if not frontier.rows:
            break
        if iteration and iteration % _PASSES_BETWEEN_PRUNINGS == 0:
            # All later candidates derive from the frontier, so a label with fewer hops than its minimum is final.
            is_final = F.col("label.hops") < frontier.totals["fewest_hops"]
            previous_labels.append(labels.read())
            edges = stage(
                hot_nodes.join(edges, previous_labels[-1].where(is_final), "left_anti")
            )
            labels = AppendableStagingTable(spark)
            labels.add(previous_labels[-1].where(~is_final))
        if iteration == _PLAIN_SEARCH_PASSES:
            shortcut_tables = _iter_shortcuts(edges)

        hub_labels = hot_nodes.join(edges, frontier.table).groupBy("hub").agg(min_label)
        candidates = hot_hubs.join(edges, hub_labels).select("node", add_hops(1))
        if shortcut_tables:
            shortcut_labels = next(shortcut_tables).join(frontier.table, "node")
            shortcut_labels = shortcut_labels.select(
                F.col("end").alias("node"), add_hops(F.col("length"))
            )
            candidates = candidates.unionByName(
                shortcut_labels.join(
                    edges.select("node").distinct(), "node", "left_semi"
                )
            )
        known_labels = labels.read().toDF("known_node", "known_label")
        is_no_better = (F.col("node") == F.col("known_node")) & (
            F.col("label") >= F.col("known_label")
        )
        improved_labels = (
            candidates.groupBy("node")
            .agg(min_label)
            .join(known_labels, is_no_better, "left_anti")
        )
        frontier = labels.add(improved_labels, fewest_hops=min_hops)
    final_labels = (
        union_by_name([*previous_labels, labels.read()]).groupBy("node").agg(min_label)
    )
    return final_labels.select(F.col("node").alias(node), "label.*")


def _iter_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield cumulative tables of walks (``node``, ``end``, ``length``) in sparse regions, doubling the length each time.

    Nodes with a single hub are dead ends and are excluded. After concatenating two walks, only the longest results
    whose endpoints have no shorter connection are kept, which drops walks that backtrack. A node that would start or
    end more than ``_MAX_WALKS`` walks is in a dense region and gets no shortcuts, which prevents hot keys.
    """

    def filter_by_degree(df: DataFrame, key: str, condition: Column) -> DataFrame:
        return stage(
            salted_join(
                df, df.groupBy(key).count().where(condition), [key], "left_semi"
            )
        )

    def filter_sparse(walks: DataFrame) -> DataFrame:
        max_degree = F.greatest(
            *(
                F.count("*").over(Window.partitionBy(endpoint))
                for endpoint in ("node", "end")
            )
        )
        return (
            walks.withColumn("crowding", max_degree)
            .where(F.col("crowding") <= _MAX_WALKS)
            .drop("crowding")
        )

    def concat_walks(walks: DataFrame) -> DataFrame:
        joined = walks.toDF("node", "middle", "first").join(
            walks.toDF("middle", "end", "second"), "middle"
        )
        return joined.select("node", "end", F.col("first") + F.col("second")).where(
            F.col("node") != F.col("end")
        )

    def keep_shortest(walks: DataFrame) -> DataFrame:
        return walks.groupBy("node", "end").agg(F.min("length").alias("length"))

    inner_edges = filter_by_degree(edges, "node", F.col("count").between(2, _MAX_WALKS))
    inner_edges = filter_by_degree(
        inner_edges, "hub", F.col("count").between(2, _MAX_WALKS)
    )
    pairs = inner_edges.join(inner_edges.withColumnRenamed("node", "end"), "hub").where(
        F.col("node") != F.col("end")
    )
    one_hop_walks = stage(
        filter_sparse(pairs.select("node", "end", F.lit(1).alias("length")).distinct())
    )

    shortcuts = AppendableStagingTable(edges.sparkSession)
    walks = shortcuts.add(
        filter_sparse(keep_shortest(one_hop_walks.union(concat_walks(one_hop_walks))))
    )
    length, max_length = 2, walks.rows
    while True:
        yield shortcuts.read()
        length *= 2
        if walks.rows and length < max_length:
            candidates = keep_shortest(
                shortcuts.read().union(concat_walks(walks.table))
            )
            walks = shortcuts.add(
                filter_sparse(candidates.where(F.col("length") >= length - 1))
            )


def find_two_core(edges: DataFrame, node: str, hub: str) -> DataFrame:
    """Return the 2-core: the largest set of edges in which every node and every hub has degree at least two."""
    remaining = stage_with_metrics(_peel_leaves(edges.select(node, hub), node, hub))
    for iteration in itertools.count(1):
        if iteration % _PLAIN_PEELING_PASSES == 0:
            remaining = _replace_staged_result(
                remaining, _drop_dangling_chains(remaining.table, node, hub)
            )
        previous_count = remaining.rows
        remaining = _replace_staged_result(
            remaining, _peel_leaves(remaining.table, node, hub)
        )
        if remaining.rows == previous_count:
            return remaining.table


def _peel_leaves(edges: DataFrame, node: str, hub: str) -> DataFrame:
    """Drop edges whose node or hub has degree one, repeating ``_PEELS_PER_PASS`` times."""
    for hot_keys in (
        find_hot_keys(edges, [node]),
        find_hot_keys(edges, [hub]),
    ) * _PEELS_PER_PASS:
        edges = filter_duplicate_key_rows(edges, hot_keys)
    return edges


def _drop_dangling_chains(edges: DataFrame, node: str, hub: str) -> DataFrame:
    """Remove all unbranched chains that end in a leaf in one step. Peeling only shortens them one edge at a time."""
    edge = F.struct(node, hub).alias("link")
    endpoints = union_by_name(edges.select(edge, side) for side in (node, hub)).select(
        "link", F.struct(node, hub).alias("end")
    )
    low_degree_vertices = endpoints.groupBy("end").count().where(F.col("count") <= 2)
    low_degree_endpoints = stage(salted_join(endpoints, low_degree_vertices, ["end"]))
    chains = find_connected_components(low_degree_endpoints, "link", "end")
    chain_id = F.coalesce("group_id", "link").alias("chain")
    chain_edges = stage(
        low_degree_endpoints.join(chains, "link", "left").select(
            "link", chain_id, "count"
        )
    )
    dangling_chains = chain_edges.where(F.col("count") == 1).select("chain")
    dangling_edges = salted_join(
        chain_edges, dangling_chains, ["chain"], "left_semi"
    ).select("link.*")
    return edges.join(dangling_edges, [node, hub], "left_anti")
