"""Test the graph algorithms against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from roadledger.operators.graphs import (
    find_connected_components,
    find_nearest_sources,
    find_two_core,
)
from roadledger.sources import scratch
from roadledger.sources.tables import create_small_df
from tests.support.plain_sql import assert_same_rows
from tests.support.work import measured_work

Edges = set[tuple[int, str]]


def make_skewed_graph() -> Edges:
    """Build a random graph with one high-degree node and one high-degree hub."""
    rng = random.Random(3)
    links = {(rng.randrange(150), f"h{rng.randrange(150)}") for _ in range(200)}
    return (
        links
        | {(999, f"h{n}") for n in range(0, 150, 4)}
        | {(n, "crowd") for n in range(140, 190)}
    )


def chains() -> Edges:
    """Build a long chain with shuffled IDs, a cycle at one end and a branch at the other, plus a separate cycle."""
    ids = random.Random(4).sample(range(2000), k=2000)
    node_pairs = [(n, n + 1) for n in range(1500)] + [(0, 200)]
    node_pairs += [(1200, 1501)] + [(n, n + 1) for n in range(1501, 1800)]
    node_pairs += [(n, n + 1) for n in range(1801, 1999)] + [(1999, 1801)]
    return {
        (ids[endpoint], f"h{hub_id}")
        for hub_id, pair in enumerate(node_pairs)
        for endpoint in pair
    }


def search(links: Edges, sources: list[int]) -> dict[int, tuple[int, int]]:
    """Map each reachable node to (hop count, nearest source) using multi-source breadth-first search."""
    hubs_by_node = defaultdict(list)
    nodes_by_hub = defaultdict(list)
    for node, hub in links:
        hubs_by_node[node].append(hub)
        nodes_by_hub[hub].append(node)
    queue = sorted(sources)
    visited = {node: (0, node) for node in queue}
    for node in queue:
        for neighbour in (
            other
            for hub in hubs_by_node[node]
            for other in nodes_by_hub[hub]
            if other not in visited
        ):
            visited[neighbour] = (visited[node][0] + 1, visited[node][1])
            queue.append(neighbour)
    return visited


def check_groups(spark, links: Edges) -> None:
    root_by_node = {}
    for node in sorted(node for node, _ in links):
        if node not in root_by_node:
            root_by_node |= dict.fromkeys(search(links, [node]), node)
    components_df = find_connected_components(
        create_small_df(spark, links, "node int, hub string"), "node", "hub"
    )
    assert_same_rows(
        components_df.collect(),
        [(node, root) for node, root in root_by_node.items() if node != root],
    )


def check_distances(spark, links: Edges) -> None:
    sources = [7, 8, 120, 5000]
    edges_df = create_small_df(spark, links, "node int, hub string")
    distances_df = find_nearest_sources(
        edges_df,
        create_small_df(spark, [(node,) for node in sources], "node int"),
        "node",
        "hub",
    )
    assert_same_rows(
        distances_df.collect(),
        [(node, *label) for node, label in search(links, sources).items()],
    )


def check_core(spark, links: Edges) -> None:
    core, previous_core = links, None
    while core != previous_core:
        degree = Counter(endpoint for edge in core for endpoint in edge)
        core, previous_core = {
            edge for edge in core if all(degree[endpoint] > 1 for endpoint in edge)
        }, core
    assert core
    assert_same_rows(
        find_two_core(
            create_small_df(spark, links, "node int, hub string"), "node", "hub"
        ).collect(),
        core,
    )


CHECKS = [check_groups, check_distances, check_core]


@pytest.mark.parametrize("check", CHECKS)
def test_skewed_graph_matches_reference(spark, as_if_large, check):
    check(spark, make_skewed_graph())


@pytest.mark.parametrize("check", CHECKS)
def test_long_chains_converge_in_few_iterations(spark, check):
    staging_calls = []
    with pytest.MonkeyPatch.context() as patch:
        new_folder = scratch.new_folder
        patch.setattr(
            scratch,
            "new_folder",
            lambda *args: staging_calls.append(args) or new_folder(*args),
        )
        check(spark, chains())
    assert len(staging_calls) < 60


@pytest.mark.parametrize(
    "third", [lambda n: n + 2000, lambda n: n + 2], ids=["with a leaf", "overlapping"]
)
def test_long_chain_of_three_node_hubs_converges_in_few_iterations(
    spark, monkeypatch, third
):
    staging_calls, new_folder = [], scratch.new_folder
    monkeypatch.setattr(
        scratch,
        "new_folder",
        lambda *args: staging_calls.append(args) or new_folder(*args),
    )
    check_distances(
        spark, {(node, f"h{n}") for n in range(1120) for node in (n, n + 1, third(n))}
    )
    assert len(staging_calls) < 60


def test_later_iterations_skip_converged_edges(spark):
    large_hub_df = spark.range(100, 100_100).selectExpr("id AS node", "0L AS hub")
    chain_df = spark.range(24).selectExpr(
        "explode(array(id, id + 1)) AS node", "id AS hub"
    )
    edges_df = scratch.stage(large_hub_df.union(chain_df))
    sources_df = spark.range(1).toDF("node")
    with measured_work(spark) as metrics:
        distances_df = find_nearest_sources(edges_df, sources_df, "node", "hub")
    assert distances_df.groupBy().max("hops").first()[0] == 24
    # An iteration over the full graph reads each edge three times, and the chain needs at least twelve iterations.
    assert metrics.rows_read < 24 * 100_000
