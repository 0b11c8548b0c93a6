import math
from collections import defaultdict

import numpy as np
import pytest

from roadledger.llm import jobs
from roadledger.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from roadledger.llm.neighbours import IndexLayout, PostingIndex
from roadledger.sources.tables import create_small_df
from tests.llm.corpus import read_rows


def embeddings(spark, rows, element_type="double"):
    return create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def l2_normalise(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def recall_against_brute_force(results, vectors, query_ids, k):
    """Return recall@k, asserting each query has ``k`` ranked neighbours with exact scores. IDs are row indices."""
    points = l2_normalise(np.array(vectors, np.float64))
    by_query = defaultdict(list)
    for row in sorted(results):
        by_query[row.query_id].append(row)
    assert sorted(by_query) == list(query_ids)
    hits = 0
    for query_id, rows in by_query.items():
        scores = (points * points[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], abs=1e-14
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(by_query))


def test_nearest_vectors_job_reaches_90_percent_recall(spark, sample_dir):
    vectors = [
        vector
        for _, vector in sorted(
            read_rows(sample_dir, "embeddings", "vec_id", "embedding")
        )
    ]
    results = jobs.nearest_vectors(spark, sample_dir).collect()
    recall = recall_against_brute_force(results, vectors, range(0, len(vectors), 50), 5)
    assert recall >= 0.9 and results[0].measured_recall == pytest.approx(recall)


@pytest.mark.parametrize("shape", ["noise", "clusters", "a third are copies"])
def test_recall_generalises_beyond_sampled_queries(spark, shape):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 24))
    if shape == "clusters":
        points += 4 * rng.normal(size=(60, 24))[rng.integers(60, size=6000)]
    if shape == "a third are copies":
        points[rng.random(6000) < 1 / 3] = points[0]
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    index = PostingIndex.build(
        vectors_df, IndexLayout(sample_size=3000, block_size=256)
    )
    assert index.vectors.count() == len(points) < index.sizes.sum()
    result = index.search(vectors_df.where("vec_id % 4 = 0"), 5, test_queries=200)
    assert (
        recall_against_brute_force(result.table.collect(), points, range(0, 6000, 4), 5)
        >= 0.93
    )
    assert result.ratio < 2


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 0.0]),
        (7, [1e300, 0.0]),
        *[(8, [0.0, -1e-300])] * 2,
        (8, [5.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 100)]
    )
    vectors_df = vectors_df.selectExpr(
        "*", "1 AS lists", "2 AS score", "3 AS block", "4 AS count"
    )
    result_df = (
        PostingIndex.build(vectors_df)
        .search(vectors_df.where("vec_id = 0 OR vec_id >= 100"), 5)
        .table
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 7, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 8, 0.0),
    ]


@pytest.mark.parametrize("count", [0, 700])
def test_reloaded_index_returns_same_results(spark, tmp_path, count):
    vectors_df = embeddings(
        spark,
        enumerate(np.random.default_rng(3).normal(size=(count, 6)).tolist()),
        "float",
    )
    built = PostingIndex.build(vectors_df, IndexLayout(replicas=2))
    built.save(str(tmp_path))
    loaded = PostingIndex.load(spark, str(tmp_path))
    queries_df = vectors_df.where("vec_id < 20")
    assert loaded.layout == built.layout
    assert sorted(loaded.search(queries_df, 3).table.collect()) == sorted(
        built.search(queries_df, 3).table.collect()
    )


def test_single_vector_has_no_neighbours(spark):
    vectors_df = embeddings(spark, [(0, [1.0])], "float")
    assert PostingIndex.build(vectors_df).search(vectors_df, 5).table.isEmpty()


def test_graph_finds_nearest_centroids_and_prunes_by_distance_ratio():
    points = l2_normalise(np.random.default_rng(2).normal(size=(8000, 8))).astype(
        np.float32
    )
    graph = CentroidGraph.over(fit_balanced_centroids(points, 500))
    distances = 2 - 2 * points @ graph.centroids.T
    rows, nodes, _ = graph.search(points, beam=1, ratio=2.5)
    expected = set(
        zip(*np.nonzero(distances <= 2.5 * distances.min(axis=1, keepdims=True)))
    )
    assert len(expected ^ set(zip(rows, nodes))) < 0.02 * len(expected)

    rows, nodes = graph.assign(points, beam=12, replicas=3, ratio=1.3)
    assert set(np.bincount(rows)) == {1, 2, 3} and len(np.bincount(rows)) == len(points)
    assert np.bincount(nodes).max() < 2.5 * len(nodes) / 500
