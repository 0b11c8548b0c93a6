import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from roadledger.llm import group_links, jobs, minhash
from roadledger.llm.group_links import find_spanning_edges
from roadledger.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from roadledger.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    random_prose,
    read_rows,
    with_clashing_columns,
    words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(doc_shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets.items()
    )


def make_near_duplicate(rng, base, n_edits):
    """Return a copy of ``base`` with ``n_edits`` randomly chosen words replaced."""
    edited = list(base)
    for pos in rng.sample(range(len(base)), n_edits):
        edited[pos] = f"x{rng.random()}"
    return edited


def test_near_duplicates_job_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert sorted(
        map(tuple, jobs.near_duplicates(spark, sample_dir).collect())
    ) == brute_force(rows, 85)


def test_borderline_duplicates_chains_and_edge_cases_match_brute_force(
    spark, as_if_large
):
    rng = random.Random(1)
    base = words(rng, 90)
    chain = [words(rng, 120)]
    long_doc = words(rng, 120_000)
    for _ in range(40):
        chain.append(make_near_duplicate(rng, chain[-1], 1))
    borderline_docs = [
        make_near_duplicate(rng, base, rng.choice([1, 2, 2, 2, 3])) for _ in range(700)
    ]
    texts = [
        " ".join(text)
        for text in [
            *borderline_docs,
            *chain,
            long_doc,
            make_near_duplicate(rng, long_doc, 50),
        ]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\tb ",
        "b a",
        "É",
        "é",
        *[random_prose(rng, 30)] * 200,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    actual = cluster_near_duplicates(
        documents(spark, rows), MinHash(threshold=0.85)
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force(rows, 85)


def test_prunes_candidates_sharing_only_a_passage_and_keeps_true_pairs(
    spark, monkeypatch
):
    rng = random.Random(4)
    remaining_counts = []
    original_tiles_beyond_core = group_links._tiles_beyond_core

    def count_and_tile(large_groups_df, layouts):
        remaining_counts.append(large_groups_df.select("member").distinct().count())
        return original_tiles_beyond_core(large_groups_df, layouts)

    monkeypatch.setattr(minhash, "_BLOCK_MEMBERS", 8)
    monkeypatch.setattr(group_links, "_tiles_beyond_core", count_and_tile)
    passage = words(rng, 100)
    texts = [passage + words(rng, 30) for _ in range(400)]
    rows = list(
        enumerate(
            " ".join(text)
            for text in [
                *texts,
                *(make_near_duplicate(rng, text, 1) for text in texts[:20]),
            ]
        )
    )
    actual = cluster_near_duplicates(
        documents(spark, rows), MinHash(threshold=0.85)
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force(rows, 85)
    assert max(remaining_counts) <= 40


def test_similarity_threshold_is_inclusive(spark):
    first = [f"a{n}" for n in range(24)]
    second = [f"b{n}" for n in range(23)]
    rows = list(
        enumerate(" ".join(text) for text in (first, first[:21], second, second[:20]))
    )
    actual = cluster_near_duplicates(
        documents(spark, rows), MinHash(threshold=0.85)
    ).collect()
    assert [(row.n_shingles, row.component_id) for row in sorted(actual)] == [
        (20, 0),
        (17, 0),
        (19, 2),
        (16, 3),
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, either_size
):
    rng = random.Random(2)
    text_a = random_prose(rng, 50)
    text_b = random_prose(rng, 50)
    rows = [
        (4, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (None, text_a),
        (5, None),
        (6, None),
    ]
    rows += [(7, text_b), (7, text_a), (8, text_b)]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_passed_through(deduplicated_df)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        2: 1,
        None: 2,
        5: 1,
        6: 1,
    }


def test_signatures_estimate_jaccard_similarity():
    rng = random.Random(3)
    config = MinHash()
    errors = []
    for n_edits in list(range(30)) * 4:
        base = words(rng, 200)
        texts = [" ".join(base), " ".join(make_near_duplicate(rng, base, n_edits))]
        a, b = map(shingles, texts)
        n_matches = config.agreements(
            config.sketch(pa.array(texts)).field("signature")
        )[0, 1]
        errors.append(n_matches / config.minima - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.045


@pytest.mark.parametrize(
    "spread", [40, 900, 5000], ids=["one mass", "chains", "mostly alone"]
)
def test_large_groups_preserve_connectivity_without_emitting_all_pairs(spark, spread):
    rng = random.Random(spread)
    values = {member_id: rng.randrange(spread) for member_id in range(600)}
    members_df = create_small_df(
        spark,
        [(n % 2, n, 1 / 40) for n in values],
        "group long, member long, load double",
    )
    payloads_df = create_small_df(
        spark, values.items(), "id long, payload long"
    ).selectExpr("*", "id AS member")
    is_close = lambda tile: abs(np.subtract.outer(tile, tile)) <= 6
    find_isolated_stub = lambda df: df.limit(0)
    edges = find_spanning_edges(
        members_df, payloads_df, is_close, find_isolated_stub
    ).collect()
    pairs = [
        (a, b)
        for a, b in itertools.combinations(values, 2)
        if a % 2 == b % 2 and abs(values[a] - values[b]) <= 6
    ]
    assert connected_components(values, edges) == connected_components(values, pairs)
    assert len(edges) < 10 * len(values)
