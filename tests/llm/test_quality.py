import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from roadledger.llm import jobs
from roadledger.llm.quality import Ftrl, HashedNgrams, QualityModel, train_quality_model
from roadledger.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    random_prose,
    read_rows,
    with_clashing_columns,
    words,
    write_corpus,
)


def make_prose_and_junk_docs(count: int) -> list[tuple[int, str]]:
    """Generate synthetic documents: prose for odd IDs and symbol-separated words for even IDs."""
    rng = random.Random(1)
    return [
        (doc_id, (" " if doc_id % 2 else "$$$ ").join(words(rng, 40)))
        for doc_id in range(count)
    ]


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def test_held_out_recall_exceeds_90_percent_per_class(spark, sample_dir):
    true_labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = jobs.quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_rows(sample_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def compute_scores(held_out_label):
        label_rows = [
            (n, held_out_label if zlib.crc32(str(n).encode()) % 4 == 2 else n % 2)
            for n in range(60)
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("labels"),
            documents=make_prose_and_junk_docs(60),
            labels=label_rows,
        )
        return sorted(jobs.quality_scores(spark, corpus_dir).collect())

    assert compute_scores(0) == compute_scores(1)


def test_sharded_training_learns_from_capped_sample_regardless_of_partitioning(spark):
    rows = make_prose_and_junk_docs(400)
    labels_df = labels(
        spark, [*((n, n % 2) for n in range(300)), *((n, 1) for n in range(1000, 9000))]
    )
    options = {"max_examples": 120, "shard_examples": 50, "epochs": 2}
    model = train_quality_model(documents(spark, rows), labels_df, **options)
    retrained = train_quality_model(
        documents(spark, rows[::-1] * 2).repartition(7),
        labels_df.union(labels_df),
        **options,
    )
    assert np.array_equal(model.weights, retrained.weights)
    assert all(
        (row.score > 0.5) == row.doc_id % 2
        for row in model.score(documents(spark, rows[300:])).collect()
    )


def test_scores_edge_case_rows(spark):
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_prose(random.Random(2), 200_000)], 100),
        (None, "no id"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, make_prose_and_junk_docs(40) + edge_case_rows)
    )
    labels_df = labels(
        spark,
        [
            *((n, n % 2) for n in range(40)),
            (None, 1),
            (100, 1),
            (101, None),
            (102, 7),
            (3, 0),
        ],
    )
    scored_df = train_quality_model(
        docs_df, with_clashing_columns(labels_df), epochs=1
    ).score(docs_df)
    assert_passed_through(scored_df)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert len(scores) == 40 + len(edge_case_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[100] == scores[101] == scores[102]


def test_model_round_trips_through_save_and_load(spark, tmp_path):
    model = QualityModel(
        HashedNgrams(bits=8, longest=3), np.random.default_rng(0).normal(size=256)
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert loaded.features == model.features and np.array_equal(
        loaded.weights, model.weights
    )


def test_scores_are_one_half_with_empty_training_set(spark):
    docs_df = documents(spark, make_prose_and_junk_docs(4))
    assert {
        row.score
        for row in train_quality_model(docs_df, labels(spark, []))
        .score(docs_df)
        .collect()
    } == {0.5}


def test_features_have_unit_norm_and_are_independent_of_batch():
    features = HashedNgrams()
    offsets, indices, values = features.of(pa.array(["so so", "so far, so good", None]))
    _, single_indices, single_values = features.of(pa.array(["so far, so good"]))
    assert indices[offsets[1] : offsets[2]].tolist() == single_indices.tolist()
    assert values[offsets[1] : offsets[2]].tolist() == single_values.tolist()
    # The bias term, four distinct unigrams, four word bigrams and three distinct word-shape bigrams.
    assert len(single_indices) == 1 + 4 + 4 + 3 and np.linalg.norm(
        single_values[1:]
    ) == pytest.approx(1)


def test_ftrl_update_matches_published_algorithm():
    rng = random.Random(3)
    ftrl = Ftrl(alpha=0.5, beta=1.0, l1=0.2, l2=0.1)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    for _ in range(100):
        x, label = {i: rng.random() for i in rng.sample(range(6), 3)}, rng.randint(0, 1)
        ftrl.learn(state, np.array(list(x)), np.array(list(x.values())), label)
        inverse_rates = {i: (1.0 + math.sqrt(n[i])) / 0.5 + 0.1 for i in x}
        w = {
            i: (
                0
                if abs(z[i]) <= 0.2
                else -(z[i] - math.copysign(0.2, z[i])) / inverse_rates[i]
            )
            for i in x
        }
        p = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x)))
        for i in x:
            g = (p - label) * x[i]
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / 0.5 * w[i]
            n[i] += g * g
    assert state == pytest.approx(np.array([z, n]))
