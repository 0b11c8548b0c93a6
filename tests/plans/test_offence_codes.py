"""Tests for the offence classifier: driver result size, and equivalence after dropping empty hash buckets."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StringIndexer
from pyspark.sql import functions as F

from roadledger.operators.phrases import character_ngrams
from roadledger.plans.models.evaluation import held_out, save_and_reload_model
from roadledger.plans.models.offence_codes import (
    train_offence_classifier,
    predict_codes,
)
from roadledger.sources.tables import create_small_df
from tests.support.work import measured_work

NUM_FEATURES = 2**14
# The charges, their codes and their typos are synthetic.
CODES = {
    "drove too fast": "SPEEDING",
    "excess speed": "SPEEDING",
    "drove after drinking": "ALCOHOL",
    "open bottle": "ALCOHOL",
    "no insurance": "COVER",
    "cover out of date": "COVER",
}


def make_archive_df(spark, examples):
    rows = [
        (example_id, *example) for example_id, example in enumerate(list(examples) * 20)
    ]
    return create_small_df(
        spark, rows, "example_id long, charge string, offence_code string"
    )


def make_phrases_df(spark, texts):
    return create_small_df(spark, [(text,) for text in texts], "phrase string")


def test_solver_iterations_do_not_collect_empty_hash_buckets(spark, tmp_path):
    with measured_work(spark) as metrics:
        model = train_offence_classifier(
            make_archive_df(spark, CODES.items()), str(tmp_path)
        )
    dense_gradient_bytes = NUM_FEATURES * len(set(CODES.values())) * 8
    assert metrics.result_bytes < 3 * dense_gradient_bytes
    assert dict(predict_codes(model, make_phrases_df(spark, CODES)).collect()) == CODES


def test_probabilities_match_model_fitted_on_all_hash_buckets(spark, tmp_path):
    archive_df = make_archive_df(spark, CODES.items())
    ngrams = character_ngrams(F.col("phrase"), 4)
    train_df = (
        archive_df.where(~held_out("example_id"))
        .groupBy(F.col("charge").alias("phrase"), "offence_code")
        .count()
    )
    stages = [
        StringIndexer(
            inputCol="offence_code", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="ngrams",
            outputCol="present",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        LogisticRegression(
            weightCol="count",
            fitIntercept=False,
            regParam=1e-4,
            standardization=False,
            tol=1e-3,
        ),
    ]
    baseline = save_and_reload_model(
        Pipeline(stages=stages).fit(train_df.withColumn("ngrams", ngrams)),
        str(tmp_path / "plain"),
    )
    test_df = make_phrases_df(
        spark, [*CODES, "drove too fsat", "open bottle under a jacket", "zigzag", "a"]
    )

    def predict_proba(model):
        return np.array(
            [
                row["probability"]
                for row in model.transform(
                    test_df.withColumn("ngrams", ngrams)
                ).collect()
            ]
        )

    assert predict_proba(
        train_offence_classifier(archive_df, str(tmp_path))
    ) == pytest.approx(predict_proba(baseline), abs=1e-9)


@pytest.mark.parametrize("texts", [("a", "b"), ("excess speed", "excess speed")])
def test_predicts_null_without_discriminative_features(spark, tmp_path, texts):
    model = train_offence_classifier(
        make_archive_df(spark, zip(texts, ["SPEEDING", "COVER"])), str(tmp_path)
    )
    assert dict(
        predict_codes(model, make_phrases_df(spark, texts)).collect()
    ) == dict.fromkeys(texts)
