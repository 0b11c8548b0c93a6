"""Train an offence code classifier on the archive of manually labelled charges."""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StringIndexer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_or_zero
from roadledger.operators.phrases import character_ngrams, normalise_phrase
from roadledger.plans.models.evaluation import (
    fit_to_convergence,
    held_out,
    report_score,
    save_and_reload_model,
)
from roadledger.sources import files
from roadledger.sources.scratch import stage


def train_offence_classifier(
    coded_charges: DataFrame, folder: str
) -> PipelineModel | None:
    """Fit, save and evaluate a logistic regression on IDF-weighted character n-grams.

    Return None if the training set has fewer than two distinct codes. Identical examples are aggregated into one
    weighted row. The model has no intercept, so text unlike any training example gets near-uniform class
    probabilities and is assigned no code.
    """
    normalised_df = coded_charges.select(
        normalise_phrase(F.col("charge")).alias("phrase"),
        "offence_code",
        held_out("example_id"),
    )
    examples = (
        normalised_df.toDF("phrase", "truth", "held_out")
        .dropna()
        .where(F.col("phrase") != "")
    )
    examples = stage(examples.groupBy(*examples.columns).count())
    train_df = examples.where(~F.col("held_out"))
    if train_df.select("truth").distinct().limit(2).count() < 2:
        return None
    ngrams_df = _with_ngrams(train_df)
    regression = LogisticRegression(
        weightCol="count",
        fitIntercept=False,
        regParam=1e-4,
        standardization=False,
        maxIter=1000,
        tol=1e-3,
    )
    fitted_model = fit_to_convergence(
        Pipeline(stages=[*_fit_feature_stages(ngrams_df), regression]), ngrams_df
    )
    model = save_and_reload_model(fitted_model, files.join(folder, "model"))

    weight = F.col("count")
    metrics = predict_codes(model, examples.where("held_out")).agg(
        sum_or_zero(weight).alias("rows"),
        F.try_divide(
            sum_or_zero(F.when(F.col("offence_code") == F.col("truth"), weight)),
            F.sum(weight),
        ).alias("accuracy"),
    )
    report_score(coded_charges.sparkSession, folder, metrics.first().asDict())
    return model


def predict_codes(model: PipelineModel | None, phrases: DataFrame) -> DataFrame:
    """Add the predicted ``offence_code`` for each ``phrase``, or null if confidence is low or ``model`` is None."""
    if model is None:
        return phrases.withColumn("offence_code", F.lit(None).cast("string"))
    indexer, *scoring_stages = model.stages
    # The confidence threshold is the midpoint between the uniform class probability and 1.
    is_confident = (
        F.array_max(vector_to_array(F.col("probability")))
        > (1 + 1 / len(indexer.labels)) / 2
    )
    code = F.when(
        is_confident, F.lit(indexer.labels)[F.col("prediction").cast("int")]
    ).alias("offence_code")
    return (
        PipelineModel(scoring_stages)
        .transform(_with_ngrams(phrases))
        .select(*phrases.columns, code)
    )


def _fit_feature_stages(train_df: DataFrame) -> list[Transformer]:
    """Fit the stages that produce ``label`` and ``features``, keeping only the hash buckets seen in training.

    Each solver iteration collects a gradient value per feature and class. For an empty bucket, both that value and the
    coefficient are always zero. Empty buckets are dropped after normalisation, so that unseen n-grams still lower the
    prediction confidence.
    """
    stages = [
        StringIndexer(
            inputCol="truth", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="ngrams", outputCol="present", numFeatures=2**14, binary=True
        ),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="normalised"),
    ]
    indexer, hasher, idf_model, normalizer = (
        Pipeline(stages=stages).fit(train_df).stages
    )
    # The solver needs at least one feature, even if all texts are too short to have an n-gram.
    active_indices = [
        index for index, doc_freq in enumerate(idf_model.docFreq) if doc_freq
    ] or [0]
    slicer = VectorSlicer(
        inputCol="normalised", outputCol="features", indices=active_indices
    )
    return [indexer, hasher, idf_model, normalizer, slicer]


def _with_ngrams(phrases: DataFrame) -> DataFrame:
    return phrases.withColumn("ngrams", character_ngrams(F.col("phrase"), 4))
