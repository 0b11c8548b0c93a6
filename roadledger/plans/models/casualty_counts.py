"""Predict a vehicle's casualties from its body style and damage, to impute counts that cannot be parsed."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import all_not_null
from roadledger.functions.numbers import casualties, damage_level
from roadledger.functions.text import standard_spelling
from roadledger.operators.groups import distinct_rows, union_by_name
from roadledger.plans.models.evaluation import (
    held_out,
    report_score,
    save_and_reload_model,
)
from roadledger.schemas import UNIT_KEY, UNITS
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder, stage
from roadledger.sources.tables import read_table, create_small_df

_FEATURES = ("style", "first_rating", "damage_level")


def build_filing_features(units: DataFrame) -> DataFrame:
    """Deduplicate units and derive the model features and, where it can be parsed, the casualty count."""
    derived_cols = {
        "style": standard_spelling(F.col("veh_body_styl_id")),
        "first_rating": F.col("veh_dmag_scl_1_id"),
        "damage_level": damage_level(),
        "casualties": casualties(),
    }
    return (
        distinct_rows(units)
        .withColumns(derived_cols)
        .select(*UNIT_KEY, "report_ts", *derived_cols)
    )


def fit_casualty_model(filings: DataFrame, path: str) -> PipelineModel:
    """Fit and save a ridge regression on hashed categorical features, using filings with a valid casualty count.

    Rows with identical features are aggregated into a mean label and a weight. This gives the same least-squares fit
    from a training set that does not grow with the row count. One synthetic zero-casualty row acts as a prior.
    """
    prior = create_small_df(
        filings.sparkSession, [(0.0, 1.0)], "label double, weight double"
    )
    train_df = (
        filings.where(all_not_null("casualties"))
        .groupBy(*_FEATURES)
        .agg(F.avg("casualties").alias("label"), F.count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
        numFeatures=2**10,
    )
    regression = LinearRegression(
        weightCol="weight", regParam=1e-3, standardization=False, solver="normal"
    )
    return save_and_reload_model(
        Pipeline(stages=[hasher, regression]).fit(
            stage(union_by_name([train_df, prior]))
        ),
        path,
    )


def predict_casualties(model: PipelineModel, filings: DataFrame) -> DataFrame:
    """Add ``expected_casualties``, clipped to a minimum of 0, to the output of ``build_filing_features``."""
    expected_casualties = F.greatest("prediction", F.lit(0.0)).alias(
        "expected_casualties"
    )
    return model.transform(filings).select(*filings.columns, expected_casualties)


def evaluate_casualty_predictions(
    predictions: DataFrame,
) -> dict[str, float | int | None]:
    """Compute the held-out mean squared error of the model and of a baseline that predicts the training mean."""
    labelled_df = predictions.where(all_not_null("casualties"))
    training_mean = (
        labelled_df.where(~F.col("held_out")).agg(F.avg("casualties")).scalar()
    )
    metrics = (
        labelled_df.where("held_out")
        .withColumn("training_mean", training_mean)
        .agg(
            F.count("*").alias("rows"),
            F.avg((F.col("casualties") - F.col("expected_casualties")) ** 2).alias(
                "mean_squared_error"
            ),
            F.avg((F.col("casualties") - F.col("training_mean")) ** 2).alias(
                "baseline_mean_squared_error"
            ),
        )
    )
    return metrics.first().asDict()


@job
def casualty_count_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model that predicts casualties from damage and body style, then score every filing."""
    folder = files.join(resolve_output_folder(spark, output_dir), "casualty_counts")
    filings = stage(
        build_filing_features(read_table(spark, data_dir, UNITS)).withColumn(
            "held_out", held_out()
        )
    )
    model = fit_casualty_model(
        filings.where(~F.col("held_out")), files.join(folder, "model")
    )
    predictions = predict_casualties(model, filings)
    report_score(spark, folder, evaluate_casualty_predictions(predictions))
    return predictions.select(
        *UNIT_KEY, "report_ts", "casualties", "held_out", "expected_casualties"
    )
