"""Predict the probability of a fatality in a crashed vehicle from vehicle, damage and occupant features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import any_true
from roadledger.functions.conditions import (
    all_not_null,
    is_alcohol_positive,
    is_killed,
    is_male,
    is_unrestrained,
)
from roadledger.functions.numbers import parse_digits, damage_level, model_year
from roadledger.functions.text import standard_spelling
from roadledger.operators.groups import union_by_name
from roadledger.plans.models.evaluation import (
    fit_to_convergence,
    held_out,
    report_score,
    save_and_reload_model,
)
from roadledger.schemas import PERSONS, UNIT_KEY, UNITS
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder, stage
from roadledger.sources.tables import read_tables, create_small_df

_FEATURES = (
    "style",
    "damage_level",
    "model_decade",
    "occupants",
    "oldest_decade",
    "male",
    "unrestrained",
    "alcohol",
)


def build_vehicle_features(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the model features and ``fatal`` label for each unit key present in both tables."""
    vehicles = (
        units.where(all_not_null(*UNIT_KEY))
        .groupBy(*UNIT_KEY)
        .agg(
            standard_spelling(F.max("veh_body_styl_id")).alias("style"),
            F.max(damage_level()).alias("damage_level"),
            F.floor(F.max(model_year()) / 10).alias("model_decade"),
        )
    )
    occupants = persons.groupBy(*UNIT_KEY).agg(
        F.count("*").alias("occupants"),
        F.floor(F.max(parse_digits(F.col("prsn_age"))) / 10).alias("oldest_decade"),
        any_true(is_male()).alias("male"),
        any_true(is_unrestrained()).alias("unrestrained"),
        any_true(is_alcohol_positive()).alias("alcohol"),
        any_true(is_killed()).alias("fatal"),
    )
    return vehicles.join(occupants, list(UNIT_KEY))


def fit_risk_model(vehicles: DataFrame, path: str) -> PipelineModel:
    """Fit and save a logistic regression on hashed categorical features. Missing or unseen values contribute nothing.

    Identical rows are aggregated into one weighted row, so the cost per iteration does not grow with the row count.
    One synthetic row per class with weight 0.5 acts as a prior, which keeps the fit defined when a class is absent.
    """
    prior = create_small_df(
        vehicles.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    train_df = vehicles.groupBy(
        *_FEATURES, F.col("fatal").cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
        numFeatures=2**10,
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=1000, tol=1e-3
    )
    return save_and_reload_model(
        fit_to_convergence(
            Pipeline(stages=[hasher, regression]),
            stage(union_by_name([train_df, prior])),
        ),
        path,
    )


def score_risk(model: PipelineModel, vehicles: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of a fatality, to the output of ``build_vehicle_features``."""
    return model.transform(vehicles).select(
        *vehicles.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def evaluate_risk(predictions: DataFrame) -> dict[str, float | int | None]:
    """Compute row counts and the area under the ROC curve, which is None unless both classes are present."""
    row_count, fatal_count = predictions.agg(F.count("*"), F.count_if("fatal")).first()
    auc = None
    if 0 < fatal_count < row_count:
        scores_and_labels = predictions.select(
            "risk", F.col("fatal").cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            scores_and_labels
        )
    return {"rows": row_count, "fatal_rows": fatal_count, "area_under_roc": auc}


@job
def fatality_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model of fatality risk in crashed vehicles, then score every vehicle."""
    folder = files.join(resolve_output_folder(spark, output_dir), "fatality_risk")
    features_df = build_vehicle_features(*read_tables(spark, data_dir, UNITS, PERSONS))
    vehicles = stage(features_df.withColumn("held_out", held_out()))
    model = fit_risk_model(
        vehicles.where(~F.col("held_out")), files.join(folder, "model")
    )
    predictions = score_risk(model, vehicles).select(
        *UNIT_KEY, "fatal", "held_out", "risk"
    )
    report_score(spark, folder, evaluate_risk(predictions.where("held_out")))
    return predictions
