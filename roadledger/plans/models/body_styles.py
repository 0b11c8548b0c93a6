"""Impute missing body styles from make and model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import most_frequent, sum_or_zero
from roadledger.functions.conditions import (
    NOT_AVAILABLE,
    UNDETERMINED,
    all_not_null,
    is_known,
)
from roadledger.functions.text import standard_spelling
from roadledger.operators.groups import deduplicate_rows
from roadledger.operators.joins import Lookup
from roadledger.plans.models.evaluation import held_out, report_score
from roadledger.schemas import UNIT_KEY, UNITS
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder, stage
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import read_table

# Feature columns per backoff level, from most to least specific. The last level uses the most frequent style overall.
_BACKOFF_LEVELS = (("make", "model"), ("model",), ("make",), ())
_MIN_ROWS = 2


def build_filing_features(units: DataFrame) -> DataFrame:
    """Deduplicate units and derive ``make``, ``model`` and ``known_style``, using null for missing values."""
    style = F.col("veh_body_styl_id")
    return deduplicate_rows(
        units, *UNIT_KEY, "report_ts", "veh_body_styl_id", "veh_make_id", "veh_mod_id"
    ).select(
        *UNIT_KEY,
        "report_ts",
        F.when(is_known("veh_make_id"), standard_spelling(F.col("veh_make_id"))).alias(
            "make"
        ),
        F.when(is_known("veh_mod_id"), standard_spelling(F.col("veh_mod_id"))).alias(
            "model"
        ),
        F.when(~style.isin(NOT_AVAILABLE, UNDETERMINED), style).alias("known_style"),
    )


def fit_style_model(filings: DataFrame) -> DataFrame:
    """Compute the most frequent ``style`` per (make, model), per model, per make and overall.

    A null make or model in the result is a wildcard. Groups with a single row are dropped, so that prediction falls
    back to the next backoff level.
    """
    counts = (
        filings.where(all_not_null("known_style"))
        .groupBy("make", "model", "known_style")
        .count()
    )
    grouping_sets = [[*keys, "known_style"] for keys in _BACKOFF_LEVELS]
    has_null_key = F.greatest(
        *((F.grouping(key) == 0) & F.col(key).isNull() for key in ("make", "model"))
    )
    return (
        counts.groupingSets(grouping_sets, "make", "model", "known_style")
        .agg(F.sum("count").alias("rows"), has_null_key.alias("rests_on_missing"))
        .where(~F.col("rests_on_missing"))
        .groupBy("make", "model")
        .agg(
            most_frequent("known_style", "rows").alias("style"),
            F.sum("rows").alias("rows"),
        )
        .where((F.col("rows") >= _MIN_ROWS) | F.coalesce("make", "model").isNull())
    )


def predict_styles(model: DataFrame, filings: DataFrame) -> DataFrame:
    """Add ``predicted_style`` to the output of ``build_filing_features``, using the most specific matching rule."""
    rules = Lookup.of(model)
    predictions, candidate_cols = filings, []
    for keys in _BACKOFF_LEVELS:
        level_conditions = [
            F.col(key).isNotNull() == (key in keys) for key in ("make", "model")
        ]
        candidate_cols.append("_".join(("style", *keys)))
        level_rules = rules.where(F.least(*level_conditions)).select(
            *keys, F.col("style").alias(candidate_cols[-1])
        )
        if keys:
            predictions = level_rules.join_to(predictions, keys, "left")
        else:
            predictions = predictions.withColumn(
                candidate_cols[-1], level_rules.table.scalar()
            )
    return predictions.select(
        *filings.columns, F.coalesce(*candidate_cols).alias("predicted_style")
    )


def evaluate_styles(predictions: DataFrame) -> dict[str, float | int | None]:
    """Compute accuracy and the majority-class baseline on rows with a known style."""
    per_style = (
        predictions.where(all_not_null("known_style"))
        .groupBy("known_style")
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("predicted_style") == F.col("known_style")).alias("right"),
        )
    )
    metrics = per_style.agg(
        sum_or_zero("count").alias("rows"),
        (F.sum("right") / F.sum("count")).alias("accuracy"),
        (F.max("count") / F.sum("count")).alias("baseline_accuracy"),
    )
    return metrics.first().asDict()


@job
def body_style_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict body styles from make and model, so that vehicles without one can be included in the reports."""
    folder = files.join(resolve_output_folder(spark, output_dir), "body_styles")
    filings = stage(
        build_filing_features(read_table(spark, data_dir, UNITS)).withColumn(
            "held_out", held_out()
        )
    )
    model = write_table(
        fit_style_model(filings.where(~F.col("held_out"))), files.join(folder, "model")
    )
    predictions = predict_styles(model, filings)
    report_score(spark, folder, evaluate_styles(predictions.where("held_out")))
    return predictions.select(
        *UNIT_KEY, "report_ts", "known_style", "held_out", "predicted_style"
    )
