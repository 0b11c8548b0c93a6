"""Shared helpers for the supervised models: train/test split, model persistence and metric reporting."""

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.sources import files

_log = logging.getLogger(__name__)


def held_out(key: str = "crash_id") -> Column:
    """Return a boolean column that assigns about 20% of ``key`` values to the held-out set by hash.

    Rows with the same key always land in the same split, across runs and as the data grows.
    """
    return F.pmod(F.xxhash64(key), 5) == 0


def fit_to_convergence(pipeline: Pipeline, train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline whose last stage is an iterative solver, raising ``RuntimeError`` if it reaches ``maxIter``."""
    model = pipeline.fit(train_df)
    solver = model.stages[-1]
    if solver.summary.totalIterations >= solver.getMaxIter():
        raise RuntimeError(
            f"The fit did not converge in {solver.getMaxIter()} iterations."
        )
    return model


def save_and_reload_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save the model to ``path`` and return the reloaded copy.

    Reloading ensures that predictions come from the persisted model. It also drops the training summary, which would
    pull the session into every scoring task and can cause serialisation failures.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def report_score(
    spark: SparkSession, folder: str, metrics: dict[str, float | int | None]
) -> None:
    """Log the held-out figures and store them as ``held_out_score.json`` in the model's folder."""
    _log.info("Held-out score for %s: %s", folder, metrics)
    files.write_file(
        spark,
        files.join(folder, "held_out_score.json"),
        json.dumps(metrics, indent=2) + "\n",
    )
