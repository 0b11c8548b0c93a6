"""Learn offence families and damaged property topics from free-text columns."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.concurrency import run_concurrently
from roadledger.functions.conditions import null_to_false, is_known
from roadledger.operators.joins import Lookup
from roadledger.operators.phrases import (
    count_phrases,
    join_by_phrase,
    learn_canonical_wordings,
    match_wordings,
)
from roadledger.plans.models.offence_codes import (
    train_offence_classifier,
    predict_codes,
)
from roadledger.schemas import CHARGES, CODED_CHARGES, DAMAGES
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder, stage
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import read_table, table_path

SPEEDING = "speeding"
OTHER = "other"

# Matches words ending in a form of "speed", and the abbreviations "spd" and "spdg".
_SPEEDING_PATTERN = r"(?:speed(?:s|ed|ing)?|\bspdg?)\b"


def _fit_and_match_templates(df: DataFrame, text_col: str, folder: str) -> DataFrame:
    """Learn and save the canonical wordings of ``text_col``, then match each phrase to the wording it contains."""
    phrases = count_phrases(df.where(is_known(text_col)), text_col)
    return stage(
        match_wordings(
            phrases.table,
            write_table(
                learn_canonical_wordings(phrases), files.join(folder, "wordings")
            ),
        )
    )


def assign_offence_families(
    matched_phrases: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add a ``family`` to phrases matched against the canonical wordings, using the first rule that applies.

    1. The lowercased offence code of the phrase, falling back to that of its wording.
    2. ``speeding``, if the wording (or the phrase, when it has no wording) matches the speeding pattern.
    3. The wording itself, so that a recurring offence with no labelled examples gets its own family.
    """
    predictions = stage(predict_codes(model, matched_phrases))
    wording_codes = predictions.where(F.col("phrase") == F.col("wording")).select(
        "wording", "offence_code"
    )
    joined_df = Lookup.of(wording_codes.toDF("wording", "wording_code")).join_to(
        predictions, ["wording"], "left"
    )
    speeding_family = F.when(
        F.coalesce("wording", "phrase").rlike(_SPEEDING_PATTERN), SPEEDING
    )
    family = F.coalesce(
        F.lower(F.coalesce("offence_code", "wording_code")), speeding_family, "wording"
    )
    return joined_df.select("phrase", family.alias("family"), "wording", "fit")


@job
def charge_offence_families(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each charge to a learned offence family, so that speeding is recognised regardless of wording.

    Canonical wordings are learned from the charges. If ``data_dir`` contains the ``coded_charges`` table, its codes
    group wordings with the same meaning into families. Unmatched text gets ``other`` and missing text gets null.
    """
    folder = files.join(resolve_output_folder(spark, output_dir), "offence_families")
    charges = read_table(spark, data_dir, CHARGES)

    def train_classifier() -> PipelineModel | None:
        has_labels = files.exists(spark, table_path(data_dir, CODED_CHARGES))
        return (
            train_offence_classifier(read_table(spark, data_dir, CODED_CHARGES), folder)
            if has_labels
            else None
        )

    matches_and_model = run_concurrently(
        spark,
        [lambda: _fit_and_match_templates(charges, "charge", folder), train_classifier],
    )
    classified_df = join_by_phrase(
        charges, "charge", assign_offence_families(*matches_and_model)
    )
    family = F.coalesce("family", F.when(is_known("charge"), OTHER))
    return classified_df.withColumns(
        {"family": family, "speeding": null_to_false(family == SPEEDING)}
    )


@job
def damaged_property_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each damage record a learned topic, based on the first property type it mentions.

    Unmatched text gets ``other`` and missing text gets null.
    """
    damages = read_table(spark, data_dir, DAMAGES)
    folder = files.join(resolve_output_folder(spark, output_dir), "property_topics")
    matched_phrases = _fit_and_match_templates(damages, "damaged_property", folder)
    classified_df = join_by_phrase(
        damages,
        "damaged_property",
        matched_phrases.withColumnRenamed("wording", "topic"),
    )
    return classified_df.withColumn(
        "topic", F.coalesce("topic", F.when(is_known("damaged_property"), OTHER))
    )
