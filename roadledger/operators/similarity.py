"""Exact string similarity joins. Candidates come from equi-joins on blocking keys that every true match must share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.operators.groups import filter_duplicate_key_rows
from roadledger.operators.joins import Lookup
from roadledger.operators.skew import find_hot_keys


def find_one_substitution_pairs(df: DataFrame, column: str, length: int) -> DataFrame:
    """Return the value pairs (``first``, ``second``) at Hamming distance 1. All values must have ``length`` characters.

    Such a pair agrees on all odd or all even positions, which few unrelated values do. Only values that share a half
    get join keys, one for each position in the other half, made by deleting that character. Any two values that share
    a key are a match, so no comparison is wasted, and the number of values per key is bounded by the alphabet size.
    """
    value = F.col("value")
    positions_by_half = [list(range(start, length + 1, 2)) for start in (1, 2)]
    halves = F.array(
        *(
            F.concat(*(value.substr(position, 1) for position in half))
            for half in positions_by_half
        )
    )

    def explode_halves(values: DataFrame) -> DataFrame:
        return values.select(value, F.posexplode(halves).alias("side", "half"))

    values = df.select(F.col(column).alias("value"))
    candidates = filter_duplicate_key_rows(
        explode_halves(values.distinct()),
        find_hot_keys(explode_halves(values), ["side", "half"]),
    )
    other_positions = F.when(F.col("side") == 0, F.lit(positions_by_half[1])).otherwise(
        F.lit(positions_by_half[0])
    )
    keyed = candidates.select(
        value, F.explode(other_positions).alias("place")
    ).withColumn("rest", F.overlay(value, F.lit(""), "place", F.lit(1)))
    pairs = keyed.toDF("first", "place", "rest").join(
        keyed.toDF("second", "place", "rest"), ["place", "rest"]
    )
    return pairs.where(F.col("first") < F.col("second")).select("first", "second")


def match_by_edit_distance(
    texts: DataFrame, targets: DataFrame, column: str, weight_col: str, most_edits: int
) -> DataFrame:
    """Return the rows of ``texts`` within ``most_edits`` of a target, with the ``nearest`` one and the ``edits`` to it.

    Both tables must have distinct values in ``column``. Ties go to the target with the higher ``weight_col``, then to
    the one that sorts first. Texts are joined only to targets of similar length. The distance is computed only if the
    text contains one of the target's ``most_edits + 1`` segments, since the edits must leave at least one intact.
    """
    target, text = F.col("_target"), F.col(column)
    boundaries = [
        (F.length(target) * i / (most_edits + 1)).cast("int")
        for i in range(most_edits + 2)
    ]
    segments = {
        f"_piece_{i}": target.substr(
            boundaries[i] + 1, boundaries[i + 1] - boundaries[i]
        )
        for i in range(most_edits + 1)
    }
    target_index = (
        targets.select(text.alias("_target"), F.col(weight_col).alias("_weight"))
        .withColumns(segments)
        .withColumn(
            "_length",
            F.explode(
                F.sequence(F.length(target) - most_edits, F.length(target) + most_edits)
            ),
        )
    )
    contains_segment = F.greatest(
        F.lit(False), *(text.contains(F.col(segment)) for segment in segments)
    )
    sort_key = F.struct("edits", -F.col("_weight"), target.alias("nearest"))
    return (
        Lookup.of(target_index)
        .join_to(texts.withColumn("_length", F.length(text)), ["_length"])
        .withColumn(
            "edits", F.when(contains_segment, F.levenshtein(text, target, most_edits))
        )
        .where(F.col("edits") >= 0)
        .groupBy(*texts.columns)
        .agg(F.min(sort_key).alias("_best"))
        .select(*texts.columns, "_best.nearest", "_best.edits")
    )
