"""Unsupervised clustering of short free-text values by canonical wording.

Free-text values are a few canonical wordings plus noise: remarks, numbers, abbreviations and typos. A text's match
score for a wording measures how many character trigrams of the wording's words it contains, with each word weighted by
its inverse document frequency (IDF) over the distinct phrases. Typos and common words therefore have little effect.

Character n-grams are the blocking keys: a phrase is scored against every wording with which it shares one. Learning the
wordings needs only one match, so the most frequent candidate per n-gram is scored first, and the rest only if none match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.text import words
from roadledger.operators.joins import Lookup, pair_rows
from roadledger.sources.scratch import (
    AppendableStagingTable,
    StagedTable,
    stage,
    stage_with_metrics,
)

MIN_MATCH_SCORE = 0.6
# Short n-grams tolerate typos, and long ones distinguish wordings that are made of common words.
_BLOCKING_KEY_LENGTHS = (4, 7)
# One typo can change every trigram of a short word, so a word at edit distance 1 scores at least this much.
_TYPO_PRESENCE = 0.55


def normalise_phrase(text: Column) -> Column:
    """Lowercase the text, strip numbers and punctuation, and separate the words with single spaces."""
    return F.lower(F.array_join(words(text), " "))


def character_ngrams(text: Column, *lengths: int) -> Column:
    """Return the distinct character n-grams of the text after padding it with a space on each side."""
    ngram_arrays = (
        F.regexp_extract_all(_pad_with_spaces(text), F.lit(f"(?=(.{{{length}}}))."), 1)
        for length in lengths
    )
    return F.array_distinct(F.concat(*ngram_arrays))


def count_phrases(df: DataFrame, text_col: str) -> StagedTable:
    """Count the ``rows`` per normalised ``phrase`` in ``text_col`` and stage the result."""
    counts = (
        df.groupBy(text_col)
        .count()
        .groupBy(normalise_phrase(F.col(text_col)).alias("phrase"))
        .agg(F.sum("count").alias("rows"))
    )
    return stage_with_metrics(counts.where(F.col("phrase") != ""))


def learn_canonical_wordings(phrases: StagedTable) -> DataFrame:
    """Return each canonical ``wording`` with its ``wording_rows`` and its weighted ``words``.

    Every phrase that occurs more than once becomes a wording, however rare, unless it matches a more frequent one.
    """
    wordings = AppendableStagingTable(phrases.table.sparkSession)
    unmatched = stage_with_metrics(_with_weighted_words(phrases))
    while True:
        candidates = unmatched.table.toDF("wording", "wording_rows", "words")
        variants = _find_variant_phrases(
            unmatched.table.select("phrase", "rows"), candidates
        )
        new_wordings = wordings.add(
            candidates.join(
                variants.select(F.col("phrase").alias("wording")),
                "wording",
                "left_anti",
            )
        )
        # A phrase that only matches another variant has no wording yet, so it carries over to the next iteration.
        matched_variants = _find_variant_phrases(variants, new_wordings.table).select(
            "phrase"
        )
        matched = matched_variants.union(new_wordings.table.select("wording"))
        unmatched = stage_with_metrics(
            unmatched.table.join(matched, "phrase", "left_anti")
        )
        if not unmatched.rows:
            return wordings.read()


def match_wordings(phrases: DataFrame, wordings: DataFrame) -> DataFrame:
    """Return each distinct ``phrase`` with its best-matching ``wording`` and score (``fit``), or nulls if none match.

    Ties go to the wording that comes first in the phrase, then to the longer one.
    """
    position = F.nullif(
        F.position(
            _pad_with_spaces(F.col("wording")), _pad_with_spaces(F.col("phrase"))
        ),
        F.lit(0),
    )
    best_match_agg = F.max(
        F.struct("fit", -position, F.length("wording"), "wording")
    ).alias("best")
    matches = _score_candidates(
        phrases.select("phrase"), wordings, _find_all_candidates(phrases, wordings)
    )
    best_matches = (
        matches.groupBy("phrase")
        .agg(best_match_agg)
        .select("phrase", "best.wording", "best.fit")
    )
    return phrases.select("phrase").join(best_matches, "phrase", "left")


def join_by_phrase(
    df: DataFrame, text_col: str, phrase_attributes: DataFrame
) -> DataFrame:
    """Left-join ``phrase_attributes`` to ``df``, using the normalised ``text_col`` as the join key."""
    lookup = Lookup.of(phrase_attributes.withColumnRenamed("phrase", "_phrase"))
    return lookup.join_to(
        df.withColumn("_phrase", normalise_phrase(F.col(text_col))), ["_phrase"], "left"
    ).drop("_phrase")


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _with_weighted_words(phrases: StagedTable) -> DataFrame:
    phrase_words = phrases.table.withColumn(
        "word", F.explode(F.array_distinct(F.split("phrase", " ")))
    )
    idf_weights = phrase_words.groupBy("word").agg(
        F.log(1 + phrases.rows / F.count("*")).alias("weight")
    )
    word_struct = F.struct(
        "word", "weight", character_ngrams(F.col("word"), 3).alias("trigrams")
    )
    weighted = Lookup.of(idf_weights).join_to(
        phrase_words.where(F.col("rows") > 1), ["word"]
    )
    return weighted.groupBy("phrase", "rows").agg(
        F.sort_array(F.collect_list(word_struct)).alias("words")
    )


def _find_variant_phrases(phrases: DataFrame, wordings: DataFrame) -> DataFrame:
    """Return each ``phrase`` that matches a more frequent wording, with its ``rows``."""

    def find_variants(
        phrase_subset: DataFrame, candidate_pairs: DataFrame
    ) -> DataFrame:
        is_more_frequent = _frequency_sort_key(
            "wording", "wording_rows"
        ) > _frequency_sort_key("phrase", "rows")
        return stage(
            _score_candidates(phrase_subset, wordings, candidate_pairs)
            .where(is_more_frequent)
            .select("phrase", "rows")
            .distinct()
        )

    matched = find_variants(phrases, _find_most_frequent_candidates(phrases, wordings))
    unmatched = stage(phrases.join(matched, "phrase", "left_anti"))
    return matched.union(
        find_variants(unmatched, _find_all_candidates(unmatched, wordings))
    )


def _frequency_sort_key(text_col: str, count_col: str) -> Column:
    """Build a strict sort key for texts: by row count, with ties going to the shorter text, then by hash ``id``."""
    return F.struct(
        F.col(count_col).alias("rows"),
        (-F.length(text_col)).alias("brevity"),
        F.xxhash64(text_col).alias("id"),
    )


def _with_blocking_keys(df: DataFrame, text_col: str, *extra_cols: Column) -> DataFrame:
    keys = F.explode(
        F.array_append(
            character_ngrams(F.col(text_col), *_BLOCKING_KEY_LENGTHS), F.col(text_col)
        )
    ).alias("key")
    return (
        df.select(text_col, F.xxhash64(text_col).alias(f"{text_col}_id"), *extra_cols)
        .select("*", keys)
        .drop(text_col)
    )


def _find_most_frequent_candidates(
    phrases: DataFrame, wordings: DataFrame
) -> DataFrame:
    ranked = _with_blocking_keys(
        wordings,
        "wording",
        _frequency_sort_key("wording", "wording_rows").alias("rank"),
    )
    top_wording_by_key = Lookup.of(
        ranked.groupBy("key").agg(F.max("rank")["id"].alias("wording_id"))
    )
    return (
        top_wording_by_key.join_to(_with_blocking_keys(phrases, "phrase"), ["key"])
        .drop("key")
        .distinct()
    )


def _find_all_candidates(phrases: DataFrame, wordings: DataFrame) -> DataFrame:
    return (
        pair_rows(
            _with_blocking_keys(phrases, "phrase"),
            _with_blocking_keys(wordings, "wording"),
            ["key"],
        )
        .drop("key")
        .distinct()
    )


def _score_candidates(
    phrases: DataFrame, wordings: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Score the (``phrase_id``, ``wording_id``) pairs and return each matching ``phrase`` and ``wording`` with its ``fit``.

    A single matching word is enough only if the phrase has at most two distinct words.
    """
    phrase_candidates = phrases.withColumn("phrase_id", F.xxhash64("phrase")).join(
        candidate_pairs, "phrase_id"
    )
    pairs = Lookup.of(wordings.withColumn("wording_id", F.xxhash64("wording"))).join_to(
        phrase_candidates, ["wording_id"]
    )

    def score_word(word: Column) -> Column:
        matched_trigrams = F.filter(
            word["trigrams"], lambda trigram: F.col("padded").contains(trigram)
        )
        is_mistyped = F.exists(
            "typed", lambda token: F.levenshtein(token, word["word"], 1) == 1
        )
        # Square the overlap so that chance trigram matches do not add up to a high score.
        overlap_score = (F.size(matched_trigrams) / F.size(word["trigrams"])) ** 2
        return F.greatest(
            overlap_score,
            F.when((F.length(word["word"]) > 2) & is_mistyped, _TYPO_PRESENCE),
        )

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    weights = F.col("words.weight")
    match_score = sum_array(
        F.zip_with("presence", weights, lambda score, weight: score * weight)
    ) / sum_array(weights)
    matches_enough_words = (
        F.size(F.filter("presence", lambda score: score > 0.3)) > 1
    ) | (F.size("typed") < 3)
    derived_cols = {
        "padded": _pad_with_spaces(F.col("phrase")),
        "typed": F.array_distinct(F.split("phrase", " ")),
    }
    scored = pairs.withColumns(derived_cols).withColumn(
        "presence", F.transform("words", score_word)
    )
    eligible = scored.where(matches_enough_words).select(
        *phrases.columns, "wording", "wording_rows", match_score.alias("fit")
    )
    return eligible.where(F.col("fit") >= MIN_MATCH_SCORE)
