from roadledger.operators.phrases import (
    count_phrases,
    learn_canonical_wordings,
    match_wordings,
)
from roadledger.sources.tables import create_small_df


def test_wording_is_matched_when_a_more_frequent_wording_shares_its_ngrams(spark):
    # Synthetic phrases: every n-gram of 'fence' also occurs in the more frequent 'wire fence'.
    phrase_counts = {
        "wire fence": 9,
        "fence": 5,
        "fence down": 2,
        "fence bent": 1,
        "wira fence": 1,
        "lamp post": 1,
    }
    df = create_small_df(
        spark,
        [(text,) for text, count in phrase_counts.items() for _ in range(count)],
        "text string",
    )
    phrases = count_phrases(df, "text")
    matches = {
        row.phrase: row.wording
        for row in match_wordings(
            phrases.table, learn_canonical_wordings(phrases)
        ).collect()
    }
    assert matches == dict.fromkeys(phrase_counts, "fence") | {
        "wire fence": "wire fence",
        "lamp post": None,
    }
