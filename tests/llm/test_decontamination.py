import math
import random
import re

import pytest

from roadledger.llm.decontamination import drop_contaminated, find_contamination
from roadledger.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    random_prose,
    with_clashing_columns,
)


def benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, items, window, containment):
    """Compare every sliding window of each benchmark item against every position in the text."""
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        window_size = min(window, len(item_words))
        ngram_size = min(3, window_size)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            for doc_start in range(len(doc_words) - window_size + 1):
                offsets = range(window_size - ngram_size + 1)
                num_matches = sum(
                    doc_words[doc_start + i : doc_start + i + ngram_size]
                    == item_words[item_start + i : item_start + i + ngram_size]
                    for i in offsets
                )
                if num_matches >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("containment", "windows_per_pass"), [(1.0, 10_000), (1.0, 25), (0.5, 10_000)]
)
def test_find_contamination_matches_brute_force(spark, containment, windows_per_pass):
    rng = random.Random(1)

    def random_text(count):
        return "".join(
            rng.choice(["a", "A", "b", "É", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(count)
        )

    items = [
        (item_id, random_text(rng.choice([2, 3, 5, 6, 9, 14]))) for item_id in range(22)
    ]
    items += [
        items[3],
        (3, random_text(7)),
        (None, random_text(4)),
        (30, None),
        (31, "?!"),
        (32, "One"),
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(rng.randint(0, 40)) for _ in range(120))]
        )
    )
    options = {
        "window_words": 6,
        "containment": containment,
        "windows_per_pass": windows_per_pass,
    }
    report = find_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    ).collect()

    assert len(report) == len(rows)
    for row in report:
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.stop)
        ]
        assert (row.n_words, hit_positions, row["items"]) == brute_force(
            rows[row.doc_id][1], items, 6, containment
        )
        assert row.n_hit == len(hit_positions) and row.contaminated == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= row.n_words
        )


def test_drops_only_documents_at_or_above_contamination_threshold(spark, either_size):
    rng = random.Random(2)
    item = random_prose(rng, 13)
    prefix, last_word = item.rsplit(" ", 1)
    rows = [
        (1, f"{random_prose(rng, 247)} {item.upper()}"),
        (2, f"{item} {random_prose(rng, 248)}"),
        (3, prefix),
        (4, last_word),
    ]
    rows += [
        (None, item),
        (None, "clean"),
        (5, item),
        (5, item),
        (5, "clean"),
        (6, None),
        (7, f"{item} " * 20_000),
    ]
    docs = with_clashing_columns(
        documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    clean_docs = drop_contaminated(
        docs, with_clashing_columns(benchmark(spark, [(1, item)]))
    )
    assert clean_docs.columns == docs.columns
    assert_passed_through(clean_docs)
    assert sorted(row.doc_id or 0 for row in clean_docs.collect()) == [0, 2, 3, 4, 5, 6]


def test_empty_benchmark_reports_no_contamination(spark):
    [row] = find_contamination(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)
