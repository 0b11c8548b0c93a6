import math
import random
import re
from collections import Counter, defaultdict

import pytest

from roadledger.llm import jobs
from roadledger.llm.line_templates import TemplateTree, drop_recurring_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    random_prose,
    read_rows,
    with_clashing_columns,
    words,
)
from tests.support.work import measured_work


def brute_force(rows, tree, keep_first=False):
    """Return the line numbers to drop from each document, using a pure-Python reference implementation."""
    pattern_locations = defaultdict(list)
    doc_freq = Counter()
    template_locations = defaultdict(list)
    for doc_id, text in rows:
        for line_no, line in enumerate((text or "").encode().split(b"\n")):
            if pattern := tuple(
                b"<*>" if re.search(rb"[0-9@]|://", token) else token
                for token in line.split()
            ):
                pattern_locations[pattern].append((doc_id, line_no))

    def get_token_keys(pattern):
        return [
            (len(pattern), pattern[: tree.leading_tokens], *item)
            for item in enumerate(pattern)
        ][tree.leading_tokens :]

    for pattern, locations in pattern_locations.items():
        doc_freq.update(dict.fromkeys(get_token_keys(pattern), len(dict(locations))))
    for pattern, locations in pattern_locations.items():
        counts = sorted(
            (doc_freq[key] for key in get_token_keys(pattern)), reverse=True
        )
        cutoff = (
            counts[math.ceil(round(tree.similarity * len(counts), 6)) - 1]
            if counts
            else 0
        )
        constant_keys = frozenset(
            key
            for key in get_token_keys(pattern)
            if 2 * doc_freq[key] > cutoff and doc_freq[key] >= tree.min_docs
        )
        template_locations[
            constant_keys if cutoff >= tree.min_docs else pattern
        ] += locations
    by_leaf = defaultdict(list)
    for template, locations in sorted(
        template_locations.items(), key=lambda item: (-len(dict(item[1])), min(item[1]))
    ):
        if isinstance(template, frozenset):
            by_leaf[min(template)[:2]].append((template, set(dict(locations))))
    for pattern, locations in pattern_locations.items():
        keys, candidates = (
            set(get_token_keys(pattern)),
            by_leaf[len(pattern), pattern[: tree.leading_tokens]],
        )
        matches = [
            pair
            for pair in candidates
            if len(pair[0] & keys) >= round(tree.similarity * len(keys), 6)
        ]
        for location in locations:
            if best_match := next(
                (template for template, doc_ids in matches if doc_ids != {location[0]}),
                None,
            ):
                template_locations[best_match].append(location)
    dropped = {doc_id: [] for doc_id, _ in rows}
    for locations in template_locations.values():
        for doc_id, line_no in (
            locations if len(dict(locations)) >= tree.min_docs else ()
        ):
            if not (keep_first and doc_id == min(locations)[0]):
                dropped[doc_id].append(line_no)
    return {
        doc_id: sorted(set(line_numbers)) for doc_id, line_numbers in dropped.items()
    }


def assert_dropped(result, rows, expected):
    texts = dict(rows)
    assert {row.doc_id: row.dropped_lines for row in result} == expected
    for row in result:
        lines = [] if texts[row.doc_id] is None else texts[row.doc_id].split("\n")
        dropped = set(row.dropped_lines)
        assert row.n_lines == len(lines)
        assert row.text == (
            "\n".join(line for i, line in enumerate(lines) if i not in dropped)
            if lines
            else None
        )


def test_boilerplate_job_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert_dropped(
        jobs.texts_without_boilerplate(spark, sample_dir).collect(),
        rows,
        brute_force(rows, TemplateTree()),
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_random_lines_match_brute_force(spark, either_size, keep_first):
    rng = random.Random(1)
    tree = TemplateTree(leading_tokens=1, min_docs=3)

    def generate_line():
        tokens = rng.choices(
            [*"abcdef", "7x", "u@v"], [30, 9, 5, 3, 2, 1, 1, 1], k=rng.randint(0, 12)
        )
        return rng.choice([" ", "  ", "\t"]).join(tokens) + rng.choice(["", " ", "\r"])

    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *("\n".join(generate_line() for _ in range(4)) for _ in range(80)),
            ]
        )
    )
    result = drop_recurring_lines(
        documents(spark, rows), tree, keep_first=keep_first
    ).collect()
    assert_dropped(result, rows, brute_force(rows, tree, keep_first))


def test_generalises_variable_fields_and_keeps_prose_in_same_leaf(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(30):
        # Synthetic footers, all distinct.
        name = "".join(words(rng, 4))
        day = ("Monday", "Friday", "Sunday")[doc_id % 3]
        footer = f"Posted by {name} on {day} in the news section\n{doc_id} comments"
        rows.append((doc_id, f"{footer}\nPosted by {random_prose(rng, 7)}\n"))
    assert_dropped(
        drop_recurring_lines(documents(spark, rows)).collect(),
        rows,
        dict.fromkeys(range(30), [0, 1]),
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_passage_shared_by_only_two_documents(spark, keep_first):
    rng = random.Random(3)
    single_line = random_prose(rng, 60)
    multiline = "\n".join(random_prose(rng, 20) for _ in range(3))
    passages = [single_line, single_line, multiline, multiline, random_prose(rng, 60)]
    rows = [
        (n, f"{random_prose(rng, 80)}\n{passage}\n{random_prose(rng, 80)}")
        for n, passage in enumerate(passages)
    ]
    expected = {0: [1], 1: [1], 2: [1, 2, 3], 3: [1, 2, 3], 4: []} | (
        {0: [], 2: []} if keep_first else {}
    )
    assert_dropped(
        drop_recurring_lines(documents(spark, rows), keep_first=keep_first).collect(),
        rows,
        expected,
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_assigns_variants_to_similar_template(spark, keep_first):
    rng = random.Random(4)
    frequent_base, variant_base, single_doc_base = (words(rng, 62) for _ in range(3))

    def make_variant(tokens, *positions):
        return " ".join(
            f"{token}q" if pos in positions else token
            for pos, token in enumerate(tokens)
        )

    # Synthetic edits. At least 36 of the 60 tokens after the leading tokens must match.
    texts = [
        *[make_variant(frequent_base)] * 6,
        make_variant(frequent_base, 3, 4),
        make_variant(frequent_base, *range(5, 29)),
    ]
    texts += [make_variant(variant_base, pos) for pos in range(10, 16)]
    texts += [
        make_variant(frequent_base, *range(30, 55)),
        "\n".join(make_variant(single_doc_base, pos) for pos in range(10, 16)),
    ]
    rows = list(enumerate(texts))
    unchanged_ids = {0, 8, 14, 15} if keep_first else {14, 15}
    expected = {n: [] if n in unchanged_ids else [0] for n, _ in rows}
    assert_dropped(
        drop_recurring_lines(documents(spark, rows), keep_first=keep_first).collect(),
        rows,
        expected,
    )


def test_document_frequency_ignores_repeated_lines_and_duplicate_rows(spark):
    rows = [(1, "again\n" * 20_000), *[(2, "same row")] * 9]
    rows += [(n, "footer\n" * 3000 + "a" * n) for n in range(3, 7)]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (None, "footer"), (None, None)])
    )
    result_df = drop_recurring_lines(docs_df, keep_first=True)
    assert_passed_through(result_df)
    counts = Counter(
        (row.doc_id, len(row.dropped_lines)) for row in result_df.collect()
    )
    assert counts == {
        (1, 0): 1,
        (2, 0): 9,
        (None, 0): 2,
        **{(n, 3000): 1 for n in range(3, 7)},
    }


def test_single_template_leaf_does_not_shuffle_tokens(spark):
    rng = random.Random(5)
    passages = [random_prose(rng, 500 + i) for i in range(20)]
    rows = list(
        enumerate(
            f"{passage} {suffix}" for passage in passages for suffix in ("yes", "no")
        )
    )
    with measured_work(spark) as metrics:
        result = drop_recurring_lines(documents(spark, rows)).collect()
    assert_dropped(result, rows, {doc_id: [0] for doc_id, _ in rows})
    assert metrics.rows_shuffled < 30 * len(rows)
