import itertools
import random
import re
from collections import Counter

import pytest

from roadledger.llm import jobs
from roadledger.llm.url_rules import classify_urls, mine_rules
from roadledger.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_passed_through,
    read_rows,
    with_clashing_columns,
    words,
    write_corpus,
)


def parts(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    return host.encode().lower().decode(), path


def tokens(url):
    return {
        f"{name}:{word}"
        for name, part in zip(("host", "path"), parts(url))
        for word in re.findall("[a-z]+", part)
    }


def generate_urls(rng, count):
    """Yield (url, label, is_spam) with 3% label noise. Spam has a 'free' host and 'bets' path, or a 'pills' path."""
    for i in range(count):
        host = rng.choice(["free", "news", "shop", "wiki"])
        section = rng.choice(["bets", "pills", "art", "maps", "food"])
        is_spam = (host, section) == ("free", "bets") or section == "pills"
        url = f"https://{rng.choice(['m', 'www'])}.{host}.test/{section}/{rng.choice('abcdef')}/{i}"
        yield url, is_spam != (rng.random() < 0.03), is_spam


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "url string, is_bad boolean")


def rules_by_brute_force(rows, min_count):
    total_counts, bad_counts = Counter(), Counter()
    for url, is_bad in rows:
        url_tokens = sorted(tokens(url))
        itemsets = [
            itemset
            for size in range(len(url_tokens))
            for itemset in itertools.combinations(url_tokens, size + 1)
        ]
        total_counts.update(itemsets)
        bad_counts.update(itemsets if is_bad else [])
    candidates = [
        itemset
        for itemset in bad_counts
        if bad_counts[itemset] >= min_count
        and bad_counts[itemset] / total_counts[itemset] >= 0.7
    ]
    minimal_itemsets = [
        itemset
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    ]
    return {
        itemset: (
            bad_counts[itemset] / len(rows),
            bad_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal_itemsets
    }


def collect_rule_metrics(rules_df):
    rows = rules_df.collect()
    metrics = {tuple(row.tokens): (row.support, row.confidence) for row in rows}
    assert len(metrics) == len(rows)
    return metrics


def test_rules_match_brute_force_and_generalise_to_unseen_urls(spark, either_size):
    rng = random.Random(1)
    rows = [row[:2] for row in generate_urls(rng, 1500)]
    rules_df = mine_rules(
        make_labelled_df(
            spark, [*rows, *rows[:300], (None, True), ("http://a.test", None)]
        ),
        min_support=0.01,
    )
    actual = collect_rule_metrics(rules_df)
    assert actual == rules_by_brute_force(rows, 15)
    assert set(actual) == {("path:pills",), ("host:free", "path:bets")}

    unseen_df = make_labelled_df(
        spark, [(url, is_spam) for url, _, is_spam in generate_urls(rng, 300)]
    )
    assert all(
        (row.verdict == "block") == row.is_bad
        for row in classify_urls(unseen_df, rules_df).collect()
    )


def test_long_urls_with_identical_tokens_avoid_combinatorial_explosion(spark):
    path = "/".join(words(random.Random(2), 200))
    rules = mine_rules(
        make_labelled_df(
            spark, [(f"http://a.test/{path}/{n}", True) for n in range(50)]
        )
    ).collect()
    assert sorted(rule.tokens for rule in rules) == [
        [token] for token in sorted(tokens(f"http://a.test/{path}"))
    ]


def test_finds_all_rules_when_urls_exceed_basket_token_limit(spark, either_size):
    rng = random.Random(3)
    # Synthetic paths, labelled bad if they contain both 'a' and 'b', or all of 'c', 'd' and 'e'.
    paths = [rng.sample("abcdefghijklmn", 7) for _ in range(300)]
    is_bad = [set("ab") <= set(path) or set("cde") <= set(path) for path in paths]
    rows = [
        (f"http://x.test/{'/'.join(path)}/{i}", is_bad[i])
        for i, path in enumerate(paths)
    ]
    actual = collect_rule_metrics(
        mine_rules(make_labelled_df(spark, rows), basket_tokens=2)
    )
    assert actual == rules_by_brute_force(rows, 5)
    assert {("path:a", "path:b"), ("path:c", "path:d", "path:e")} <= set(actual)


@pytest.mark.parametrize(("basket_tokens", "shared_words"), [(10, 0), (2, 30)])
def test_rule_length_is_not_capped(spark, basket_tokens, shared_words):
    # Synthetic paths, labelled bad only if they contain all four letters. Words common to all paths carry no signal.
    common_words = words(random.Random(4), shared_words)
    paths = [
        path for size in (3, 4) for path in itertools.combinations("abcd", size)
    ] * 6
    rows = [
        (f"http://x.test/{'/'.join([*path, *common_words])}/{n}", len(path) == 4)
        for n, path in enumerate(paths)
    ]
    actual = collect_rule_metrics(
        mine_rules(make_labelled_df(spark, rows), basket_tokens=basket_tokens)
    )
    assert actual == {("path:a", "path:b", "path:c", "path:d"): (0.2, 1.0)}


def test_site_rules_take_precedence_over_mined_rules(spark, tmp_path):
    urls = [
        f"https://{'abcdefgh'[n % 8]}.test/{'pills' if n < 16 else 'art'}/{n}.html"
        for n in range(80)
    ]
    urls += [
        "http://example.net/en/pills",
        "http://example.com/en/pills",
        "http://example.com/en/art",
    ]
    corpus_dir = write_corpus(
        tmp_path, pages=enumerate(urls), labels=[(n, 1, int(n < 16)) for n in range(80)]
    )
    rows = sorted(
        jobs.url_verdicts(spark, corpus_dir)
        .select("page_id", "rule", "verdict", "mined_rule")
        .collect()
    )
    assert [row[1:] for row in rows[80:]] == [
        ("example.net/en/", "allow", "path:pills"),
        (None, "block", "path:pills"),
        (None, "allow", None),
    ]


def test_classifies_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "HTTP://A.Example.NET/En/x?y#z": ("a.example.net", "/En/x", "net/", "block"),
        "http://example.net/en/?u=http://example.com/de/": (
            "example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "://org/fr/\nx": ("org", "/fr/\nx", "org/fr/", "allow"),
        "x://É.example.com/de/"
        + "a"
        * 50_000: ("É.example.com", "/de/" + "a" * 50_000, "example.com/de/", "block"),
    }
    pages_df = with_clashing_columns(
        create_small_df(spark, [(url,) for url in cases] * 2, "url string")
    )
    classified_df = classify_urls(
        pages_df, mine_rules(make_labelled_df(spark, [])), jobs.SITE_RULES
    )
    assert_passed_through(classified_df)
    rows = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert len(rows) == 2 * len(cases) and {row.url: row[1:] for row in rows} == cases


def test_job_classifies_every_page(spark, sample_dir):
    urls = dict(read_rows(sample_dir, "pages", "page_id", "url"))
    rows = jobs.url_verdicts(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (page_id, *parts(url)) for page_id, url in urls.items()
    )
    for row in rows:
        matches = [
            r
            for r in jobs.SITE_RULES
            if f".{row.host}".endswith(f".{r.host}") and row.path.startswith(r.path)
        ]
        rule = max(matches, key=lambda rule: len(rule.name), default=None)
        fallback = (None, "block" if row.mined_rule else "allow")
        assert (row.rule, row.verdict) == (
            (rule.name, rule.verdict) if rule else fallback
        )
