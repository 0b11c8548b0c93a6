"""URL filtering with manually defined site rules and association rules mined from labelled URLs.

FP-growth generates candidate itemsets of URL tokens that are frequent among bad URLs. Each candidate is then counted
exactly over all labelled URLs, and those that meet the support and confidence thresholds become rules. Rules are
matched through an inverted index keyed by each rule's rarest token.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.frames import columns, lower_ascii, pack, unpack
from roadledger.operators.joins import Lookup
from roadledger.sources.scratch import AppendableStagingTable, stage, stage_with_metrics
from roadledger.sources.tables import create_small_df

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_PART_NAMES = ("host", "path", "query")
_RULES_SCHEMA = "tokens array<string>, rarest string, support double, confidence double"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_part(url: Column, part_name: str) -> Column:
    """Extract a URL's ``host`` (ASCII-lowercased), ``path`` or ``query``. Empty if the URL is null or lacks ``://``."""
    part = F.coalesce(
        F.regexp_extract(url, _URL_PARTS_PATTERN, _PART_NAMES.index(part_name) + 1),
        F.lit(""),
    )
    return lower_ascii(part) if part_name == "host" else part


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into sorted, distinct, lowercase letter sequences prefixed by URL part, e.g. ``path:casino``."""

    def tokenize_part(part_name: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(url_part(url, part_name)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part_name}:"), word))

    return F.sort_array(F.array_distinct(F.concat(*map(tokenize_part, _PART_NAMES))))


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.0005,
    min_urls: int = 5,
    min_confidence: float = 0.7,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine rules (``tokens``, ``rarest``, ``support``, ``confidence``) that predict ``is_bad`` from ``url``.

    Support is the fraction of all labelled URLs that are bad and contain the tokens, and must cover at least
    ``min_urls`` URLs. Confidence is the fraction of URLs containing the tokens that are bad. A rule may have any number
    of tokens, and is pruned if it is a strict superset of another rule.

    FP-growth enumerates every subset of a frequent basket, so its input is limited to the ``basket_tokens``
    highest-confidence tokens per URL. Itemsets with overflow tokens are built one token at a time, so the result does
    not depend on that setting. Duplicate rows count once, and rows with a null are ignored. The result is empty if
    there are too few bad URLs.
    """
    distinct_urls = labelled_urls.select("url", "is_bad").dropna().distinct()
    count_aggs = (F.count_if("is_bad").alias("bad"), F.count("*").alias("urls"))
    token_set_counts = distinct_urls.groupBy(
        url_tokens(F.col("url")).alias("held")
    ).agg(*count_aggs)
    examples = stage_with_metrics(token_set_counts, urls=F.sum("urls"))
    min_count = max(
        math.ceil(min_support * (examples.totals["urls"] or 0)), min_urls, 1
    )
    sum_aggs = (F.sum("bad").alias("bad"), F.sum("urls").alias("urls"))
    token_counts = (
        examples.table.withColumn("token", F.explode("held"))
        .groupBy("token")
        .agg(*sum_aggs)
    )
    frequent_tokens = Lookup.of(token_counts.where(F.col("bad") >= min_count))

    bad_tokens = distinct_urls.where("is_bad").select(
        "url", F.explode(url_tokens(F.col("url"))).alias("token")
    )
    ranked = F.sort_array(
        F.collect_list(F.struct(F.col("bad") / F.col("urls"), "token")), asc=False
    )
    baskets = (
        frequent_tokens.join_to(bad_tokens, ["token"])
        .groupBy("url")
        .agg(ranked["token"].alias("held"))
        .drop("url")
    )
    baskets = stage_with_metrics(baskets, longest=F.max(F.size("held")))
    if not baskets.rows:
        return create_small_df(labelled_urls.sparkSession, [], _RULES_SCHEMA)

    def filter_by_support(candidates: DataFrame) -> DataFrame:
        indexed = frequent_tokens.join_to(
            candidates.withColumn("token", F.explode("tokens")), ["token"]
        ).groupBy("tokens")
        indexed = indexed.agg(F.min(F.struct("urls", "token"))["token"].alias("rarest"))
        counts = (
            _match_rules(examples.table, indexed)
            .groupBy("tokens", "rarest")
            .agg(*sum_aggs)
            .where(F.col("bad") >= min_count)
        )
        metrics = {
            "support": F.col("bad") / examples.totals["urls"],
            "confidence": F.col("bad") / F.col("urls"),
        }
        return stage(
            counts.withColumns({**metrics, "good": F.col("urls") - F.col("bad")}).drop(
                "bad", "urls"
            )
        )

    items = baskets.table.select(F.slice("held", 1, basket_tokens).alias("items"))
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / baskets.rows).fit(items).freqItemsets
    )
    multi_token_itemsets = itemsets.where(F.size("items") > 1).select(
        F.sort_array("items").alias("tokens")
    )
    scored_itemsets = filter_by_support(
        multi_token_itemsets.union(frequent_tokens.table.select(F.array("token")))
    )
    is_confident = F.col("confidence") >= min_confidence
    staged_rules = AppendableStagingTable(labelled_urls.sparkSession)
    staged_rules.add(scored_itemsets.where(is_confident))
    if baskets.totals["longest"] > basket_tokens:
        itemset_size = 1
        parents = stage_with_metrics(
            scored_itemsets.where((F.size("tokens") == 1) & ~is_confident)
        )
        while parents.rows:
            itemset_size += 1
            extended_itemsets = _extend_with_overflow_tokens(
                parents.table, baskets.table, basket_tokens
            )
            new_itemsets = filter_by_support(
                stage(extended_itemsets.join(scored_itemsets, "tokens", "left_anti"))
            )
            staged_rules.add(new_itemsets.where(is_confident))
            level_itemsets = scored_itemsets.where(
                F.size("tokens") == itemset_size
            ).union(new_itemsets)
            parents = stage_with_metrics(
                _prune_candidates(level_itemsets.where(~is_confident), parents.table)
            )
    confident_rules = staged_rules.read().drop("good")

    subset_matches = _match_rules(
        confident_rules.select(F.col("tokens").alias("held")), confident_rules
    )
    redundant_rules = subset_matches.where(F.size("tokens") < F.size("held")).select(
        F.col("held").alias("tokens")
    )
    return stage(confident_rules.join(redundant_rules, "tokens", "left_anti"))


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    *,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to every row.

    The longest matching site rule sets ``rule`` and the verdict, with ties broken by input order. If none matches, a
    URL is blocked if it contains all tokens of a mined rule. ``mined_rule`` names the highest-confidence match, with
    ties broken alphabetically. A null or malformed URL matches no rule and is allowed. Duplicate rows are preserved.
    """
    url = F.col(url_col)
    packed = pack(
        pages,
        host=url_part(url, "host"),
        path=url_part(url, "path"),
        held=url_tokens(url),
    )
    sort_key = F.struct(
        -F.col("confidence"), F.array_join("tokens", " ").alias("name"), "confidence"
    )
    best_rules = (
        _match_rules(packed.select("held").distinct(), mined_rules)
        .groupBy("held")
        .agg(F.min(sort_key).alias("mined"))
    )
    packed = Lookup.of(best_rules).join_to(packed, ["held"], "left")

    no_match = F.lit(None).cast("struct<name:string,verdict:string>")
    site_matches = [
        _apply_site_rule(rule)
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    ]
    packed = packed.withColumn("site", F.coalesce(*site_matches, no_match))
    verdict = F.coalesce(
        "site.verdict", F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
    )
    mined_cols = {
        "mined_rule": F.col("mined.name"),
        "confidence": F.col("mined.confidence"),
    }
    return unpack(
        packed,
        {
            **columns("host", "path"),
            "rule": F.col("site.name"),
            "verdict": verdict,
            **mined_cols,
        },
    )


def _extend_with_overflow_tokens(
    parents: DataFrame, baskets: DataFrame, basket_tokens: int
) -> DataFrame:
    """Extend each parent itemset with one token from beyond the first ``basket_tokens`` of a basket that contains it.

    FP-growth misses a frequent itemset only if one of its tokens overflows in some basket, and removing that token
    leaves a frequent parent. Extending the parents level by level therefore recovers every missed itemset.
    """
    oversized_baskets = baskets.where(F.size("held") > basket_tokens).distinct()
    overflow_tokens = F.array_except(
        F.slice("held", basket_tokens + 1, F.size("held")), "tokens"
    )
    extensions = _match_rules(oversized_baskets, parents).select(
        "tokens", F.explode(overflow_tokens).alias("token")
    )
    return extensions.select(
        F.sort_array(F.array_append("tokens", F.col("token"))).alias("tokens")
    ).distinct()


def _prune_candidates(candidates: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep candidates for which removing any one token gives a parent itemset that matches more ``good`` URLs.

    Every other candidate contains a shorter rule or a token that excludes no good URL. Removing such a token cannot
    lower a rule's confidence, so in both cases all extensions are redundant. As a result, tokens that always co-occur
    are not combined further.
    """
    subset = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    ).alias("stem")
    parent_lookup = Lookup.of(
        parents.select(F.col("tokens").alias("stem"), F.col("good").alias("stem_good"))
    )
    selective = parent_lookup.join_to(candidates.select("*", subset), ["stem"]).where(
        F.col("good") < F.col("stem_good")
    )
    return (
        selective.groupBy(*candidates.columns)
        .count()
        .where(F.col("count") == F.size("tokens"))
        .drop("count")
    )


def _apply_site_rule(rule: SiteRule) -> Column:
    matches_host = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    result = F.struct(
        F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
    )
    return F.when(matches_host & F.col("path").startswith(rule.path), result)


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each token set (``held``) to every rule it contains, using the rule's rarest token as the join key."""
    probes = token_sets.withColumn("rarest", F.explode("held"))
    return (
        Lookup.of(rules)
        .join_to(probes, ["rarest"])
        .where(F.size(F.array_except("tokens", "held")) == 0)
    )
