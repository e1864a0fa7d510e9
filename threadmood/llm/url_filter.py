"""URL filtering with manual site rules and association rules mined from labeled URLs.

A URL's tokens are the alphanumeric runs in its host, path and query, each prefixed with the name of
its component. FP-growth finds token sets that are frequent among blocked URLs, and those with
sufficient confidence become rules. The implementation uses only Spark SQL and MLlib.

The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
lowercased. The path runs from there to a ``?`` or ``#``. A null URL, or one without ``://``, has an
empty host and path and no tokens, so it is allowed.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.syntax import double, literal, record
from threadmood.operators.grouping import aggregate
from threadmood.operators.skew import skew_join
from threadmood.sources.scratch import ScratchDirectory, stored

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = literal("://([^/?#]*)([^?#]*)([^#]*)")
_TOKEN_PATTERN = literal(r"[\p{L}\p{N}]+")
_LOWERCASE_TRANSLATE_ARGS = (
    f"{literal(string.ascii_uppercase)}, {literal(string.ascii_lowercase)}"
)
_URL_PARTS = {
    "host": f"translate(regexp_extract(coalesce(url, ''), {_URL_PATTERN}, 1), {_LOWERCASE_TRANSLATE_ARGS})",
    "path": f"regexp_extract(coalesce(url, ''), {_URL_PATTERN}, 2)",
    "query": f"regexp_extract(coalesce(url, ''), {_URL_PATTERN}, 3)",
}


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str


def _with_tokens(urls: DataFrame) -> DataFrame:
    token_exprs = (
        f"transform(regexp_extract_all(lower({part_expr}), {_TOKEN_PATTERN}, 0), t -> concat('{name}:', t))"
        for name, part_expr in _URL_PARTS.items()
    )
    return urls.selectExpr(
        "*", f"array_distinct(concat({', '.join(token_exprs)})) AS tokens"
    )


def _match_rules(baskets: DataFrame, rules: DataFrame, *key_cols: str) -> DataFrame:
    """Join each basket (``key_cols`` and ``tokens``) to every rule it matches.

    The inverted index keys each rule by its rarest token. Baskets are pruned to the tokens used by
    any rule, joined to the index to find candidates, then checked for all of each rule's items.
    """
    rule_tokens = rules.selectExpr("explode(items) AS token").distinct()
    postings = baskets.selectExpr(*key_cols, "explode(tokens) AS token")
    relevant_postings = skew_join(postings, rule_tokens, "token", "left_semi")
    pruned_baskets = aggregate(relevant_postings, key_cols, tokens="collect_set(token)")
    probes = pruned_baskets.selectExpr("*", "explode(tokens) AS token")
    candidates = skew_join(
        probes, rules, "token", left_keys=postings, right_is_even=True
    )
    return candidates.where("forall(items, item -> array_contains(tokens, item))")


def _covering_baskets(urls: DataFrame, max_tokens: int, basket_size: int) -> DataFrame:
    """Build baskets of ``items`` that cover every ``max_tokens``-subset of a URL's ``tokens``.

    A list of up to ``basket_size`` tokens is a single basket. A longer one is split into pairs, and
    each combination of ``max_tokens`` pairs becomes a basket.
    """
    chunk_size = f"if(size(tokens) <= {basket_size}, size(tokens), 2)"
    n_chunks = f"int(greatest(ceil(size(tokens) / {chunk_size}), {max_tokens}))"
    baskets = urls.selectExpr("tokens", "0 AS run", "slice(tokens, 1, 0) AS items")
    for n_remaining in reversed(range(max_tokens)):
        chunk_expr = f"explode(sequence(run + 1, {n_chunks} - {n_remaining})) AS run"
        items_expr = f"concat(items, slice(tokens, (run - 1) * {chunk_size} + 1, {chunk_size})) AS items"
        baskets = baskets.selectExpr("tokens", "items", chunk_expr).selectExpr(
            "tokens", "run", items_expr
        )
    return baskets.select("items")


def _frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    n_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    return (
        FPGrowth(minSupport=support, numPartitions=n_partitions)
        .fit(baskets)
        .freqItemsets
    )


def mine_url_rules(
    labeled_urls: DataFrame,
    min_confidence: float = 0.8,
    min_support: float = 0.001,
    min_urls: int = 5,
    max_tokens: int = 3,
    basket_size: int = 12,
) -> DataFrame:
    """Mine blocking rules from rows of ``url`` and ``blocked``.

    A rule has up to ``max_tokens`` tokens in ``items``. The blocked URLs that match it must number
    at least ``min_urls``, and make up at least ``min_support`` of all labeled URLs (``support``)
    and ``min_confidence`` of all matching URLs (``confidence``). Rules that are supersets of
    another rule are dropped as redundant. ``token`` is the rule's key in the inverted index.

    The search is exhaustive. FP-growth enumerates all 2**n subsets of a basket, so a token that is
    a rule by itself gets its own basket, and a URL with more than ``basket_size`` other frequent
    tokens is split into overlapping baskets, at a cost of n**``max_tokens``. Support and confidence
    are then computed on the full URLs.

    Each URL counts once, and is blocked if a strict majority of its labels say so. Rows with nulls
    are dropped, and empty input produces no rules.
    """
    votes = labeled_urls.selectExpr("url", "int(boolean(blocked)) AS vote").dropna()
    with ScratchDirectory(labeled_urls.sparkSession, "url-rules") as scratch:
        urls = scratch.table(
            _with_tokens(aggregate(votes, ["url"], blocked="avg(vote) > 0.5"))
        )
        n_urls = urls.count()
        min_count = max(min_urls, math.ceil(min_support * n_urls), 1)
        count_aggs = {"n_urls": "count(*)", "n_blocked": "count_if(blocked)"}
        token_counts = aggregate(
            urls.selectExpr("blocked", "explode(tokens) token"), ["token"], **count_aggs
        )
        token_counts = scratch.table(token_counts.where(f"n_blocked >= {min_count}"))

        is_rule = f"n_blocked >= {min_count} AND n_blocked / n_urls >= {double(min_confidence)}"
        postings = urls.where("blocked").selectExpr("url", "explode(tokens) AS token")
        frequent_postings = skew_join(
            postings, token_counts, "token", right_is_even=True
        )
        singletons = frequent_postings.where(is_rule).selectExpr(
            "array(token) AS items"
        )
        sorted_tokens = "sort_array(collect_list(token))"
        remaining_tokens = aggregate(
            frequent_postings.where(f"NOT ({is_rule})"), ["url"], tokens=sorted_tokens
        )
        baskets = singletons.union(
            _covering_baskets(remaining_tokens, max_tokens, basket_size)
        )
        itemsets = _frequent_itemsets(scratch.table(baskets), min_count)
        itemset_tokens = itemsets.where(F.size("items") <= max_tokens).selectExpr(
            "sort_array(items) AS items", "explode(items) AS token"
        )
        rarest_token = "min(struct(n_urls, token)).token"
        candidates = scratch.table(
            aggregate(
                itemset_tokens.join(token_counts, "token"),
                ["items"],
                token=rarest_token,
            )
        )

        match_counts = aggregate(
            _match_rules(urls, candidates, "url", "blocked"),
            ["items", "token"],
            **count_aggs,
        )
        metric_exprs = (
            f"n_blocked / {max(n_urls, 1)} AS support",
            "n_blocked / n_urls AS confidence",
        )
        rules = scratch.table(
            match_counts.where(is_rule).selectExpr("items", "token", *metric_exprs)
        )
        redundant = _match_rules(
            rules.selectExpr("items AS longer", "items AS tokens"), rules, "longer"
        )
        redundant = redundant.where("longer != items").selectExpr("longer AS items")
        return stored(rules.join(redundant, "items", "left_anti"), "url-rules")


def _best_site_rule_expr(rules: Sequence[SiteRule]) -> str:
    """Build SQL for the longest rule matching ``host`` and ``path``. Ties go to the first rule."""
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"unknown verdict {verdict!r}")
        condition = f"endswith('.' || host, {literal(f'.{host}')}) AND startswith(path, {literal(path)})"
        result = record(rule=literal(host + path), verdict=literal(verdict))
        cases.append(f"if({condition}, {result}, NULL)")
    return f"coalesce({', '.join([*cases, 'CAST(NULL AS struct<rule string, verdict string>)'])})"


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return ``host``, ``path``, ``verdict`` and matched rules per (``page_id``, ``url``) row.

    A matching site rule takes precedence and is reported in ``rule``. Otherwise the URL is blocked
    if it matches a mined rule. The highest-confidence match is reported in ``mined_rule`` with its
    ``confidence``; ties are broken lexicographically.

    Duplicate rows and null ids are classified like any other row, extra columns are ignored, and
    empty input produces an empty result.
    """
    pages = pages.select("page_id", "url")
    matches = _match_rules(_with_tokens(pages.select("url")), mined_rules, "url")
    best_rule_expr = (
        "min(struct(-confidence, array_join(items, ' ') AS mined_rule, confidence))"
    )
    blocked_urls = stored(
        aggregate(matches, ["url"], best=best_rule_expr), "blocked-urls"
    )
    verdict_expr = (
        f"coalesce(site.verdict, if(best IS NULL, '{ALLOW}', '{BLOCK}')) AS verdict"
    )
    return (
        skew_join(pages, blocked_urls, "url", "left")
        .selectExpr(
            "*", f"{_URL_PARTS['host']} AS host", f"{_URL_PARTS['path']} AS path"
        )
        .selectExpr("*", f"{_best_site_rule_expr(site_rules)} AS site")
        .selectExpr(
            "page_id",
            "host",
            "path",
            "site.rule",
            verdict_expr,
            "best.mined_rule",
            "best.confidence",
        )
    )
