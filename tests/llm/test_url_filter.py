import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import bag, get_physical_plan
from threadmood.llm.queries import SITE_RULES
from threadmood.llm.url_filter import classify_urls, mine_url_rules
from threadmood.sources.constants import create_dataframe


def pages(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "page_id bigint, url string")
    )


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "url string, blocked boolean")
    )


def generate_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs.

    A URL is blocked if its host contains "casino" or its path contains both "free" and "pills".
    """
    rng, urls = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["casino", "news", "shop", "blog", "wiki", "mail"])
        words = rng.sample(["free", "pills", "home", "garden", "sale"], 2)
        url = f"https://{host}.example.net/{'/'.join(words)}?n={seed}x{i}"
        urls.append((url, host == "casino" or set(words) == {"free", "pills"}))
    return urls


def test_mined_rules_match_brute_force_and_classify_holdout_urls(spark):
    examples = generate_urls(1, 600)
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in examples:
        parts = zip(
            ["host", "path", "query"], re.search("://([^/]*)([^?]*)(.*)", url).groups()
        )
        tokens = sorted(
            f"{name}:{t}" for name, part in parts for t in re.findall(r"\w+", part)
        )
        itemsets = [items for size in (1, 2, 3) for items in combinations(tokens, size)]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if is_blocked else ())
    confident_itemsets = {
        items
        for items, n in blocked_counts.items()
        if n >= 12 and n >= 0.8 * total_counts[items]
    }
    minimal_itemsets = {
        items
        for items in confident_itemsets
        if not any(set(other) < set(items) for other in confident_itemsets)
    }

    noise = [examples[0]] * 50 + [(None, True), ("https://wiki.example.net/", None)]
    rules_df = mine_url_rules(
        create_labelled_df(spark, examples + noise), min_support=0.02
    )
    assert {
        tuple(row["items"]): (row.support, row.confidence) for row in rules_df.collect()
    } == {
        items: pytest.approx(
            (blocked_counts[items] / 600, blocked_counts[items] / total_counts[items])
        )
        for items in minimal_itemsets
    }
    assert minimal_itemsets == {("host:casino",), ("path:free", "path:pills")}

    long_url = "http://a.net/FREE/" + "/".join(map(str, range(30_000))) + "/pills"
    holdout_rows = [
        *generate_urls(2, 200),
        (long_url, True),
        ("http://casino.example.org/fr/", False),
    ]
    classified_df = classify_urls(
        pages(spark, enumerate(url for url, _ in holdout_rows)), rules_df, SITE_RULES
    )
    verdicts = {row.page_id: row.verdict == "block" for row in classified_df.collect()}
    assert verdicts == dict(enumerate(is_blocked for _, is_blocked in holdout_rows))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(classified_df))


def test_site_rules_and_edge_case_urls(spark):
    cases = [
        (
            "http://A.Example.ORG/es/5?x#y",
            "a.example.org",
            "/es/5",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://com/de/?u=http://b.org/", "com", "/de/", "com/de/", "block"),
        ("http://É.com/fr/\n", "É.com", "/fr/\n", "com/fr/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    empty_rules_df = mine_url_rules(create_labelled_df(spark, []))
    classified_df = classify_urls(
        pages(spark, [(None, case[0]) for case in cases]), empty_rules_df, SITE_RULES
    )
    assert bag(classified_df.select("host", "path", "rule", "verdict")) == Counter(
        c[1:] for c in cases
    )
    assert classify_urls(pages(spark, []), empty_rules_df).count() == 0


def test_long_urls_with_shared_tokens_avoid_combinatorial_explosion(spark):
    prefix = "http://spam.net/" + "/".join(f"t{i}" for i in range(200))
    rules_df = mine_url_rules(
        create_labelled_df(spark, [(f"{prefix}/{n}", True) for n in range(10)])
    )
    assert [len(row["items"]) for row in rules_df.collect()] == [1] * 202


def test_finds_rule_among_least_predictive_tokens_of_long_urls(spark):
    filler = "/".join(f"t{i:02d}" for i in range(20))
    rows = [(f"http://x/{filler}/a/t10x/z?{n}", True) for n in range(5)]
    for pair in ("a/t10x", "a/z", "t10x/z"):
        rows += [(f"http://x/{filler}/{pair}?{n}", False) for n in range(2)]
        rows += [(f"http://x/{pair}?{n}", False) for n in range(10)]
    # These URLs are below minimum support, even though their overlapping baskets repeat the pair.
    rows += [(f"http://x/{filler}/b/c?{n}", True) for n in range(3)]
    rows += [(f"http://x/{token}?{n}", n < 2) for token in "bc" for n in range(8)]
    rules_df = mine_url_rules(create_labelled_df(spark, rows)).select(
        "items", "confidence"
    )
    assert rules_df.collect() == [(["path:a", "path:t10x", "path:z"], 1)]
