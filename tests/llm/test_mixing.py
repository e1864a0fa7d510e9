from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, tokenize
from threadmood.llm import mixing
from threadmood.sources.constants import create_dataframe


def labels(spark, rows):
    return create_dataframe(spark, rows, "doc_id bigint, domain string")


def expected_tokens(rows) -> np.ndarray:
    return sum(row.rate * row.n_tokens * np.array(row.posterior) for row in rows)


def soft_memberships(spark) -> mixing.DomainPosteriors:
    posteriors = np.random.default_rng(0).dirichlet([3, 1, 1], 300).tolist()
    rows = [
        (doc_id, 10 + doc_id % 50, posterior)
        for doc_id, posterior in enumerate(posteriors)
    ]
    schema = "doc_id bigint, n_tokens bigint, posterior array<double>"
    return mixing.DomainPosteriors(
        create_dataframe(spark, rows, schema), ["a", "b", "c"]
    )


def test_mix_meets_target_weights_with_few_labels(spark):
    def generate_domain_text(seed: int, prefix: str, n_words: int = 60) -> str:
        return generate_text(seed, n_words, 300).replace("w", prefix)

    domains = ["news"] * 450 + ["code"] * 100 + ["it's"] * 50
    rows = [
        (doc_id, generate_domain_text(doc_id, domain[0]))
        for doc_id, domain in enumerate(domains)
    ]
    mixed_text = "n1 n2 n3 c1 c2 c3"
    rows += [
        *enumerate(
            [mixed_text, *EDGE_CASE_TEXTS, generate_domain_text(0, "n", 5_000)], 1_000
        ),
        rows[1],
        (None, "n1"),
    ]
    docs = documents(spark, rows)
    labels_df = labels(
        spark, [*list(enumerate(domains))[::4], (None, "x"), (2, None), (9_999, "y")]
    )
    memberships = mixing.fit_domain_classifier(docs, labels_df).memberships(docs)
    rates = mixing.fit_sampling_rates(memberships, {"news": 1, "code": 3, "absent": 5})
    rates_by_id = {row.doc_id: row for row in rates.collect()}

    n_tokens = Counter()
    for doc_id, text in rows:
        n_tokens[doc_id] += len(tokenize(text))
    assert {doc_id: row.n_tokens for doc_id, row in rates_by_id.items()} == n_tokens
    assert [rates_by_id[doc_id].domain for doc_id in range(600)] == domains
    assert 0.05 < rates_by_id[1_000].posterior[0] < 0.95
    code_tokens, other_tokens, news_tokens = expected_tokens(rates_by_id.values())
    assert code_tokens == pytest.approx(
        3 * news_tokens, rel=1e-3
    ) and other_tokens == pytest.approx(3_000, rel=0.01)
    assert code_tokens + other_tokens + news_tokens == pytest.approx(
        n_tokens.total(), rel=1e-3
    )

    sampled_rows = mixing.resample(docs, rates).collect()
    expected_copies = [
        (doc_id, copy_no)
        for doc_id, _ in rows
        for copy_no in range(rates_by_id[doc_id].copies)
    ]
    assert Counter((row.doc_id, row.copy_no) for row in sampled_rows) == Counter(
        expected_copies
    )
    sampled_code_tokens = sum(
        len(tokenize(row.text)) for row in sampled_rows if row.domain == "code"
    )
    assert sampled_code_tokens == pytest.approx(code_tokens, rel=0.05) and {
        row.row for row in sampled_rows
    } == {"extra"}


def test_soft_memberships_meet_targets_with_some_zero_rates(spark):
    rows = mixing.fit_sampling_rates(
        soft_memberships(spark), {"a": 2, "b": 2, "c": 1}, tolerance=1e-3
    ).collect()
    totals = expected_tokens(rows)
    assert totals / totals.sum() == pytest.approx([0.4, 0.4, 0.2], abs=0.005)
    assert min(row.rate for row in rows) == 0


def test_rates_are_capped_at_max_rate_for_infeasible_target(spark):
    schema = "doc_id bigint, n_tokens bigint, posterior array<double>"
    posteriors_df = create_dataframe(
        spark, [(1, 90, [1.0, 0.0]), (2, 10, [0.0, 1.0])], schema
    )
    rates = mixing.fit_sampling_rates(
        mixing.DomainPosteriors(posteriors_df, ["a", "b"]), {"a": 1, "b": 1}, max_rate=2
    )
    assert dict(rates.select("doc_id", "rate").collect()) == pytest.approx(
        {1: 5 / 9, 2: 2}
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_keeps_each_row_once_without_labels(spark, rows):
    docs = documents(spark, rows)
    memberships = mixing.fit_domain_classifier(docs, labels(spark, [])).memberships(
        docs
    )
    sampled_df = mixing.resample(docs, mixing.fit_sampling_rates(memberships, {"a": 1}))
    assert sorted(sampled_df.select("doc_id", "text").collect()) == rows
