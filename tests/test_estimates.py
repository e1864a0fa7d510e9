"""Check that sketch- and sample-based estimates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tests.support import (
    query_duckdb,
    bag,
    create_bodies_df,
    get_data_dir,
    get_physical_plan,
    create_word_model,
)
from threadmood.operators import phrases, sampling
from threadmood.plans import analysis, cleaning, reports, upkeep
from threadmood.plans.sql import statement, with_ctes
from threadmood.sources.archive import Archive

TERM_COUNTS_SQL = """
-- uses: cleaned_bodies
SELECT term, count(*) AS n_rows, term IN (SELECT term FROM model_terms) AS in_model
FROM (SELECT unnest(terms) AS term FROM forum_comments JOIN cleaned_bodies USING (body))
GROUP BY term
"""

NGRAM_CARDINALITY_SQL = """
-- uses: body_ngrams, utc_dates
SELECT month, n, sum(times) AS n_occurrences, count(DISTINCT ngram) AS n_distinct
FROM (
    SELECT *, unnest(['all', coalesce(left(date::TEXT, 7), 'unknown')]) AS month
    FROM forum_comments JOIN body_ngrams USING (body) LEFT JOIN utc_dates ON time = created_utc
)
GROUP BY month, n
"""


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.mark.parametrize("max_error", [0.002, 0.008])
def test_frequent_terms(spark, folder, max_error):
    tables = Archive(spark, folder)
    n_comments = tables.comments.where("body IS NOT NULL").count()
    exact = {
        row["term"]: row
        for row in query_duckdb(folder, with_ctes(TERM_COUNTS_SQL)).to_pylist()
    }
    estimates = phrases.approx_frequent_terms(
        tables.comments, tables.model, 0.01, max_error
    ).collect()
    required_terms = {
        term for term, row in exact.items() if row["n_rows"] >= 0.01 * n_comments
    }
    assert required_terms and required_terms <= {row.term for row in estimates}
    for row in estimates:
        assert 0 <= row.n_rows - exact[row.term]["n_rows"] <= max_error * n_comments
        assert row.in_model == exact[row.term]["in_model"]


def test_frequent_terms_uses_sketches_for_long_texts(spark):
    bodies = [
        " ".join(["good", *(f"w{row}x{n}" for n in range(1_000))]) for row in range(200)
    ]
    estimates_df = phrases.approx_frequent_terms(
        create_bodies_df(spark, bodies), create_word_model(spark), 0.9, 0.3
    )
    assert "regexp_extract_all" not in get_physical_plan(estimates_df)
    ((term, n_rows, in_model),) = estimates_df.collect()
    assert (term, in_model) == ("good", True) and 200 <= n_rows <= 260


def test_ngram_cardinality(spark, archive):
    exact = query_duckdb(archive, with_ctes(NGRAM_CARDINALITY_SQL)).to_pylist()
    estimates = {
        row[:2]: row
        for row in cleaning.approx_ngram_cardinality(spark, archive).collect()
    }
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["month"], row["n"]]
        assert estimate.n_occurrences == row["n_occurrences"]
        assert estimate.n_distinct == pytest.approx(row["n_distinct"], rel=0.05, abs=3)


def test_score_quantiles(spark, folder):
    sentiment_names = {
        (0, 0): "neither",
        (1, 0): "positive",
        (0, 1): "negative",
        (1, 1): "both",
    }
    scores = defaultdict(list)
    for row in query_duckdb(folder, statement("score_comments")).to_pylist():
        for score_kind in ("comment_score", "story_score"):
            if row[score_kind] is not None:
                scores[sentiment_names[row["pos"], row["neg"]], score_kind].append(
                    row[score_kind]
                )
    estimates = analysis.approx_score_quantiles(spark, folder).collect()
    assert len(estimates) == 6 * len(scores)
    for row in estimates:
        group = scores[row.sentiment, row.score_kind]
        assert row.n_comments == len(group) and row.score in group
        assert (
            sum(s < row.score for s in group)
            <= (row.percentile + 0.5) / 100 * len(group) + 1
        )
        assert (
            sum(s <= row.score for s in group)
            >= (row.percentile - 0.5) / 100 * len(group) - 1
        )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.approx_frequent_terms,
        cleaning.approx_ngram_cardinality,
        upkeep.sample_inputs,
    ],
)
def test_empty_archive_returns_no_estimates(spark, empty_archive, query):
    assert query(spark, empty_archive).collect() == []


def test_sampling_with_replacement_is_deterministic(spark, folder):
    sample = bag(upkeep.sample_inputs(spark, folder))
    assert sample == bag(upkeep.sample_inputs(spark, folder))
    for table_name in ("forum_comments", "forum_submissions"):
        id_counts = Counter(
            row.id for row in Archive(spark, folder).table(table_name).collect()
        )
        assert {
            key: n_rows for source, key, n_rows, _ in sample if source == table_name
        } == id_counts
        sample_size = sum(row[3] for row in sample if row[0] == table_name)
        expected_size = 0.2 * id_counts.total()
        assert abs(sample_size - expected_size) <= 3 + 5 * math.sqrt(expected_size)
    assert any(n_rows == 1 and n_sampled > 1 for _, _, n_rows, n_sampled in sample)


def test_input_samples_are_independent(spark):
    first, second = map(
        bag, sampling.sample_inputs(spark.range(5_000), spark.range(5_000))
    )
    assert len(first.keys() & second.keys()) < 0.3 * len(first)


def test_sampled_state_rates(spark, folder):
    report_rows = query_duckdb(folder, statement("six_reports")).to_pylist()
    exact = {row["report_key"]: row for row in report_rows if row["report"] == "state"}
    estimates = reports.sampled_state_rates(spark, folder).collect()
    assert len(estimates) == 51
    for row in estimates:
        expected_size = 0.2 * exact.get(row.state, {"n_comments": 0})["n_comments"]
        assert abs(row.n_sampled - expected_size) <= (
            5 + 6 * math.sqrt(expected_size) if expected_size else 0
        )
        for rate_col in ("positive", "negative"):
            if row.n_sampled:
                assert abs(
                    row[rate_col] - exact[row.state][rate_col]
                ) <= 300 / math.sqrt(row.n_sampled)
            else:
                assert row[rate_col] is None
