"""Check that driver result size does not grow with passes over the labels or with model count."""

import pytest

from tests.support import task_totals
from threadmood.operators import backtest, examples, experiments, joins


def generate_tables(spark, n_rows, n_words):
    """Generate synthetic random-word comments and their labels, mostly in the first month."""
    words_expr = (
        f"transform(sequence(1, {n_words}), i -> 'w' || pmod(xxhash64(id, i), 20000))"
    )
    ids_df = spark.range(n_rows)
    comments_df = ids_df.selectExpr(
        "string(id) AS id",
        f"array_join({words_expr}, ' ') AS body",
        "'t3_s' AS link_id",
        "id % 7 AS score",
        "1507000000 + if(id < 16, id % 4, 0) * 31 * 86400 AS created_utc",
    )
    return comments_df, ids_df.selectExpr(
        "string(id) AS id", "string(id % 3 - 1) AS label"
    )


@pytest.mark.parametrize("join", [joins.join_labels, examples.counted_examples])
def test_label_filter_is_collected_to_driver_once(spark, shuffled_joins, join):
    comments_df, labels_df = generate_tables(spark, 50_000, 1)
    with task_totals(spark) as baseline_metrics:
        joins.prefilter_labeled(comments_df, labels_df).count()
    with task_totals(spark) as metrics:
        assert join(comments_df, labels_df).count() == 50_000
    assert metrics["resultSize"] < 2 * baseline_metrics["resultSize"]


def test_feature_comparison_with_many_total_features_does_not_collect_gradients(spark):
    comments_df, labels_df = generate_tables(spark, 400, 500)
    submissions_df = spark.sql("SELECT 's' AS id, 'A story' AS title, 3L AS score")
    with task_totals(spark) as metrics:
        fits = experiments.compare_score_features(
            comments_df, submissions_df, labels_df
        ).collect()
    assert len(fits) == 6 and None not in [fit.auc for fit in fits]
    assert metrics["resultSize"] < 5 * 8 * sum(fit.n_features for fit in fits)


def test_monthly_backtest_with_many_total_features_does_not_collect_gradients(spark):
    with task_totals(spark) as metrics:
        fits = backtest.backtest_by_month(*generate_tables(spark, 400, 500)).collect()
    assert len(fits) == 6 and None not in [fit.auc for fit in fits]
    assert metrics["resultSize"] < 8 * 8 * sum(fit.n_terms for fit in fits)
