import random

import pytest

from tests import brute_force
from tests.support import create_labeled_dfs, table, create_word_model
from threadmood.model import SentimentModel
from threadmood.operators import evaluation, examples, roc
from threadmood.sources import schemas

WORKED_EXAMPLE = [(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 1), (0.3, 0), (0.1, 0)]


def compute_roc_points(spark, labeled_margins):
    rows = [("positive", margin, label, 1 - label) for margin, label in labeled_margins]
    schema = "target string, margin double, ones long, zeros long"
    return roc.roc_points(spark.createDataFrame(rows, schema))


def collect_positive_rows(df):
    return sorted(df.where("target = 'positive'").collect())


def test_roc_matches_hand_computed_example(spark):
    points = compute_roc_points(spark, WORKED_EXAMPLE)
    curve = [(row.fp, row.tp) for row in collect_positive_rows(roc.roc_curve(points))]
    assert curve == [(0, 0), (0, 1), (1, 2), (1, 3), (2, 3), (3, 3)]
    assert collect_positive_rows(roc.roc_auc(points))[0].auc == pytest.approx(5 / 6)
    tpr_values = [row.tpr for row in collect_positive_rows(roc.roc_on_grid(points))]
    assert tpr_values == pytest.approx(
        [1 / 3 + pct / 100 for pct in range(34)] + [1] * 67
    )


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark):
    rng = random.Random(0)
    labels = [rng.randint(0, 1) for _ in range(2_000)]
    margins = [round(rng.gauss(label, 1), 1) for label in labels]
    (row,) = collect_positive_rows(
        roc.roc_auc(compute_roc_points(spark, zip(margins, labels)))
    )
    assert row.auc == pytest.approx(brute_force.pairwise_auc(margins, labels))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_returns_null_metrics(spark, label):
    rows = roc.roc_on_grid(
        compute_roc_points(spark, [(0.1, label), (0.2, label)])
    ).collect()
    assert len(rows) == 202 and {(row.tpr, row.auc) for row in rows} == {(None, None)}


def test_ranking_by_opposite_class_swaps_counts_and_preserves_auc(spark):
    labeled_texts = [("good", 1), ("good", 0), ("so", 0), ("so", 0), ("bad", -1)] * 20
    examples_df = examples.prepare_examples(
        examples.counted_examples(*create_labeled_dfs(spark, labeled_texts))
    )
    (baseline,), (inverted,) = (
        collect_positive_rows(roc.roc_auc(roc.roc_points(outcomes)))
        for outcomes in (
            evaluation.holdout_outcomes(examples_df, create_word_model(spark), c)
            for c in (1, 0)
        )
    )
    assert (inverted.n_ones, inverted.n_zeros) == (baseline.n_zeros, baseline.n_ones)
    assert inverted.auc == pytest.approx(baseline.auc) and baseline.auc > 0.5


def test_approx_auc_is_accurate_for_rare_class_near_tied_scores(spark):
    weights = {f"w{i}": (i - 2_000) / 1_024 for i in range(4_000)}
    terms = [
        {"term": term, "pos_weight": w, "neg_weight": w} for term, w in weights.items()
    ]
    labeled_texts = [(term, int(0 < w < 0.003)) for term, w in weights.items()] + [
        ("w2000", 0)
    ] * 4_000
    model = SentimentModel(table(spark, schemas.MODEL_TERMS_SCHEMA, terms))
    negative, positive = sorted(
        evaluation.approx_roc_auc(
            *create_labeled_dfs(spark, labeled_texts), model
        ).collect()
    )
    exact_auc = brute_force.pairwise_auc(
        [weights[t] for t, _ in labeled_texts], [label for _, label in labeled_texts]
    )
    assert positive.auc == pytest.approx(exact_auc, abs=0.005)
    assert positive.n_rows == 8_000 and 400 < positive.n_bins <= 1_000
    assert negative.auc is None


def test_approx_auc_is_null_without_labels(spark):
    rows = evaluation.approx_roc_auc(
        *create_labeled_dfs(spark, []), create_word_model(spark)
    ).collect()
    assert sorted(rows) == [("negative", 0, 0, None), ("positive", 0, 0, None)]
