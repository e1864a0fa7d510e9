"""Test that high-dimensional fits keep gradients on the executors and match MLlib's weights."""

import random
from itertools import count, product

import numpy as np
import pytest

from tests.support import create_labeled_dfs, task_totals
from threadmood.model import NEGATIVE, POSITIVE, TARGETS
from threadmood.operators import examples, features, regression, training
from threadmood.operators.regression import RegressionSpec, fit_regressions


def generate_features(spark, n_rows, vocab_size, text_length, labels=(-1, 0, 1)):
    """Featurize synthetic random texts; the first few vocabulary words correlate with the label."""
    rng = random.Random(0)
    labeled_texts = [(None, labels[0])]
    for _ in range(n_rows):
        label = rng.choice(labels)
        word_ids = [
            label + rng.randrange(1, 4),
            *rng.choices(range(vocab_size), k=text_length),
        ]
        labeled_texts.append((" ".join(f"w{word_id}" for word_id in word_ids), label))
    examples_df = examples.prepare_examples(
        examples.counted_examples(*create_labeled_dfs(spark, labeled_texts))
    )
    return features.featurize(examples_df, orders=[1], min_rows=1)


@pytest.fixture(scope="module")
def narrow(spark):
    """Return a low-dimensional feature set that includes a real-valued and a constant feature."""
    word_features = generate_features(spark, 600, 300, 6)
    return word_features.with_feature(
        "pos_fold * 1.7D - neg_fold + positive"
    ).with_feature("0.3D")


@pytest.mark.parametrize(
    ("max_iter", "tolerance"), [(10, 1e-6), (10, 1e-2), (25, 1e-4)]
)
def test_weights_match_mllib(narrow, monkeypatch, max_iter, tolerance):
    monkeypatch.setattr(regression, "ROWS_PER_FIT_TASK", 10)
    subsets = [(POSITIVE, [0, 1, 3]), (NEGATIVE, [examples.HELD_OUT])]
    specs = [
        RegressionSpec(*subset, penalty)
        for subset, penalty in product(subsets, (0.01, 1.0, 10.0))
    ]
    settings = training.FitSettings(max_iter=max_iter, tolerance=tolerance)
    expected_models = training.train_classifiers(narrow, specs, settings)
    for weights, expected in zip(
        fit_regressions(narrow, specs, max_iter, tolerance), expected_models
    ):
        assert weights == pytest.approx(
            np.append(expected.weights, expected.intercept), abs=1e-9
        )
        assert weights[-2] == 0


def test_evicted_state_is_recomputed(narrow, monkeypatch):
    original_deliver = regression._deliver
    call_counter = count(1)

    def deliver_with_eviction(messages, merge, state_rdd, process_fn, same_keys):
        if next(call_counter) in (3, 4):
            state_rdd._jrdd.unpersist(True)
        return original_deliver(messages, merge, state_rdd, process_fn, same_keys)

    monkeypatch.setattr(regression, "_deliver", deliver_with_eviction)
    spec = RegressionSpec(POSITIVE, [0, 1], 1.0)
    (weights,) = fit_regressions(narrow, [spec], 2, 1e-6)
    expected = training.train_classifier(
        narrow, *spec, training.FitSettings(max_iter=2)
    )
    assert next(call_counter) > 4 and weights[:-1] == pytest.approx(
        expected.weights, abs=1e-9
    )


def test_driver_collects_one_vector_per_high_dimensional_fit(spark):
    wide_features = generate_features(spark, 400, 60_000, 200)
    with task_totals(spark) as task_metrics:
        auc_scores = training.cross_validate(wide_features)
    assert len(auc_scores) == 10 and None not in auc_scores.values()
    assert (
        task_metrics["resultSize"] < 3 * len(auc_scores) * 8 * wide_features.n_features
    )


def test_high_dimensional_fit_with_missing_class_is_intercept_only(spark):
    wide_features = generate_features(spark, 550, 10**9, 200, labels=(0, 1))
    specs = [RegressionSpec(target, range(5), 1.0) for target in TARGETS]
    pos_model, neg_model = training.train_classifiers(
        wide_features, specs, training.FitSettings(max_iter=1)
    )
    assert wide_features.n_features > training.MAX_DRIVER_WEIGHTS
    assert (
        pos_model.weights.any()
        and not neg_model.weights.any()
        and neg_model.intercept < 0
    )
