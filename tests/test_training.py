import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from tests import brute_force
from tests.support import (
    query_duckdb,
    bag,
    create_bodies_df,
    comment,
    get_data_dir,
    create_labeled_dfs,
    table,
    write_archive,
)
from threadmood.model import NEGATIVE, POSITIVE, TARGETS
from threadmood.operators import evaluation, examples, features, training
from threadmood.operators.scoring import score_comments
from threadmood.plans import learning
from threadmood.plans.sql import statement
from threadmood.sources import schemas
from threadmood.sources.archive import Archive
from threadmood.sources.models import load_model, persist_model


@pytest.fixture(scope="module")
def folder():
    """Return the path of an archive with enough labels to train on."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def trained(spark, folder):
    tables = Archive(spark, folder)
    return training.train_on_labels(tables.comments, tables.labels)


@pytest.fixture(scope="module")
def held_out(trained):
    """Return the holdout probabilities and labels for each target."""
    scores = evaluation.holdout_scores(trained.features.examples, trained.model)
    rows = scores.where("split = 'test'").collect()
    return {
        t.name: list(
            zip(*((r.probability, r.label) for r in rows if r.target == t.name))
        )
        for t in TARGETS
    }


def expected_rows(folder, query_name):
    return query_duckdb(folder, statement(query_name)).to_pylist()


def test_both_classifiers_exceed_minimum_auc(trained, held_out):
    for target in TARGETS:
        assert trained.cv_auc(target) > 0.6
        assert brute_force.pairwise_auc(*held_out[target.name]) > 0.6


def test_exported_weights_match_mllib_fit_on_training_split(trained):
    vectorized = features.vectorize(
        trained.features.examples.rows, trained.features.vocabulary
    )
    estimator = LogisticRegression(
        labelCol="negative", regParam=1.0, maxIter=10, threshold=0.25
    )
    mllib_model = estimator.fit(vectorized.where("neg_fold >= 0").coalesce(1))
    for row in score_comments(
        mllib_model.transform(vectorized), trained.model
    ).collect():
        assert row.p_neg == pytest.approx(row.probability[1], abs=1e-9)
        assert row.neg == row.prediction


def test_fold_auc_uses_model_trained_on_other_folds(trained):
    classifier = training.train_classifier(trained.features, POSITIVE, [0, 1, 2, 4])
    rows = trained.features.rows.where("pos_fold = 3").collect()
    margins = [round(float(row.features.dot(classifier.weights)), 12) for row in rows]
    expected_auc = brute_force.pairwise_auc(margins, [row.positive for row in rows])
    assert trained.areas[POSITIVE, 1.0, 3] == pytest.approx(expected_auc)


def test_coefficients_include_vocabulary_and_intercept(trained, folder):
    row_counts = {
        row["term"]: row["n_rows"] for row in expected_rows(folder, "fit_vocabulary")
    }
    row_counts["(intercept)"] = len(expected_rows(folder, "labeled_comments"))
    rows = trained.coefficients().collect()
    for target in TARGETS:
        assert {r.term: r.n_rows for r in rows if r.target == target.name} == row_counts
        assert {r.cv_auc for r in rows if r.target == target.name} == {
            trained.cv_auc(target)
        }


def test_saved_model_round_trips_and_is_not_overwritten(spark, trained, tmp_path):
    loaded = persist_model(trained.model, str(tmp_path))
    assert loaded.lookup_table.equals(trained.model.lookup_table)
    assert loaded.intercepts == trained.model.intercepts
    assert loaded.thresholds == {POSITIVE: 0.2, NEGATIVE: 0.25}
    with pytest.raises(FileExistsError):
        persist_model(trained.model, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "terms"))


def test_converged_fit_reaches_the_optimum(spark, archive):
    rows = expected_rows(archive, "build_training_set")
    terms = [row["term"] for row in expected_rows(archive, "fit_vocabulary")]
    feature_matrix = np.array(
        [[term in row["terms"].split(" ") for term in terms] for row in rows], float
    )
    actual_rows = learning.converged_classifiers(spark, archive).collect()
    for target in TARGETS:
        optimum = brute_force.newton_fit(
            feature_matrix, np.array([row[target.name] for row in rows]), 1.0
        )
        expected = dict(zip([*terms, "(intercept)"], np.exp(optimum)))
        odds_ratios = {
            row.term: row.odds_ratio for row in actual_rows if row.target == target.name
        }
        assert odds_ratios == pytest.approx(expected, rel=1e-6)


def test_train_test_split_is_even_deterministic_and_differs_by_target(spark):
    rows = [comment(f"c{i}") for i in range(2_000)] + [comment("hot")] * 1_000
    comments = table(spark, schemas.COMMENTS_SCHEMA, rows)
    labels = (
        comments.select("id")
        .distinct()
        .selectExpr("id", "string(hash(id) % 2) AS label")
    )
    split_rows = bag(
        examples.split_train_test(examples.counted_examples(comments, labels))
    )
    repartitioned = examples.counted_examples(
        comments.repartition(7), labels.repartition(3)
    )
    assert split_rows == bag(examples.split_train_test(repartitioned))

    assignments = {}
    for target in TARGETS:
        split_sizes = Counter(
            split for name, _, _, split in split_rows.elements() if name == target.name
        )
        assert split_sizes.total() == len(rows)
        assert abs(split_sizes["train"] - len(rows) / 2) < 4 * math.sqrt(len(rows))
        assignments[target] = {
            (key, split) for name, key, _, split in split_rows if name == target.name
        }
    assert assignments[POSITIVE] != assignments[NEGATIVE]


def test_comment_labeled_twice_does_not_leak_across_splits(spark, folder):
    assignments = (
        learning.split_train_test(spark, folder)
        .select("target", "id", "split")
        .distinct()
    )
    assert assignments.count() == assignments.drop("split").distinct().count()


def test_vocabulary_limit_breaks_ties_lexicographically(spark):
    bodies = ["z, c, b, a"] * 5 + ["z"] + ["rare"] * 4
    vocabulary = features.fit_vocabulary(create_bodies_df(spark, bodies), max_terms=3)
    assert dict(vocabulary.table.collect()) == {"z": 6, "a": 5, "b": 5}


def test_best_penalty_maximizes_auc_and_prefers_smaller_on_ties():
    fold_aucs = {
        (POSITIVE, 0.1, 0): None,
        (POSITIVE, 1.0, 0): 0.7,
        (POSITIVE, 10.0, 0): 0.7,
    }
    fold_aucs |= {(POSITIVE, 1.0, 1): None, (NEGATIVE, 10.0, 0): 0.0}
    assert training.best_penalty(fold_aucs, POSITIVE, [10.0, 1.0, 0.1]) == 1.0
    assert training.best_penalty(fold_aucs, NEGATIVE, [10.0, 1.0, 0.1]) == 10.0
    assert training.best_penalty({}, POSITIVE, [10.0, 1.0, 0.1]) == 0.1


def test_penalty_search(spark, folder, trained):
    rows = learning.cross_validate_penalties(spark, folder).collect()
    assert len({(row.target, row.penalty, row.fold) for row in rows}) == len(rows) == 40
    for target in TARGETS:
        target_rows = [row for row in rows if row.target == target.name]
        assert [row.mean_auc for row in target_rows if row.chosen] == [
            max(r.mean_auc for r in target_rows)
        ] * 5
        default_auc = next(row.mean_auc for row in target_rows if row.penalty == "1.0")
        assert default_auc == pytest.approx(trained.cv_auc(target), abs=1e-3)


def test_holdout_roc_curve_is_consistent_with_auc(spark, folder, held_out):
    rows = sorted(learning.holdout_roc(spark, folder).collect())
    for target in TARGETS:
        tprs = [row.tpr for row in rows if row.target == target.name]
        (auc,) = {row.auc for row in rows if row.target == target.name}
        assert len(tprs) == 101 and tprs == sorted(tprs) and tprs[-1] == 1
        assert np.mean(tprs[:-1]) <= auc <= np.mean(tprs[1:])
        assert auc == pytest.approx(
            brute_force.pairwise_auc(*held_out[target.name]), abs=1e-4
        )


def test_ngram_orders_are_compared_on_the_same_split(spark, folder, trained, held_out):
    rows = sorted(learning.compare_ngram_orders(spark, folder).collect())
    for target in TARGETS:
        unigram, bigram, trigram = (row for row in rows if row.target == target.name)
        assert (
            unigram.n_terms
            < bigram.n_terms
            == trained.features.n_features
            < trigram.n_terms
        )
        assert bigram.auc == pytest.approx(
            brute_force.pairwise_auc(*held_out[target.name]), abs=1e-4
        )
        assert min(unigram.auc, trigram.auc) > 0.6


def test_score_feature_that_leaks_label_shows_auc_gain(spark, tmp_path):
    indices = range(200)
    folder = write_archive(
        tmp_path,
        forum_comments=[
            comment(
                f"c{i}", f"word{i % 5}", f"s{i % 3}", score=50 if i % 3 == 2 else None
            )
            for i in indices
        ],
        forum_submissions=[
            {"id": "s0", "score": 1},
            {"id": "s0", "score": 90},
            {"id": "s1"},
        ],
        comment_labels=[
            {"input_id": f"c{i}", "sentiment": str(i % 3 - 1)} for i in indices
        ],
    )
    rows = {
        row[:2]: row for row in learning.compare_score_features(spark, folder).collect()
    }
    assert {row.n_rows for row in rows.values()} == {200}
    assert sorted(row.n_features for row in rows.values()) == [5, 5, 6, 6, 6, 6]
    assert (
        rows["positive", "text_comment"].auc == rows["negative", "text_story"].auc == 1
    )
    assert (
        rows["positive", "text_comment"].gain > 0.3
        and rows["positive", "text"].gain == 0
    )


def test_reloaded_model_scoring_and_comparison_with_saved_model(spark, folder, trained):
    tables = Archive(spark, folder)
    saved_rows = expected_rows(folder, "scored_pairs")
    predictions = {
        row.body: row
        for row in score_comments(tables.comments, trained.model).collect()
    }

    reloaded = learning.reload_and_score(spark, folder)
    assert bag(reloaded.select("id", "pos", "neg", "same_as_trained")) == Counter(
        (row["id"], predictions[row["body"]].pos, predictions[row["body"]].neg, True)
        for row in saved_rows
    )
    for row in learning.compare_model_versions(spark, folder).collect():
        flag_col = row.target[:3]
        new_rows = [
            predictions[saved["body"]]
            for saved in saved_rows
            if saved[flag_col] == row.saved_flag
        ]
        assert row.n_comments == len(new_rows)
        assert row.n_changed == sum(r[flag_col] != row.saved_flag for r in new_rows)
        assert row.mean_new_probability == pytest.approx(
            np.mean([r[f"p_{flag_col}"] for r in new_rows])
        )


@pytest.mark.parametrize(
    ("pairs", "cv_auc"),
    [([], None), ([("same words", 0)] * 60, None), ([(None, 1), (None, -1)] * 30, 0.5)],
    ids=["no rows", "one class", "no terms"],
)
def test_degenerate_training_data_gives_intercept_only_model(spark, pairs, cv_auc):
    rows = (
        training.train_on_labels(*create_labeled_dfs(spark, pairs))
        .coefficients()
        .collect()
    )
    assert {row.cv_auc for row in rows} == {cv_auc}
    assert all(
        math.isfinite(r.weight) and (r.weight == 0 or r.term == "(intercept)")
        for r in rows
    )


@pytest.mark.parametrize(
    ("query", "n_rows", "undefined"),
    [
        (learning.cross_validate_penalties, 40, "auc"),
        (learning.holdout_roc, 202, "tpr"),
        (learning.compare_ngram_orders, 6, "auc"),
        (learning.compare_score_features, 6, "gain"),
        (learning.compare_model_versions, 4, "mean_new_probability"),
        (learning.converged_classifiers, 0, "odds_ratio"),
        (learning.reload_and_score, 0, "p_pos"),
    ],
)
def test_empty_input_preserves_output_shape(
    spark, empty_archive, query, n_rows, undefined
):
    assert [row[undefined] for row in query(spark, empty_archive).collect()] == [
        None
    ] * n_rows
