"""Queries that prepare labeled comments and train classifiers on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.execution import spread
from threadmood.jobs import sentiment
from threadmood.model import TARGETS
from threadmood.operators import (
    backtest,
    evaluation,
    examples,
    experiments,
    features,
    roc,
    training,
)
from threadmood.sources import models
from threadmood.sources.archive import Archive
from threadmood.sources.models import persist_model, save_model
from threadmood.sources.storage import new_workspace

# Maximum absolute difference in predicted probability after saving and reloading a model.
RELOAD_TOLERANCE = 1e-9


def _build_vocabulary(archive: Archive) -> features.Vocabulary:
    comments = archive.comments
    examples_df = spread(examples.counted_examples(comments, archive.labels), comments)
    return features.fit_vocabulary(examples_df, copies="copies")


def _train(
    archive: Archive, settings: training.FitSettings = training.FitSettings()
) -> training.TrainingResult:
    return training.train_on_labels(archive.comments, archive.labels, settings)


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training set for both classifiers: each labeled comment's terms and two targets."""
    archive = Archive(spark, folder)
    return examples.build_training_set(archive.comments, archive.labels)


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labeled row to the ``train`` or ``test`` split for each classifier."""
    archive = Archive(spark, folder)
    return examples.split_train_test(
        examples.counted_examples(archive.comments, archive.labels)
    )


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unigrams and bigrams that appear in at least five labeled comments."""
    return _build_vocabulary(Archive(spark, folder)).table


def vectorize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's binary features over the fitted vocabulary, listed as terms."""
    archive = Archive(spark, folder)
    features_df = features.list_features(
        spread(archive.comments), _build_vocabulary(archive)
    )
    return features_df.selectExpr(
        "id",
        "array_join(features, ' ') AS features",
        "array_size(features) AS n_features",
    )


def train_sentiment_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train, cross-validate and save both classifiers; return their weights and validation AUCs."""
    result = _train(Archive(spark, folder))
    save_model(result.model, new_workspace(spark, "model"))
    return result.coefficients()


def describe_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, summarize it from its files, and check it matches the original."""
    trained_model = _train(Archive(spark, folder)).model
    model_dir = new_workspace(spark, "model")
    save_model(trained_model, model_dir)
    saved_df = models.describe_saved_model(spark, model_dir)
    original_df = models.describe_model(trained_model).selectExpr(
        "target", "struct(*) AS before"
    )
    match_expr = f"struct({', '.join(saved_df.columns)}) <=> before AS same_as_trained"
    return saved_df.join(original_df, "target").selectExpr(
        *saved_df.columns, match_expr
    )


def backtest_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate on each month's labeled comments, using classifiers trained only on earlier ones."""
    archive = Archive(spark, folder)
    return backtest.backtest_by_month(archive.comments, archive.labels)


def cross_validate_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """Select each classifier's penalty by five-fold ROC AUC, then refit and save the model."""
    result = _train(Archive(spark, folder), training.PENALTY_SEARCH)
    save_model(result.model, new_workspace(spark, "model"))
    return result.fold_report()


def converged_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the classifiers to convergence on all labels and return each term's odds ratio."""
    archive = Archive(spark, folder)
    result = training.train_on_labels(
        archive.comments, archive.labels, training.TO_CONVERGENCE, train_share=1.0
    )
    dataset = result.features.examples
    fitted_targets = [
        t.name for t in TARGETS if all(dataset.class_sizes(t, dataset.training_folds))
    ]
    weights_df = result.coefficients().where(F.col("target").isin(fitted_targets))
    return weights_df.selectExpr(
        "target", "term", "n_rows", "exp(weight) AS odds_ratio"
    )


def holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model and return the predicted probability and label of each held-out comment."""
    result = _train(Archive(spark, folder))
    return evaluation.holdout_scores(result.features.examples, result.model).drop(
        "margin"
    )


def holdout_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model, write both full holdout ROC curves, and return them sampled in 1% steps."""
    result = _train(Archive(spark, folder))
    points_df = sentiment.holdout_roc_points(result)
    roc.roc_curve(points_df).write.parquet(new_workspace(spark, "roc-curves"))
    n_labeled = result.features.examples.n_rows
    return roc.roc_on_grid(points_df).selectExpr("*", f"{n_labeled}L AS n_labeled")


def reload_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a model, score the corpus, and check its predictions are unchanged."""
    archive = Archive(spark, folder)
    trained_model = _train(archive).model
    loaded_model = persist_model(trained_model, new_workspace(spark, "model"))
    corpus = experiments.score_corpus_with_both_models(
        archive.comments, archive.submissions, trained_model, loaded_model
    )
    match_expr = " AND ".join(
        f"abs({t.probability} - old_{t.probability}) <= {RELOAD_TOLERANCE}"
        for t in TARGETS
    )
    return corpus.pairs().selectExpr(
        "id",
        "submission_id",
        "p_pos",
        "p_neg",
        "pos",
        "neg",
        f"{match_expr} AS same_as_trained",
    )


def compare_ngram_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether bigrams and trigrams improve holdout ROC AUC over unigrams alone."""
    archive = Archive(spark, folder)
    return experiments.compare_ngram_orders(archive.comments, archive.labels)


def compare_score_features(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether the story or comment score improves holdout ROC AUC over text alone."""
    archive = Archive(spark, folder)
    return experiments.compare_score_features(
        archive.comments, archive.submissions, archive.labels
    )


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sentiment flags that would change if a retrained model replaced the saved one."""
    archive = Archive(spark, folder)
    corpus = experiments.score_corpus_with_both_models(
        archive.comments, archive.submissions, archive.model, _train(archive).model
    )
    return experiments.compare_model_versions(corpus)
