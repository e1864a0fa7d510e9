"""Queries that evaluate the saved model on all labeled comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmood.operators import evaluation, roc
from threadmood.operators.corpus import score_corpus
from threadmood.sources.archive import Archive


def _labeled_roc_points(archive: Archive) -> DataFrame:
    return evaluation.labeled_roc_points(
        archive.comments, archive.labels, archive.model
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return both classifiers' full ROC curves, with one point per distinct margin."""
    return roc.roc_curve(_labeled_roc_points(Archive(spark, folder)))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's exact ROC AUC."""
    return roc.roc_auc(_labeled_roc_points(Archive(spark, folder))).drop("n_points")


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each classifier's ROC AUC using at most 1,000 bins."""
    archive = Archive(spark, folder)
    return evaluation.approx_roc_auc(archive.comments, archive.labels, archive.model)


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts, precision and recall at probability thresholds in steps of 0.05."""
    archive = Archive(spark, folder)
    outcomes_df = evaluation.labeled_outcomes(
        archive.comments, archive.labels, archive.model
    )
    return evaluation.threshold_metrics(outcomes_df, archive.model)


def tune_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Find each classifier's F1-optimal threshold and its effect on the corpus-wide rate."""
    archive = Archive(spark, folder)
    corpus = score_corpus(archive.comments, archive.submissions, archive.model)
    return evaluation.tune_thresholds(_labeled_roc_points(archive), corpus)
