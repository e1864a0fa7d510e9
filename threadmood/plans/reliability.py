"""Queries that assess the reliability of the labels, the saved model and its estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmood.operators import reliability
from threadmood.operators.corpus import filter_to_regions, score_corpus, count_flags
from threadmood.operators.evaluation import labeled_outcomes
from threadmood.sources.archive import Archive


def _state_counts(archive: Archive) -> DataFrame:
    corpus = score_corpus(archive.comments, archive.submissions, archive.model)
    return count_flags(filter_to_regions(corpus), "state")


def rater_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure inter-rater agreement, which is an upper bound on classifier performance."""
    archive = Archive(spark, folder)
    return reliability.rater_agreement(archive.comments, archive.labels)


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the saved model's predicted probabilities with observed label rates in ten bins."""
    archive = Archive(spark, folder)
    outcomes_df = labeled_outcomes(archive.comments, archive.labels, archive.model)
    return reliability.calibration_table(outcomes_df)


def state_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's rates with 95% confidence intervals to show small-sample uncertainty."""
    return reliability.rate_intervals(_state_counts(Archive(spark, folder)), "state")


def corrected_state_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's rates, adjusted for the saved model's error rates on labeled comments."""
    archive = Archive(spark, folder)
    outcomes_df = labeled_outcomes(archive.comments, archive.labels, archive.model)
    return reliability.corrected_rates(
        _state_counts(archive), outcomes_df, archive.model, "state"
    )
