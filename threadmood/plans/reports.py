"""Sentiment report queries over the corpus, scored with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmood.execution import materialize
from threadmood.jobs import publishing
from threadmood.operators import corpus, rates, sampling
from threadmood.plans.scoring import scored_archive
from threadmood.sources.archive import Archive
from threadmood.sources.reports import read_reports
from threadmood.sources.storage import new_workspace


def rate_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Return positive and negative comment rates per submission title."""
    return rates.rate_by_title(scored_archive(spark, folder))


def rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return positive and negative comment rates per UTC day, ordered by date."""
    return rates.rate_by_day(scored_archive(spark, folder))


def rate_by_local_day(
    spark: SparkSession, folder: str, tz: str = "America/New_York"
) -> DataFrame:
    """Return the comment count and sentiment rates per calendar day in time zone ``tz``."""
    daily_counts_df = rates.daily_counts(scored_archive(spark, folder), tz=tz)
    return rates.rates(daily_counts_df, "date", "n_comments")


def rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return positive and negative comment rates per US state, taken from the author's flair."""
    return rates.rate_by_state(scored_archive(spark, folder))


def rate_by_comment_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return positive and negative comment rates per comment score."""
    return rates.rate_by_comment_score(scored_archive(spark, folder))


def rate_by_submission_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return positive and negative comment rates per parent submission score."""
    return rates.rate_by_submission_score(scored_archive(spark, folder))


def rate_by_gilded(spark: SparkSession, folder: str) -> DataFrame:
    """Return positive and negative comment rates per award level."""
    return rates.rate_by_gilded(scored_archive(spark, folder))


def state_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment by state and month, with subtotals and a grand total."""
    return rates.state_month_totals(scored_archive(spark, folder))


def top_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten titles by positive rate and the top ten by negative rate."""
    return rates.top_stories(scored_archive(spark, folder))


def sampled_state_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate sentiment rates for every state by scoring a 20% sample of the comments."""
    archive = Archive(spark, folder)
    return sampling.sampled_state_rates(
        archive.comments, archive.submissions, archive.model
    )


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six reports as CSV files and read them back."""
    output_dir = new_workspace(spark, "reports")
    publishing.publish_reports(scored_archive(spark, folder), output_dir)
    return read_reports(spark, output_dir)


def reports_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six reports with the legacy rules, for comparison with historical results.

    Any lowercase ``s`` counts as sarcasm, and join fan-out counts an id scored k times k * k times.
    """
    counts_df = materialize(
        corpus.row_level_counts(scored_archive(spark, folder, sarcasm="literal"))
    )
    return rates.report_rates(corpus.apply_id_join_fanout(counts_df))
