"""Queries that run individual pipeline steps on the archive, for debugging and inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmood.execution import spread
from threadmood.operators import charts, columns, filters, joins, rates, text
from threadmood.plans.scoring import scored_archive
from threadmood.sources import schemas
from threadmood.sources.archive import Archive


def _daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    return rates.rates(rates.daily_counts(scored_archive(spark, folder)), "date")


def drop_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Return comments that have a body and do not start with a quotation."""
    return filters.drop_quoted(Archive(spark, folder).comments)


def drop_sarcasm(spark: SparkSession, folder: str) -> DataFrame:
    """Return comments that have a body and contain no sarcasm marker."""
    return filters.drop_sarcasm(Archive(spark, folder).comments)


def strip_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's ``link_id`` and the submission id extracted from it."""
    keyed_df = columns.strip_key_prefix(Archive(spark, folder).comments)
    return keyed_df.selectExpr("id", "link_id", "submission_id")


def epoch_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's creation timestamp and the corresponding UTC date."""
    dated_df = columns.epoch_to_date(Archive(spark, folder).comments, "created_utc")
    return dated_df.selectExpr("id", "created_utc", "date")


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's text, lowercased and collapsed to a single line."""
    return text.normalize_text(Archive(spark, folder).comments).selectExpr("id", "text")


def drop_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's tokens with URLs removed, and the number of URLs removed."""
    normalized_df = text.unwrap_links(
        text.normalize_text(spread(Archive(spark, folder).comments))
    )
    tokens_df = text.restore_contractions(text.tokenize(normalized_df)).selectExpr(
        "id", "tokens AS before"
    )
    return text.drop_urls(tokens_df, "before").selectExpr(
        "id",
        "array_join(tokens, ' ') AS tokens",
        "array_size(before) - array_size(tokens) AS n_urls",
    )


def feature_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Extract unigram and bigram features from every comment, without filtering."""
    return text.feature_terms(spread(Archive(spark, folder).comments)).selectExpr(
        "id", "terms"
    )


def label_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored label with the two training targets derived from it."""
    return columns.label_targets(Archive(spark, folder).labels)


def join_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Join each label to the raw body of its comment."""
    archive = Archive(spark, folder)
    return joins.join_labels(archive.comments.selectExpr("id", "body"), archive.labels)


def join_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Join comments to their submissions, before any text filters are applied."""
    archive = Archive(spark, folder)
    joined_df = joins.join_submissions(
        columns.select_comment_facts(archive.comments), archive.submissions
    )
    return joined_df.selectExpr(*schemas.JOINED_SCHEMA.names)


def join_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return comments whose author flair matches a state."""
    comments_df = columns.select_comment_facts(Archive(spark, folder).comments)
    return joins.join_regions(comments_df).selectExpr("id", "state")


def exclude_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily report, excluding the null date and the known bad date."""
    return filters.exclude_dates(_daily_rates(spark, folder))


def date_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last dates of the time series plot."""
    return charts.date_extent(exclude_dates(spark, folder))


def region_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state report with each state's net sentiment."""
    return charts.region_difference(rates.rate_by_state(scored_archive(spark, folder)))
