"""Queries that score the corpus with the saved model and explain its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmood.operators import corpus, diagnostics, joins, phrases
from threadmood.sources.archive import Archive
from threadmood.sources.storage import new_workspace
from threadmood.sources.tables import stage_parquet


def scored_archive(
    spark: SparkSession, folder: str, sarcasm: str = "marker"
) -> corpus.ScoredCorpus:
    """Score an archive's usable comments with its saved model."""
    archive = Archive(spark, folder)
    return corpus.score_corpus(
        archive.comments, archive.submissions, archive.model, sarcasm
    )


def enrich_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the enriched stage: usable comments with submission and feature terms."""
    archive = Archive(spark, folder)
    enriched_df = corpus.enrich_comments(archive.comments, archive.submissions)
    return stage_parquet(enriched_df, new_workspace(spark, "enriched"))


def score_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the scored stage: usable comments with submission, flags and probabilities."""
    return stage_parquet(
        scored_archive(spark, folder).rows(), new_workspace(spark, "scored")
    )


def join_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Split the two classifiers' predictions into separate tables and join them on comment id."""
    scored_df = score_comments(spark, folder).drop("submission_id", "p_pos", "p_neg")
    return joins.join_predictions(scored_df.drop("neg"), scored_df.drop("pos"))


def top_phrases_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 n-grams per length that best distinguish flagged from unflagged comments."""
    return phrases.top_phrases_by_flag(scored_archive(spark, folder))


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved model's vocabulary coverage of the comments, by month."""
    archive = Archive(spark, folder)
    return diagnostics.vocabulary_coverage(
        archive.comments, archive.submissions, archive.model
    )


def term_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """For each model term, count the comments that contain it and the flags that depend on it."""
    archive = Archive(spark, folder)
    return diagnostics.term_contributions(
        archive.comments, archive.submissions, archive.model
    )
