"""Queries that run the end-to-end job with non-default configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmood.jobs import sentiment
from threadmood.jobs.config import LEGACY_RULES, JobConfig
from threadmood.sources.regions import US_STATES
from threadmood.sources.storage import new_workspace

STRICT_PACIFIC = JobConfig(
    thresholds=(0.3, 0.4),
    min_term_rows=10,
    train_share=0.8,
    folds=3,
    penalties=(0.1, 1.0),
    regions=(*(name for name in US_STATES if name != "District of Columbia"), "Abroad"),
    tz="America/Los_Angeles",
)


def configured_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job with stricter thresholds, penalty tuning, custom regions and Pacific time."""
    output_dir = new_workspace(spark, "configured-run")
    return sentiment.run_sentiment_job(
        spark, folder, output_dir, config=STRICT_PACIFIC
    ).summary()


def legacy_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job with all legacy rules enabled, for comparison with historical results."""
    output_dir = new_workspace(spark, "legacy-run")
    config = JobConfig(rules=LEGACY_RULES)
    return sentiment.run_sentiment_job(
        spark, folder, output_dir, config=config
    ).summary()
