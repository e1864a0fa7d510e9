"""Queries that prepare report data for charts and analyze sentiment trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmood.jobs import plots, publishing
from threadmood.operators import charts, rates, trends
from threadmood.plans.scoring import score_comments, scored_archive
from threadmood.sources.archive import Archive
from threadmood.sources.storage import new_workspace


def plot_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and reload the reports, then write and return the source table for each chart."""
    output_dir = new_workspace(spark, "plots")
    scored = score_comments(spark, folder)
    publishing.publish_reports(scored, f"{output_dir}/reports", single_file=False)
    shapes_df = Archive(spark, folder).table("state_shapes")
    tables = plots.plot_tables(
        f"{output_dir}/reports", f"{output_dir}/plots", shapes_df, scored
    )
    return plots.stack_plots(tables)


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sentiment with date gaps filled and the known bad date excluded."""
    daily_df = rates.daily_counts(scored_archive(spark, folder))
    return charts.daily_series(rates.rates(daily_df, "date"))


def state_map_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return state outlines with each state's positive rate, negative rate and their difference."""
    state_rates_df = rates.rate_by_state(scored_archive(spark, folder))
    return charts.state_map_vertices(
        state_rates_df, Archive(spark, folder).table("state_shapes")
    )


def score_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate comment and story scores with the positive and negative rates."""
    return trends.score_correlation(scored_archive(spark, folder))


def gilded_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 2x2 sentiment matrix for gilded and non-gilded comments."""
    return charts.gilded_matrix(scored_archive(spark, folder))


def rolling_state_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's daily sentiment rates over a trailing seven-day window."""
    return trends.rolling_state_rates(
        trends.state_daily_counts(scored_archive(spark, folder))
    )


def state_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Rank states by net sentiment and compute the slope of each rate over time."""
    return trends.state_trends(trends.state_daily_counts(scored_archive(spark, folder)))


def explain_daily_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each day's change in net sentiment from the preceding week by title."""
    return trends.explain_daily_shifts(scored_archive(spark, folder))


def factor_association(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the association of day, state, scores and award level with each sentiment flag."""
    return trends.factor_association(scored_archive(spark, folder))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of the comment and story scores, per sentiment."""
    return trends.approx_score_quantiles(scored_archive(spark, folder).pairs())
