"""Positive and negative comment rates by title, day, state, score and award level.

``positive`` and ``negative`` are unrounded percentages of a group's rows. The two classifiers are
independent, so the rates need not sum to 100. Null keys form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions import dates
from threadmood.functions.arithmetic import percent
from threadmood.functions.syntax import literal
from threadmood.model import stack_targets
from threadmood.operators.columns import epoch_to_date
from threadmood.operators.corpus import (
    COUNT_COLUMNS,
    Scored,
    filter_to_regions,
    row_level_counts,
    count_flags,
)
from threadmood.operators.grouping import top_per_group
from threadmood.operators.joins import mark_regions

RATE_EXPRESSIONS = (
    f"{percent('n_pos', 'n_comments')} AS positive",
    f"{percent('n_neg', 'n_comments')} AS negative",
)

# Grouping column of the scored rows for each of the six reports.
REPORT_KEYS = {
    "total": "title",
    "day": "date",
    "state": "state",
    "comment_score": "comment_score",
    "story_score": "story_score",
    "gilded": "gilded",
}


def rates(counts: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns from ``counts``, followed by the positive and negative rates."""
    return counts.selectExpr(*columns, *RATE_EXPRESSIONS)


def order_by_date(daily: DataFrame) -> DataFrame:
    """Sort by date in ascending order, nulls first."""
    return daily.orderBy("date")


def daily_counts(scored: Scored, *columns: str, tz: str = "UTC") -> DataFrame:
    """Aggregate counts by calendar ``date`` in time zone ``tz`` and any additional columns."""
    return count_flags(scored, *columns, date=dates.epoch_date("time", tz))


def rate_by_title(scored: Scored) -> DataFrame:
    """Compute rates per exact title; stories with the same title are grouped together."""
    return rates(count_flags(scored, "title"), "title")


def rate_by_day(scored: Scored, tz: str = "UTC") -> DataFrame:
    """Compute rates per calendar day, sorted by date."""
    return order_by_date(rates(daily_counts(scored, tz=tz), "date"))


def rate_by_state(scored: Scored, regions: DataFrame | None = None) -> DataFrame:
    """Compute rates per flair that exactly matches a name in ``regions`` (default: US states)."""
    return rates(count_flags(filter_to_regions(scored, regions), "state"), "state")


def rate_by_comment_score(scored: Scored) -> DataFrame:
    """Compute rates per exact comment score."""
    return rates(count_flags(scored, "comment_score"), "comment_score")


def rate_by_submission_score(scored: Scored) -> DataFrame:
    """Compute rates per exact score of the parent submission."""
    return rates(count_flags(scored, "story_score"), "story_score AS submission_score")


def rate_by_gilded(scored: Scored) -> DataFrame:
    """Compute rates per award level."""
    return rates(count_flags(scored, "gilded"), "gilded")


def _count_aggregates() -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in COUNT_COLUMNS]


def report_counts(
    row_counts: DataFrame,
    regions: DataFrame | None = None,
    reports: Sequence[str] = tuple(REPORT_KEYS),
    tz: str = "UTC",
) -> DataFrame:
    """Aggregate row-level counts for the given reports (default: all six) in a single pass.

    The output is in long format: ``report`` is the report name and ``report_key`` its string key.
    """
    keys = [REPORT_KEYS[report] for report in reports]
    when_clauses = " ".join(
        f"WHEN grouping({REPORT_KEYS[r]}) = 0 THEN {literal(r)}" for r in reports
    )
    key_casts = ", ".join(f"string({key})" for key in keys)
    stacked = (
        epoch_to_date(row_counts, tz=tz)
        .groupingSets([[key] for key in keys], *keys)
        .agg(F.expr(f"CASE {when_clauses} END AS report"), *_count_aggregates())
        .selectExpr("report", f"coalesce({key_casts}) AS report_key", *COUNT_COLUMNS)
    )
    filtered = mark_regions(stacked, regions, "report_key").where(
        "report != 'state' OR is_region"
    )
    return filtered.selectExpr("report", "report_key", *COUNT_COLUMNS)


def report_rates(
    row_counts: DataFrame, regions: DataFrame | None = None, tz: str = "UTC"
) -> DataFrame:
    """Compute group sizes and rates for all six reports from row-level counts, in long format."""
    return rates(
        report_counts(row_counts, regions, tz=tz), "report", "report_key", "n_comments"
    )


def six_reports(scored: Scored, regions: DataFrame | None = None) -> DataFrame:
    """Compute all six reports from scored rows, in long format."""
    return report_rates(row_level_counts(scored), regions)


def state_month_totals(scored: Scored, regions: DataFrame | None = None) -> DataFrame:
    """Compute rates by state and UTC month, labeling subtotals and the grand total ``all``.

    Flair that matches no region maps to ``other``, and a null or invalid time to ``unknown``.
    """
    counts = count_flags(
        scored, "state", month=f"coalesce({dates.epoch_month('time')}, 'unknown')"
    )
    totals = (
        mark_regions(counts, regions)
        .selectExpr("if(is_region, state, 'other') AS state", "month", *COUNT_COLUMNS)
        .cube("state", "month")
        .agg(*_count_aggregates())
    )
    keys = ("coalesce(state, 'all') AS state", "coalesce(month, 'all') AS month")
    return rates(totals, *keys, "n_comments")


def top_stories(scored: Scored, k: int = 10) -> DataFrame:
    """Return the top ``k`` titles by positive rate and the top ``k`` by negative rate.

    Ties are broken by comment count (descending), then by title (ascending).
    """
    target_rates = stack_targets(
        lambda target: {"rate": percent(f"n_{target.flag}", "n_comments")}
    )
    title_counts = count_flags(scored, "title").where("title IS NOT NULL")
    candidates = title_counts.selectExpr("title", "n_comments", target_rates)
    top_titles = top_per_group(
        candidates, ["target"], "rate DESC, n_comments DESC, title", k
    )
    return top_titles.selectExpr(
        "target AS ranking", "rank", "title", "n_comments", "rate"
    )
