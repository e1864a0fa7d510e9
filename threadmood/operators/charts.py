"""Reshape reports into chart data for the time series plot, state maps and award bar chart."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from threadmood.execution import materialize
from threadmood.functions import dates
from threadmood.functions.syntax import literal
from threadmood.model import stack_targets
from threadmood.operators.corpus import Scored, pool, count_flags
from threadmood.operators.filters import KNOWN_BAD_DATES, exclude_dates
from threadmood.operators.grouping import aggregate, pad_missing_groups
from threadmood.operators.joins import join_region_shapes
from threadmood.operators.rates import rates

AWARD_GROUPS = ("not_gilded", "gilded")


def date_extent(daily: DataFrame) -> DataFrame:
    """Return one row with the ``first_date`` and ``last_date`` of a daily table."""
    return aggregate(daily, [], first_date="min(date)", last_date="max(date)")


def date_spine(daily: DataFrame) -> DataFrame:
    """Generate one row per ``date`` in a daily table's date range (at most 9,999 years)."""
    dates_expr = dates.date_sequence("first_date", "last_date")
    return date_extent(daily).selectExpr(f"explode({dates_expr}) AS date")


def daily_series(
    daily: DataFrame, bad_dates: Collection[date] = KNOWN_BAD_DATES
) -> DataFrame:
    """Drop bad and null dates from a daily report, then fill date gaps with null rows."""
    valid_df = materialize(exclude_dates(daily, bad_dates))
    return date_spine(valid_df).join(valid_df, "date", "left")


def region_difference(state_rates: DataFrame) -> DataFrame:
    """Add ``difference``, the net sentiment in percentage points."""
    return state_rates.selectExpr("*", "positive - negative AS difference")


def state_map_vertices(state_rates: DataFrame, shapes: DataFrame) -> DataFrame:
    """Join each polygon vertex to its state's positive rate, negative rate and their difference."""
    joined = join_region_shapes(region_difference(state_rates), shapes)
    return joined.select(*shapes.columns, "state", "positive", "negative", "difference")


def rate_by_award_group(scored: Scored) -> DataFrame:
    """Compute rates per ``pool`` (``not_gilded`` or ``gilded``), excluding null award levels."""
    counts = count_flags(scored, "gilded").where("gilded IS NOT NULL")
    bucketed = counts.selectExpr("*", "if(gilded > 0, 'gilded', 'not_gilded') AS pool")
    return rates(pool(pad_missing_groups(bucketed, pool=AWARD_GROUPS), "pool"), "pool")


def gilded_matrix(scored: Scored) -> DataFrame:
    """Pivot the rates to one column per award group and one row per ``sentiment``."""
    unpivot = stack_targets(
        lambda t: {"sentiment": literal(t.name.capitalize()), "rate": t.name}
    )
    return aggregate(
        rate_by_award_group(scored).selectExpr("pool", unpivot),
        ["sentiment"],
        **{
            name: f"max(if(pool = {literal(name)}, rate, NULL))"
            for name in AWARD_GROUPS
        },
    )
