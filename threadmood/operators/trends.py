"""Sentiment trends over time and correlations with other factors."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.execution import materialize
from threadmood.functions.arithmetic import clamp, percent
from threadmood.functions.syntax import literal, literals, explode_rows
from threadmood.model import TARGETS, stack_targets
from threadmood.operators.corpus import (
    COUNT_COLUMNS,
    Scored,
    filter_to_regions,
    row_level_counts,
)
from threadmood.operators.filters import exclude_dates
from threadmood.operators.grouping import aggregate, running_totals, pad_missing_groups
from threadmood.operators.rates import daily_counts, rates, report_counts
from threadmood.operators.skew import skew_join

FACTORS = ("day", "state", "comment_score", "story_score", "gilded")
PERCENTILES = (5, 25, 50, 75, 95, 99)


def state_daily_counts(scored: Scored, regions: DataFrame | None = None) -> DataFrame:
    """Return counts per recognized state and UTC date, excluding known bad dates."""
    return exclude_dates(daily_counts(filter_to_regions(scored, regions), "state"))


def explain_daily_shifts(scored: Scored, window_days: int = 7) -> DataFrame:
    """Compute each title's contribution to the change in net sentiment on each UTC date.

    A comment's net sentiment is 100 * (pos - neg). ``baseline`` is its mean over the preceding
    ``window_days`` calendar days, and ``shift`` is the date's mean minus the baseline. A date's
    ``contribution`` values sum to its shift, and ``rank`` orders them by absolute value, rounded to
    nine decimal places. Known bad dates and dates with an empty baseline window are excluded.
    """
    titles_df = exclude_dates(daily_counts(scored, "title"))
    titles_df = materialize(titles_df.selectExpr("*", "100 * (n_pos - n_neg) AS net"))
    daily_df = aggregate(
        titles_df, ["date"], day_rows="sum(n_comments)", day_net="sum(net)"
    )
    offsets_expr = f"explode(sequence(1, {window_days})) AS ahead"
    lagged_df = daily_df.selectExpr("*", offsets_expr).withColumn(
        "date", F.expr("date_add(date, ahead)")
    )
    baselines_df = aggregate(
        lagged_df, ["date"], baseline="sum(day_net) / sum(day_rows)"
    )
    shifts_df = daily_df.join(baselines_df, "date").selectExpr(
        "unix_date(date) AS day",
        "day_rows",
        "baseline",
        "day_net / day_rows - baseline AS shift",
    )
    keyed_titles_df = titles_df.selectExpr("*", "unix_date(date) AS day")
    contrib_df = skew_join(
        keyed_titles_df, materialize(shifts_df), "day", right_is_even=True
    )
    contrib_df = contrib_df.selectExpr(
        "*", "(net - n_comments * baseline) / day_rows AS contribution"
    )
    contrib_df = contrib_df.selectExpr(
        "*", "bigint(round(abs(contribution) * 1e9)) AS size"
    )
    join_key_expr = "concat(day, ' ', size) AS level"
    size_counts_df = aggregate(contrib_df, ["day", "size"], n_titles="count(*)")
    ranks_df = running_totals(size_counts_df, "day", "size", so_far="n_titles")
    ranks_df = ranks_df.selectExpr(join_key_expr, "int(so_far - n_titles + 1) AS rank")
    ranked_df = skew_join(
        contrib_df.selectExpr("*", join_key_expr), ranks_df, "level", right_is_even=True
    )
    return ranked_df.select(
        "date", "title", "n_comments", "baseline", "shift", "contribution", "rank"
    )


def rolling_state_rates(daily_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute rates over a trailing calendar window for each row of ``state_daily_counts``.

    The input is pre-aggregated, so even the largest state's partition has only one row per date.
    """
    window = (
        f"PARTITION BY state ORDER BY unix_date(date) RANGE {window_days - 1} PRECEDING"
    )
    rolling_sums = (f"sum({name}) OVER ({window}) AS {name}" for name in COUNT_COLUMNS)
    return rates(
        daily_df.selectExpr("state", "date", *rolling_sums),
        "state",
        "date",
        "n_comments",
    )


def state_trends(daily_df: DataFrame) -> DataFrame:
    """Rank the states in ``state_daily_counts`` by net sentiment and fit a trend to each rate.

    Slopes are least-squares estimates in percentage points per day, with comments weighted equally,
    and are null for a state with a single date. The sums use exact arithmetic to avoid catastrophic
    cancellation.
    """
    sums_df = aggregate(
        daily_df.selectExpr("*", "cast(unix_date(date) AS DECIMAL(7, 0)) AS day"),
        ["state"],
        **{name: f"sum({name})" for name in COUNT_COLUMNS},
        **{f"day_{name}": f"sum(day * {name})" for name in COUNT_COLUMNS},
        day_squared="sum(day * day * n_comments)",
    )
    variance = "double(n_comments * day_squared - day_n_comments * day_n_comments)"
    slopes = [
        percent(
            f"double(n_comments * day_n_{t.flag} - day_n_comments * n_{t.flag})",
            variance,
        )
        + f" AS {t.name}_slope"
        for t in TARGETS
    ]
    net_sentiment = percent("n_pos - n_neg", "n_comments")
    # The unpartitioned window is safe because there is only one row per state.
    return sums_df.selectExpr(
        "state",
        "n_comments",
        f"{net_sentiment} AS difference",
        f"rank() OVER (ORDER BY {net_sentiment} DESC) AS rank",
        *slopes,
    )


def score_correlation(scored: Scored) -> DataFrame:
    """Compute the Pearson correlation between score and each sentiment rate, per ``score_kind``.

    Each distinct score is one unweighted data point. The result is null if either variable is
    constant.
    """
    kind_by_report = {
        "comment_score": "comment_score",
        "story_score": "submission_score",
    }
    counts_df = report_counts(row_level_counts(scored), reports=list(kind_by_report))
    points_df = rates(
        counts_df.where("report_key IS NOT NULL"),
        f"map({literals(chain.from_iterable(kind_by_report.items()))})[report] AS score_kind",
        "double(report_key) AS score",
    )

    def pearson_expr(rate_col: str) -> str:
        has_variance = f"min(score) < max(score) AND min({rate_col}) < max({rate_col})"
        correlation = f"try_divide(covar_pop(score, {rate_col}), stddev_pop(score) * stddev_pop({rate_col}))"
        return f"if({has_variance}, {clamp(correlation, '-1D', '1D')}, NULL)"

    return aggregate(
        pad_missing_groups(points_df, score_kind=kind_by_report.values()),
        ["score_kind"],
        n_points="count(score)",
        corr_positive=pearson_expr("positive"),
        corr_negative=pearson_expr("negative"),
    )


def factor_association(scored: Scored, regions: DataFrame | None = None) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each factor and each sentiment flag.

    Both are null if the factor has fewer than two groups or the flag is constant.
    """
    counts_df = report_counts(row_level_counts(scored), regions, FACTORS).where(
        "report_key IS NOT NULL"
    )
    contingency_df = pad_missing_groups(counts_df, report=FACTORS).selectExpr(
        "report AS factor",
        "n_comments",
        stack_targets(lambda t: {"flagged": f"n_{t.flag}"}),
    )
    sums_df = aggregate(
        contingency_df,
        ["factor", "target"],
        n_groups="count(n_comments)",
        n_flagged="sum(flagged)",
        within="sum(double(flagged) * (n_comments - flagged) / n_comments)",
        n_comments="coalesce(sum(n_comments), 0)",
    )
    # For a binary flag, V squared is the ratio of between-group variance to total variance.
    total_sum_squares = "double(n_flagged) * (n_comments - n_flagged) / n_comments"
    is_defined = "n_groups > 1 AND n_flagged > 0 AND n_flagged < n_comments"
    v_squared = f"if({is_defined}, {clamp(f'1D - within / ({total_sum_squares})', '0D', '1D')}, NULL)"
    return sums_df.selectExpr(
        "factor",
        "target",
        "n_comments",
        "n_groups",
        f"n_comments * {v_squared} AS chi_square",
        f"sqrt({v_squared}) AS cramers_v",
    )


def approx_score_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2_000
) -> DataFrame:
    """Estimate comment and story score percentiles per sentiment (rank error <= 1 / accuracy)."""
    sentiment_expr = (
        "array('neither', 'positive', 'negative', 'both')[pos + 2 * neg] AS sentiment"
    )
    score_cols = ("comment_score", "story_score")
    probabilities = f"array({literals(percentile / 100 for percentile in percentiles)})"
    quantiles_df = aggregate(
        df.selectExpr(sentiment_expr, *score_cols),
        ["sentiment"],
        **{f"n_{col}": f"count({col})" for col in score_cols},
        **{
            f"{col}s": f"percentile_approx({col}, {probabilities}, {accuracy})"
            for col in score_cols
        },
    )
    unpivot_expr = explode_rows(
        {
            "score_kind": literal(col),
            "percentile": literal(percentile),
            "n_comments": f"n_{col}",
            "score": f"{col}s[{index}]",
        }
        for col in score_cols
        for index, percentile in enumerate(percentiles)
    )
    return quantiles_df.selectExpr("sentiment", unpivot_expr).where("n_comments > 0")
