"""Data quality checks for input issues that would silently drop, duplicate or mislabel rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadmood.execution import materialize
from threadmood.functions import fields
from threadmood.functions.arithmetic import percent, total
from threadmood.functions.syntax import literal, explode_rows
from threadmood.operators.charts import date_spine
from threadmood.operators.columns import (
    epoch_to_date,
    distinct_story_ids,
    strip_key_prefix,
)
from threadmood.operators.grouping import aggregate, pad_missing_groups
from threadmood.operators.skew import skew_join

FUNNEL_OUTCOMES = ("null_body", "quoted", "sarcasm", "orphan", "kept")


@dataclass(frozen=True)
class RuleSet:
    """A table enriched with the columns its rules need, and each rule's SQL failure condition."""

    rows: DataFrame
    broken_if: dict[str, str]

    def failures(self, *columns: str) -> DataFrame:
        """Return one row per input row and violated ``rule``, with the given columns."""
        rule_results = explode_rows(
            {"rule": literal(r), "broken": sql} for r, sql in self.broken_if.items()
        )
        return (
            self.rows.selectExpr(rule_results, *columns).where("broken").drop("broken")
        )


def _flag_duplicates(df: DataFrame, key: str, **aggregations: str) -> DataFrame:
    """Add ``repeated`` and any extra ``aggregations`` to rows with a duplicate non-null key."""
    key_stats = aggregate(df, [key], repeated="count(*) > 1", **aggregations)
    return skew_join(df, key_stats.where("repeated"), key, "left")


def comment_rules(comments: DataFrame, submissions: DataFrame) -> RuleSet:
    keyed_comments = strip_key_prefix(comments)
    story_ids = distinct_story_ids(submissions).selectExpr("*", "true AS has_story")
    return RuleSet(
        skew_join(
            _flag_duplicates(keyed_comments, "id"),
            story_ids,
            "submission_id",
            "left",
            keyed_comments,
        ),
        {
            "repeated_id": "repeated",
            "null_body": "body IS NULL",
            "null_time": "created_utc IS NULL",
            "null_score": "score IS NULL",
            "orphan": "has_story IS NULL",
        },
    )


def submission_rules(submissions: DataFrame) -> RuleSet:
    return RuleSet(
        _flag_duplicates(submissions, "id"),
        {
            "repeated_id": "repeated",
            "null_title": "title IS NULL",
            "null_score": "score IS NULL",
        },
    )


def label_rules(labels: DataFrame, comments: DataFrame) -> RuleSet:
    """Build the rules for the stored label table, with columns ``input_id`` and ``sentiment``."""
    label_class = fields.label_class("sentiment")
    flagged_labels = _flag_duplicates(
        labels, "input_id", disputed=f"min({label_class}) < max({label_class})"
    )
    comment_ids = comments.selectExpr(
        "id AS input_id", "true AS has_comment"
    ).distinct()
    return RuleSet(
        skew_join(flagged_labels, comment_ids, "input_id", "left", labels),
        {
            "orphan": "has_comment IS NULL",
            "repeated_id": "repeated",
            "unreadable": f"NOT {fields.is_decimal('sentiment')}",
            "conflict": "disputed",
        },
    )


def filter_funnel(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count comments by their first matching filter ``outcome``, for each sarcasm ``mode``."""
    modes = fields.SARCASM_MODES
    drop_reasons = (
        f"CASE WHEN body IS NULL THEN 'null_body' WHEN {fields.is_quote('body')} THEN 'quoted'"
        f" WHEN {fields.is_sarcastic('body', mode)} THEN 'sarcasm' END AS by_{mode}"
        for mode in modes
    )
    classified = strip_key_prefix(comments).selectExpr("submission_id", *drop_reasons)
    story_counts = aggregate(classified, classified.columns, n_comments="count(*)")
    story_ids = distinct_story_ids(submissions).selectExpr(
        "submission_id", "'kept' AS by_story"
    )
    outcomes = story_counts.join(story_ids, "submission_id", "left").selectExpr(
        "n_comments",
        explode_rows(
            {
                "mode": literal(mode),
                "outcome": f"coalesce(by_{mode}, by_story, 'orphan')",
            }
            for mode in modes
        ),
    )
    padded = pad_missing_groups(outcomes, mode=modes, outcome=FUNNEL_OUTCOMES)
    share = percent("n_comments", "sum(n_comments) OVER (PARTITION BY mode)")
    counts = aggregate(padded, ["mode", "outcome"], n_comments=total("n_comments"))
    return counts.selectExpr("*", f"{share} AS share")


def suspect_days(comments: DataFrame) -> DataFrame:
    """Return the UTC dates to exclude from plots, each with its ``status``.

    ``bad_clock``: most of the date's comments have ``created_utc`` later than ``retrieved_on``.
    ``missing``: the date has no comments but falls between two valid dates.
    """
    dated_comments = epoch_to_date(comments, "created_utc").where("date IS NOT NULL")
    invalid_count = "count_if(created_utc > retrieved_on)"
    daily_counts = materialize(
        aggregate(
            dated_comments, ["date"], n_comments="count(*)", n_impossible=invalid_count
        )
    )
    bad_clock = "2 * n_impossible > n_comments"
    missing_dates = date_spine(daily_counts.where(f"NOT {bad_clock}")).join(
        daily_counts, "date", "left_anti"
    )
    return (
        daily_counts.where(bad_clock)
        .selectExpr("date", "'bad_clock' AS status", "n_comments", "n_impossible")
        .union(missing_dates.selectExpr("date", "'missing'", "0L", "0L"))
    )
