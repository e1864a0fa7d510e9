"""Projections that map raw archive fields to the column names and types used downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions import dates, fields
from threadmood.operators.grouping import aggregate


def strip_key_prefix(df: DataFrame, key_col: str = "link_id") -> DataFrame:
    """Add ``submission_id``, the join key from a comment to its submission."""
    return df.withColumn("submission_id", F.expr(fields.story_key(key_col)))


def epoch_to_date(df: DataFrame, time_col: str = "time", tz: str = "UTC") -> DataFrame:
    """Add ``date`` by converting epoch seconds to a calendar date in time zone ``tz``."""
    return df.withColumn("date", F.expr(dates.epoch_date(time_col, tz)))


def label_targets(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Add the binary targets ``positive`` (label 1) and ``negative`` (label -1)."""
    label = fields.label_class(label_col)
    return df.selectExpr(
        "*", f"int({label} = 1) AS positive", f"int({label} = -1) AS negative"
    )


def select_comment_facts(comments: DataFrame, *extra_cols: str) -> DataFrame:
    """Project comments to the report column names, keeping ``body`` and any ``extra_cols``."""
    return comments.selectExpr(
        "id",
        f"{fields.story_key('link_id')} AS submission_id",
        "author_flair_text AS state",
        "created_utc AS time",
        "gilded",
        "score AS comment_score",
        "body",
        *extra_cols,
    )


def select_story_facts(submissions: DataFrame) -> DataFrame:
    """Project submissions to the report column names."""
    return submissions.selectExpr(
        "id AS submission_id", "title", "score AS story_score"
    )


def count_story_copies(submissions: DataFrame, *story_columns: str) -> DataFrame:
    """Count submission rows per ``submission_id`` and ``story_columns`` as ``copies``."""
    return aggregate(
        select_story_facts(submissions),
        ["submission_id", *story_columns],
        copies="count(*)",
    )


def distinct_story_ids(submissions: DataFrame) -> DataFrame:
    """Return the distinct ``submission_id`` values."""
    return submissions.selectExpr("id AS submission_id").distinct()
