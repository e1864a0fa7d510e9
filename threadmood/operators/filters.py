"""Filters that exclude comments and dates from reports."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions import fields

# Dates known to come from comment timestamps written by a faulty clock.
KNOWN_BAD_DATES = (date(2018, 12, 31),)


def drop_quoted(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Drop comments that start with a quotation or have a null body."""
    return df.where(f"NOT {fields.is_quote(text_col)}")


def drop_sarcasm(
    df: DataFrame, text_col: str = "body", mode: str = "marker"
) -> DataFrame:
    """Drop comments that are marked as sarcasm or have a null body."""
    return df.where(f"NOT {fields.is_sarcastic(text_col, mode)}")


def filter_usable_comments(comments: DataFrame, sarcasm: str = "marker") -> DataFrame:
    """Keep comments that pass both ``drop_quoted`` and ``drop_sarcasm``."""
    return comments.where(fields.is_usable("body", sarcasm))


def exclude_dates(
    df: DataFrame, dates: Collection[date] = KNOWN_BAD_DATES
) -> DataFrame:
    """Drop rows whose ``date`` is null or in ``dates``."""
    return df.where("date IS NOT NULL").where(~F.col("date").isin(list(dates)))
