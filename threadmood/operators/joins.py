"""Join comments to submissions, labels, predictions and regions. Join keys must match exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.execution import expand_copies, fits_broadcast
from threadmood.operators.bloom import split_by_keys
from threadmood.operators.columns import (
    count_story_copies,
    select_story_facts,
    strip_key_prefix,
)
from threadmood.operators.grouping import aggregate
from threadmood.operators.skew import skew_join
from threadmood.sources.regions import region_dimension


def join_submissions(
    facts: DataFrame, submissions: DataFrame, raw_comments: DataFrame | None = None
) -> DataFrame:
    """Inner join comment facts to submissions. Duplicate keys on either side fan out.

    ``raw_comments`` is the source table of ``facts``. If given, hot keys are detected by scanning
    only its ``link_id`` column.
    """
    keys = None if raw_comments is None else strip_key_prefix(raw_comments)
    return skew_join(
        facts, select_story_facts(submissions), "submission_id", left_keys=keys
    )


def join_story_copies(
    facts: DataFrame,
    submissions: DataFrame,
    raw_comments: DataFrame,
    *story_columns: str,
) -> DataFrame:
    """Like ``join_submissions``, but collapse duplicate submissions into a ``copies`` count."""
    return skew_join(
        facts,
        count_story_copies(submissions, *story_columns),
        "submission_id",
        left_keys=strip_key_prefix(raw_comments),
        right_is_even=not story_columns,
    )


def with_story_copies(
    facts: DataFrame, submissions: DataFrame, raw_comments: DataFrame
) -> DataFrame:
    """Like ``join_story_copies`` without submission columns, for facts too wide to shuffle.

    Most submissions appear exactly once. Missing and duplicated ones are identified from the key
    columns alone, and only comments that may reference them go through the shuffle join.
    """
    story_counts = count_story_copies(submissions)
    if fits_broadcast(story_counts):
        return facts.join(story_counts, "submission_id")
    referenced_ids = strip_key_prefix(raw_comments).select("submission_id").distinct()
    missing_or_duplicated = referenced_ids.join(
        story_counts, "submission_id", "left"
    ).where("NOT copies <=> 1")
    candidates, single_match = split_by_keys(
        facts, missing_or_duplicated, "submission_id"
    )
    candidates = join_story_copies(candidates, submissions, raw_comments)
    return candidates.unionByName(single_match.selectExpr("*", "1L AS copies"))


def prefilter_labeled(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop most unlabeled comments with a Bloom filter if ``labels`` is too large to broadcast."""
    return (
        comments if fits_broadcast(labels) else split_by_keys(comments, labels, "id")[0]
    )


def join_labels(
    comments: DataFrame, labels: DataFrame, few_per_id: bool = False
) -> DataFrame:
    """Inner join comments to labels on ``id``, keeping duplicate and conflicting labels.

    Set ``few_per_id`` if no id has many labels. Hot keys are detected on the unfiltered comments,
    because each scan of the filtered ones would send the Bloom filter through the driver again.
    """
    candidates = prefilter_labeled(comments, labels)
    return skew_join(
        candidates, labels, "id", left_keys=comments, right_is_even=few_per_id
    )


def join_predictions(pos_scored: DataFrame, neg_scored: DataFrame) -> DataFrame:
    """Join two separately run classifiers' outputs on ``id``, adding ``neg`` from ``neg_scored``.

    An id with k rows on both sides fans out to k * k rows. ``score_comments`` sets both flags in
    one pass and does not need this join. Duplicate rows are collapsed into counts for the join,
    then expanded in evenly sized blocks regardless of how the input was partitioned.
    """
    left = aggregate(pos_scored, pos_scored.columns, n_left="count(*)")
    right = aggregate(neg_scored, ["id", "neg"], n_right="count(*)")
    joined = skew_join(left, right, "id", left_keys=pos_scored, right_is_even=True)
    copies = "n_left * n_right AS copies"
    return expand_copies(joined.selectExpr("* EXCEPT (n_left, n_right)", copies)).drop(
        "copy_no"
    )


def _join_region_names(
    df: DataFrame, regions: DataFrame | None, key: str, how: str
) -> DataFrame:
    columns = (f"state AS {key}", "true AS is_region")
    if regions is None:
        # Broadcast only the default dimension (51 rows); a caller's table may be any size.
        region_names = region_dimension(df.sparkSession).selectExpr(*columns)
        return df.join(F.broadcast(region_names), key, how)
    return skew_join(df, regions.selectExpr(*columns).distinct(), key, how)


def join_regions(df: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Keep rows whose ``state`` exactly matches a name in ``regions`` (US states by default)."""
    return _join_region_names(df, regions, "state", "left_semi")


def mark_regions(
    df: DataFrame, regions: DataFrame | None = None, key: str = "state"
) -> DataFrame:
    """Add ``is_region``: true if ``key`` exactly matches a region name, otherwise null."""
    return _join_region_names(df, regions, key, "left")


def join_region_shapes(state_rates: DataFrame, shapes: DataFrame) -> DataFrame:
    """Left join polygon vertices to their state's rates. States without a shape are dropped."""
    by_region = state_rates.selectExpr("lower(state) AS region", "*")
    return shapes.join(by_region, "region", "left")
