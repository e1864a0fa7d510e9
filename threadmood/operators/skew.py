"""Salted equi-join for skewed data, where one key (such as a megathread) dominates a table."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame

from threadmood.execution import fits_broadcast, get_shuffle_partitions
from threadmood.functions.syntax import Scalar, literals

# Rows sampled per shuffle partition when detecting hot keys.
_SAMPLES_PER_PARTITION = 200

SaltCounts = Mapping[Scalar | None, int]


def find_hot_keys(df: DataFrame, key: str) -> SaltCounts:
    """Return the salt count for each key with over half an average shuffle partition's rows.

    There are fewer than two such keys per partition. Detection uses a sample, which affects only
    the partitioning and never the join result.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_rows = df.count()
    if n_rows == 0:
        return {}
    sample_size = min(n_rows, _SAMPLES_PER_PARTITION * n_partitions)
    rows_per_salt = math.ceil(sample_size / n_partitions / 2)
    counts = (
        df.select(key)
        .sample(fraction=sample_size / n_rows, seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys = counts.where(f"count > {rows_per_salt}").collect()
    return {value: math.ceil(count / rows_per_salt) for value, count in hot_keys}


def _salt_count_expr(key: str, salt_counts: SaltCounts) -> str:
    non_null_items = [item for item in salt_counts.items() if item[0] is not None]
    map_lookup = (
        f"map({literals(chain.from_iterable(non_null_items))})[{key}]"
        if non_null_items
        else "NULL"
    )
    return f"if({key} IS NULL, {salt_counts.get(None, 1)}, coalesce({map_lookup}, 1))"


def _add_salt(
    df: DataFrame, key: str, salt_counts: SaltCounts, salt_col: str
) -> DataFrame:
    # Salt by input partition ID: unlike a row hash it also spreads exact duplicates, and unlike a
    # random number it is stable across task retries.
    return df.selectExpr(
        "*",
        f"pmod(spark_partition_id(), {_salt_count_expr(key, salt_counts)}) AS {salt_col}",
    )


def _explode_salts(
    df: DataFrame, key: str, salt_counts: SaltCounts, salt_col: str
) -> DataFrame:
    return df.selectExpr(
        "*",
        f"explode(sequence(0, {_salt_count_expr(key, salt_counts)} - 1)) AS {salt_col}",
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    left_keys: DataFrame | None = None,
    right_is_even: bool = False,
) -> DataFrame:
    """Join on ``key``, salting hot keys unless ``right`` is small enough for Spark to broadcast.

    A hot key's rows are split across salt values, and matching rows on the other side are
    replicated for each salt. An ``inner`` join salts both sides unless ``right_is_even`` declares
    that ``right`` has few rows per key. ``left``, ``left_semi`` and ``left_anti`` joins always
    assume that it does.

    ``left_keys`` is a cheaper DataFrame with the same key distribution as ``left``. A streaming
    ``left`` cannot be sampled, so without ``left_keys`` skew is left to adaptive query execution.
    """
    left_keys = left if left_keys is None else left_keys
    if left_keys.isStreaming or fits_broadcast(right):
        return left.join(right, key, how)
    hot_left = find_hot_keys(left_keys, key)
    hot_right = (
        find_hot_keys(right, key) if how == "inner" and not right_is_even else {}
    )
    # A key that is hot on both sides yields far more output rows than input rows. Repartition to
    # spread its rows even if they share one split, and to stop AQE coalescing the small partitions.
    hot_on_both_sides = any(
        value is not None and value in hot_right for value in hot_left
    )
    n_partitions = get_shuffle_partitions(left.sparkSession)
    salt_cols = []
    if hot_on_both_sides:
        left, right = left.repartition(n_partitions), right.repartition(n_partitions)
    if hot_left:
        salt_cols.append("_left_lane")
        left = _add_salt(left, key, hot_left, "_left_lane")
        right = _explode_salts(right, key, hot_left, "_left_lane")
    if hot_right:
        salt_cols.append("_right_lane")
        left = _explode_salts(left, key, hot_right, "_right_lane")
        right = _add_salt(right, key, hot_right, "_right_lane")
    if hot_on_both_sides:
        left, right = (
            side.repartition(n_partitions, key, *salt_cols) for side in (left, right)
        )
    return left.join(right, [key, *salt_cols], how).drop(*salt_cols)
