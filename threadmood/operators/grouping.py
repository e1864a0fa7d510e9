"""Skew-safe aggregations and windows that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.execution import materialize
from threadmood.functions.syntax import Scalar
from threadmood.sources.constants import value_grid


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def pad_missing_groups(df: DataFrame, **key_values: Iterable[Scalar]) -> DataFrame:
    """Append a null-filled row per key combination so that empty groups appear in aggregates."""
    return df.unionByName(
        value_grid(df.sparkSession, **key_values), allowMissingColumns=True
    )


def top_per_group(df: DataFrame, keys: Sequence[str], order: str, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order``, with their ``rank``.

    Spark applies the limit within each input partition before the shuffle.
    """
    rank = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS rank"
    )
    return df.selectExpr("*", rank).where(f"rank <= {k}")


def running_totals(
    df: DataFrame, group_col: str, order_col: str, **values: str
) -> DataFrame:
    """Add each value's running sum by descending ``order_col`` and its group total ``all_<name>``.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned
    and summed within each partition, and only the partition subtotals are combined.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, F.desc(order_col)).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    group_window = f"PARTITION BY {group_col}"
    offset_window = f"{group_window} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    local_window = (
        f"{group_window}, _range ORDER BY {order_col} DESC ROWS UNBOUNDED PRECEDING"
    )
    sums = {name: f"sum({value})" for name, value in values.items()}
    offsets = aggregate(partitioned, [group_col, "_range"], **sums).selectExpr(
        group_col,
        "_range",
        *(
            f"coalesce(sum({name}) OVER ({offset_window}), 0) AS _before_{name}"
            for name in values
        ),
        *(f"sum({name}) OVER ({group_window}) AS all_{name}" for name in values),
    )
    # Safe to broadcast: the row count is bounded by the number of shuffle partitions plus groups.
    return partitioned.join(F.broadcast(offsets), [group_col, "_range"]).selectExpr(
        *df.columns,
        *(
            f"_before_{name} + {sql} OVER ({local_window}) AS {name}"
            for name, sql in sums.items()
        ),
        *(f"all_{name}" for name in values),
    )
