"""Partitioning, checkpointing and concurrency helpers that tune execution, not results."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.sources import storage

T = TypeVar("T")

# Thresholds on compressed input per core. Below the lower one, a scan cannot use every core; above
# the upper one, it does. In between, parallelism depends on the files' row group size.
_FEW_BYTES_PER_CORE = 4 * 2**20
_MANY_BYTES_PER_CORE = 128 * 2**20

# Minimum amount of compressed text that justifies the overhead of a separate task.
_MIN_BYTES_PER_TASK = 2**18

# Approximate size of one comment in Parquet.
_BYTES_PER_COMMENT = 64

# Maximum number of copies of a row expanded as one block in a single task.
_COPIES_PER_BLOCK = 1_024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_task_count(spark: SparkSession, size_bytes: int) -> int:
    return min(spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK)


def _is_skewed(scan_df: DataFrame, n_tasks: int) -> bool:
    """Return whether any partition has more than twice the average rows per task.

    The row counts come from the Parquet footers.
    """
    partition_counts = scan_df.groupBy(F.spark_partition_id()).count()
    return bool(
        partition_counts.selectExpr(f"max(count) > 2 * sum(count) / {n_tasks}").first()[
            0
        ]
    )


def spread(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition a small or skewed input across the cores before text processing.

    Large inputs are returned unchanged. Size estimates are only reliable for scans, so pass the
    scan that ``df`` derives from as ``source_df`` if there is one.
    """
    if df.isStreaming:
        return df
    scan_df = df if source_df is None else source_df
    size_bytes = estimate_size_bytes(scan_df)
    n_tasks = _get_task_count(df.sparkSession, size_bytes)
    if n_tasks <= 2 or size_bytes >= n_tasks * _MANY_BYTES_PER_CORE:
        return df
    if size_bytes < n_tasks * _FEW_BYTES_PER_CORE or _is_skewed(scan_df, n_tasks):
        return df.repartition(n_tasks)
    return df


def repartition_by_row_count(df: DataFrame, n_comments: int) -> DataFrame:
    """Repartition like ``spread``, estimating the size from a known number of comments.

    Use this after a shuffle that may have left all rows in one partition.
    """
    size_bytes = n_comments * _BYTES_PER_COMMENT
    n_tasks = _get_task_count(df.sparkSession, size_bytes)
    return (
        df.repartition(n_tasks)
        if n_tasks > 2 and size_bytes < n_tasks * _FEW_BYTES_PER_CORE
        else df
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    storage.get_shared_dir(df.sparkSession)
    return df.checkpoint()


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 0 in ``copy_no``.

    Counting duplicate rows and exploding them again numbers them without a window function, which
    would put all copies of a row in one partition. The blocks are small until exploded, so the
    partition count is set explicitly to stop Spark from coalescing them.
    """
    block_size = _COPIES_PER_BLOCK
    copy_numbers = f"sequence(_block * {block_size}, least(copies, (_block + 1) * {block_size}) - 1)"
    return (
        df.selectExpr(
            "*", f"explode(sequence(0L, (copies - 1) div {block_size})) AS _block"
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_block")
        .selectExpr("* EXCEPT (copies, _block)", f"explode({copy_numbers}) AS copy_no")
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], parallelism: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
