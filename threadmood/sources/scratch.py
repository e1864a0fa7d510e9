"""Write intermediate tables to shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from threadmood.sources import storage
from threadmood.sources.buckets import write_bucketed

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each action finishes instead of waiting for garbage collection.

    A job with many materialized steps then needs disk only for its largest shuffle, not all of them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


class ScratchDirectory:
    """A new directory for a job's intermediate tables.

    When used as a context manager, the directory is deleted on exit. Otherwise it is retained, so
    returned DataFrames can continue to read from it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = storage.new_workspace(spark, purpose)
        self._paths = (f"{self._folder}/{index}" for index in count())

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back."""
        path = next(self._paths)
        with releasing_shuffles(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def bucketed(self, df: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Materialize a DataFrame to Parquet, bucketed by ``key``, and read it back."""
        with releasing_shuffles(self._spark):
            return write_bucketed(
                df, next(self._paths), key, n_buckets, compression="zstd"
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = storage.get_filesystem_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in its own scratch directory, which is not cleaned up."""
    return ScratchDirectory(df.sparkSession, purpose).table(df)
