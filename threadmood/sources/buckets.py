"""Bucketed Parquet tables, which Spark can join and group on the bucket key without a shuffle.

Spark stores bucketing metadata only in its catalog, so a directory is registered as a table just
long enough to write or open it. The table is external: dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadmood.functions.syntax import identifier, literal
from threadmood.sources import storage


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"threadmood_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, key: str, n_buckets: int, **options: str
) -> DataFrame:
    """Write a DataFrame to a new directory, bucketed by ``key``, and read it back.

    Each task writes one file per bucket it has rows for. Call ``df.repartition(n_buckets, key)``
    first to get a single file per bucket.
    """
    spark = df.sparkSession
    with _temporary_table(spark) as table_name:
        writer = df.write.bucketBy(n_buckets, key).sortBy(key).options(**options)
        writer.saveAsTable(
            table_name, format="parquet", path=storage.qualify_path(spark, path)
        )
        return spark.table(table_name)


def scan_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, n_buckets: int
) -> DataFrame:
    """Read a directory written by ``write_bucketed`` with the same key and bucket count."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({identifier(key)}) INTO {n_buckets} BUCKETS "
            f"LOCATION {literal(storage.qualify_path(spark, path))}"
        )
        return spark.table(table_name)
