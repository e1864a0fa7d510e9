"""Readers and writers for batch, streaming and snapshot-versioned Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadmood.sources import schemas, storage
from threadmood.sources.buckets import scan_bucketed, write_bucketed
from threadmood.sources.snapshots import SnapshotStore

# Snapshot subdirectories, named as partitions so that a single partitioned write creates both.
ROWS, REJECTED = "part=rows", "part=rejected"

_BUCKETS_NAME = "_buckets"


def read_parquet(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read one or more Parquet directories with an explicit schema, skipping schema inference."""
    return spark.read.schema(schema).parquet(
        *([path] if isinstance(path, str) else path)
    )


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, up to ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


@dataclass(frozen=True)
class SnapshotTable(SnapshotStore):
    """A versioned table where each load creates a snapshot of its rows and rejected lines."""

    schema: StructType

    def rows_path(self) -> str:
        return f"{self.current()}/{ROWS}"

    def n_buckets(self) -> int | None:
        """Return the number of ``id`` buckets, or ``None`` if the table is not bucketed."""
        metadata_path = f"{self.current()}/{_BUCKETS_NAME}"
        if not storage.exists(self.spark, metadata_path):
            return None
        return int(storage.read_text(self.spark, metadata_path))

    def rows(self) -> DataFrame:
        if n_buckets := self.n_buckets():
            return scan_bucketed(
                self.spark, self.rows_path(), self.schema, "id", n_buckets
            )
        return read_parquet(self.spark, self.rows_path(), self.schema)

    def write_buckets(
        self, df: DataFrame, snapshot_path: str, n_buckets: int
    ) -> DataFrame:
        """Write rows to a new snapshot, bucketed by ``id``, and return the bucketed DataFrame."""
        bucketed_df = write_bucketed(df, f"{snapshot_path}/{ROWS}", "id", n_buckets)
        storage.write_text(
            self.spark, f"{snapshot_path}/{_BUCKETS_NAME}", str(n_buckets)
        )
        return bucketed_df

    def rejected(self) -> DataFrame:
        """Return the latest load's rejected lines: ``file_name``, ``raw_line`` and ``reason``."""
        return read_parquet(
            self.spark, f"{self.current()}/{REJECTED}", schemas.REJECTED_LINES_SCHEMA
        )
