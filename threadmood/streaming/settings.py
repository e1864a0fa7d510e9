"""Default Spark configuration for streaming queries. Session settings take precedence."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from threadmood.sources import storage

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State grows with forum volume, so use RocksDB with one store per partition and changelog
# checkpointing. No job relies on the watermark to emit output, so no-data batches are disabled.
DEFAULT_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# On local disk, the default checkpoint file manager spawns several processes per file, and Hadoop
# already writes its own checksums.
LOCAL_DISK_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@contextmanager
def query_settings(
    spark: SparkSession, folder: str, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the defaults and overrides, then restore the session configuration.

    A query copies the configuration when it starts, so it keeps these settings afterwards.
    """
    defaults = DEFAULT_STREAMING_CONF | (
        LOCAL_DISK_CONF if storage.is_local(spark, folder) else {}
    )
    original_conf = {key: spark.conf.get(key, None) for key in (*defaults, *overrides)}
    missing_defaults = {
        key: value for key, value in defaults.items() if original_conf[key] is None
    }
    try:
        for key, value in {**missing_defaults, **overrides}.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
