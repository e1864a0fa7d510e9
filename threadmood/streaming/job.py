"""Base classes for streaming jobs: directory layout, trigger and two exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from threadmood.execution import get_shuffle_partitions
from threadmood.model import SentimentModel
from threadmood.sources.scratch import ScratchDirectory
from threadmood.sources.snapshots import SnapshotStore
from threadmood.sources.tables import read_parquet
from threadmood.streaming.settings import query_settings


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its tables and checkpoints under ``folder``.

    ``trigger`` holds keyword arguments for ``DataStreamWriter.trigger``, such as ``availableNow``.
    ``settings`` holds Spark configuration overrides that apply only to this job's queries.
    """

    spark: SparkSession
    folder: str
    trigger: Mapping[str, object] | None = field(default=None, kw_only=True)
    settings: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        if self.trigger:
            writer = writer.trigger(**self.trigger)
        with query_settings(self.spark, self.folder, self.settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoints/{name}")

    def _append(self, stream: DataFrame, name: str) -> StreamingQuery:
        """Append to a Parquet sink, whose commit log hides files from uncommitted batches."""
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        return self._start(writer, name)

    def _appended(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/{name}", schema)

    def _batches(self, name: str) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.folder}/{name}")

    def _publish_batches(
        self,
        stream: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, str | None, str], None],
        mode: str = "update",
    ) -> StreamingQuery:
        """Publish one snapshot per micro-batch via ``write_batch(batch_df, previous_path, path)``.

        Snapshots are keyed by batch ID, so the write is idempotent when Spark replays a batch.
        """
        snapshots = self._batches(name)

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            if snapshots.find(batch_id):
                # Stateful operators commit their state only when the batch is executed.
                batch_df.write.format("noop").mode("append").save()
                return
            previous_path = snapshots.find(batch_id - 1) if batch_id else None
            if batch_id and previous_path is None:
                raise FileNotFoundError(
                    f"batch {batch_id - 1} is missing from {snapshots.root}"
                )
            with snapshots.publish(batch_id) as path:
                write_batch(batch_df, previous_path, path)

        return self._start(
            stream.writeStream.outputMode(mode).foreachBatch(publish_batch), name
        )


@dataclass(frozen=True)
class ScoringJob(StreamJob):
    """A job that classifies comments. Scoring runs per micro-batch, so any model size works."""

    submissions: DataFrame
    model: SentimentModel

    @cached_property
    def stories(self) -> DataFrame:
        """Submissions bucketed by ``id`` once per run, to avoid shuffling them in every batch."""
        n_buckets = get_shuffle_partitions(self.spark)
        stories = self.submissions.select("id", "title", "score").repartition(
            n_buckets, "id"
        )
        return ScratchDirectory(self.spark, "stories").bucketed(
            stories, "id", n_buckets
        )
