"""Access to the tables in a forum archive directory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadmood.model import SentimentModel
from threadmood.sources import schemas, storage
from threadmood.sources.labels import project_labels
from threadmood.sources.models import load_model
from threadmood.sources.tables import SnapshotTable, read_parquet

TABLES = {
    "forum_comments": schemas.COMMENTS_SCHEMA,
    "forum_submissions": schemas.SUBMISSIONS_SCHEMA,
    "comment_labels": schemas.LABELS_SCHEMA,
    "comment_dump": schemas.DUMP_LINES_SCHEMA,
    "submission_dump": schemas.DUMP_LINES_SCHEMA,
    "model_terms": schemas.MODEL_TERMS_SCHEMA,
    "state_shapes": schemas.STATE_SHAPES_SCHEMA,
}


@dataclass(frozen=True)
class Archive:
    """A directory containing the tables in ``TABLES``, which are opened lazily.

    Each is either ``<name>.parquet`` or a snapshot table ``<name>`` written by ingest and merge jobs.
    ``model_folder`` points to a trained model that overrides the archive's ``model_terms``.
    """

    spark: SparkSession
    folder: str
    model_folder: str | None = None

    def path(self, name: str) -> str:
        root = f"{self.folder}/{name}"
        snapshot_table = SnapshotTable(self.spark, root, TABLES[name])
        if storage.exists(self.spark, root) and snapshot_table.latest():
            return snapshot_table.rows_path()
        return f"{root}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), TABLES[name])

    def check(self, *names: str) -> None:
        """Validate stored schemas against ``TABLES``; a missing column would otherwise read as null."""
        for name in names:
            actual_schema = self.spark.read.parquet(self.path(name)).schema
            schemas.validate_schema(name, actual_schema, TABLES[name])

    @cached_property
    def comments(self) -> DataFrame:
        return self.table("forum_comments")

    @cached_property
    def submissions(self) -> DataFrame:
        return self.table("forum_submissions")

    @cached_property
    def labels(self) -> DataFrame:
        """The annotator labels, with columns ``id`` and ``label``."""
        return project_labels(self.table("comment_labels"), "input_id", "sentiment")

    @cached_property
    def model(self) -> SentimentModel:
        if self.model_folder:
            return load_model(self.spark, self.model_folder)
        return SentimentModel(self.table("model_terms"))
