"""A checkpointed reporting run that can resume after an interruption at any point."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadmood.operators.corpus import enrich_comments
from threadmood.operators.rates import six_reports
from threadmood.operators.scoring import score_comments
from threadmood.sources import schemas, storage
from threadmood.sources.archive import Archive
from threadmood.sources.reports import write_reports
from threadmood.sources.snapshots import SnapshotStore
from threadmood.sources.tables import read_parquet, stage_parquet


@dataclass(frozen=True)
class ReportingRun:
    """Enrich, score and report, checkpointing each stage under ``folder``.

    Each stage is read from its checkpoint if complete, and otherwise built from the previous
    stage. Partially written output is never read. A folder is tied to the archive and model it
    was first used with; reusing it with other inputs raises ``FileExistsError``.
    """

    archive: Archive
    folder: str
    single_file: bool = False

    def attempts(self, stage: str) -> SnapshotStore:
        """Return the snapshot store for a stage: ``enriched``, ``scored`` or ``reports``."""
        return SnapshotStore(self.archive.spark, f"{self.folder}/{stage}")

    def _claim_folder(self) -> None:
        spark = self.archive.spark
        manifest_path = f"{self.folder}/inputs"
        input_dirs = filter(None, (self.archive.folder, self.archive.model_folder))
        inputs = " and ".join(
            storage.qualify_path(spark, input_dir) for input_dir in input_dirs
        )
        if not storage.exists(spark, manifest_path):
            storage.write_text(spark, manifest_path, inputs)
        # The manifest is empty if a previous run was interrupted while writing it.
        if (previous_inputs := storage.read_text(spark, manifest_path)) not in (
            "",
            inputs,
        ):
            raise FileExistsError(
                f"{self.folder} holds a run on {previous_inputs}, not on {inputs}"
            )

    def _finished(self, stage: str, write: Callable[[str], None]) -> str:
        self._claim_folder()
        snapshots = self.attempts(stage)
        if snapshots.latest() is None:
            with snapshots.publish() as path:
                write(path)
        return snapshots.current()

    def enriched(self) -> DataFrame:
        def write(path: str) -> None:
            tables = self.archive.comments, self.archive.submissions
            enrich_comments(*tables, self.archive.model.orders).write.parquet(path)

        return read_parquet(
            self.archive.spark,
            self._finished("enriched", write),
            schemas.ENRICHED_SCHEMA,
        )

    def scored(self) -> DataFrame:
        def write(path: str) -> None:
            scored_comments = score_comments(self.enriched(), self.archive.model)
            scored_comments.select(schemas.SCORED_SCHEMA.names).write.parquet(path)

        return read_parquet(
            self.archive.spark, self._finished("scored", write), schemas.SCORED_SCHEMA
        )

    def report_folder(self) -> str:
        """Run any remaining stages and return the directory containing the six CSV reports."""

        def write(path: str) -> None:
            combined = stage_parquet(six_reports(self.scored()), f"{path}/stacked")
            write_reports(combined, path, self.single_file)

        return self._finished("reports", write)

    def reports(self) -> DataFrame:
        """Run any remaining stages and return the reports combined in one DataFrame."""
        path = f"{self.report_folder()}/stacked"
        return read_parquet(self.archive.spark, path, schemas.COMBINED_REPORTS_SCHEMA)
