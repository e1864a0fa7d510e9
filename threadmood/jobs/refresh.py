"""Incrementally update the scored table and the reports as new dumps arrive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from threadmood.execution import run_concurrently, materialize
from threadmood.operators.bloom import split_by_keys
from threadmood.operators.columns import (
    select_comment_facts,
    select_story_facts,
    strip_key_prefix,
)
from threadmood.operators.corpus import (
    COUNT_COLUMNS,
    STORY_COLUMNS,
    pool,
    weighted_counts,
)
from threadmood.operators.filters import filter_usable_comments
from threadmood.operators.grouping import aggregate
from threadmood.operators.rates import rates, report_counts
from threadmood.operators.scoring import score_comments
from threadmood.operators.skew import skew_join
from threadmood.operators.versions import (
    COMMENT,
    RECORD_SPECS,
    SUBMISSION,
    changed_versions,
    latest_versions,
)
from threadmood.sources import dumps, schemas, storage
from threadmood.sources.archive import Archive
from threadmood.sources.reports import write_reports
from threadmood.sources.schemas import BOOLEAN, LONG, TEXT
from threadmood.sources.snapshots import SnapshotStore
from threadmood.sources.tables import read_parquet, stage_parquet

_STAGE_SCHEMA = schemas.columns(*schemas.SCORED_SCHEMA, has_story=BOOLEAN)
_CHANGELOG_SCHEMA = schemas.columns(*_STAGE_SCHEMA, sign=LONG)
_TALLY_SCHEMA = schemas.columns(
    report=TEXT, report_key=TEXT, **dict.fromkeys(COUNT_COLUMNS, LONG)
)
_FLAG_COLUMNS = [
    name for name in schemas.SCORED_SCHEMA.names if name not in STORY_COLUMNS
]


def _build_insert_entries(
    scored_comments: DataFrame, submissions: DataFrame, join_keys: DataFrame
) -> DataFrame:
    stories = select_story_facts(submissions).selectExpr("*", "true AS has_story")
    joined = skew_join(
        scored_comments, stories, "submission_id", "left", left_keys=join_keys
    )
    return joined.selectExpr(*_STAGE_SCHEMA.names, "1L AS sign")


def _net_changes(changelog: DataFrame) -> DataFrame:
    """Sum the signs of identical changelog rows, dropping inserts and deletes that cancel out."""
    return aggregate(changelog, _STAGE_SCHEMA.names, sign="sum(sign)").where(
        "sign != 0"
    )


def _aggregate_changes(changelog: DataFrame) -> DataFrame:
    return report_counts(weighted_counts(changelog.where("has_story"), "sign"))


@dataclass(frozen=True)
class IncrementalReports:
    """Reports on the latest version of each comment and story in an archive and later batches.

    The first snapshot under ``folder`` contains the full scored table, ``scored``. Comments whose
    story has not arrived yet are scored and retained there until it does. Each incoming batch then
    creates one snapshot with only its changes:

    - ``comments`` and ``submissions``: the new or updated versions. Only these are scored.
    - ``entries``: the changelog of scored rows inserted (``sign`` 1) and deleted (-1).
    - ``comments_dump`` and ``submissions_dump``: the batch's records and rejected lines.
    - the six CSV reports, and ``stacked``, which combines them with their underlying counts.

    The scored table is compacted once it has ``max_stage_parts`` parts.

    The first snapshot records in ``source`` which comment table it was built from, so a batch may
    be merged into the archive before it is applied here. Use a new folder for a new model.
    """

    archive: Archive
    folder: str
    single_file: bool = False
    max_stage_parts: int = 50

    @property
    def snapshots(self) -> SnapshotStore:
        return SnapshotStore(self.archive.spark, self.folder)

    def _stacked(self, schema: StructType) -> DataFrame:
        return read_parquet(
            self.archive.spark, f"{self.snapshots.current()}/stacked", schema
        )

    def _stage_parts(self) -> list[str]:
        return self.snapshots.ledger("scored", "entries")

    def _ledger(self) -> DataFrame:
        return read_parquet(self.archive.spark, self._stage_parts(), _CHANGELOG_SCHEMA)

    def _versions(self, table_name: str) -> DataFrame:
        """Read the stored ``comments`` or ``submissions`` versions, including each id's latest."""
        history = self.snapshots.history()
        paths = [f"{snapshot}/{table_name}" for snapshot in history]
        if table_name == "comments":
            paths[0] = storage.read_text(self.archive.spark, f"{history[0]}/source")
        return read_parquet(self.archive.spark, paths, RECORD_SPECS[table_name].schema)

    def _flag(self, comments: DataFrame) -> DataFrame:
        facts = select_comment_facts(filter_usable_comments(comments))
        return score_comments(facts, self.archive.model).selectExpr(*_FLAG_COLUMNS)

    def _report(self, counts: DataFrame, path: str) -> None:
        combined = stage_parquet(rates(counts, *_TALLY_SCHEMA.names), f"{path}/stacked")
        write_reports(combined, path, self.single_file)

    def build(self) -> None:
        """Score the archive tables to create the initial snapshot, unless one already exists."""
        if self.snapshots.latest():
            return
        source_path = storage.qualify_path(
            self.archive.spark, self.archive.path("forum_comments")
        )
        comments = read_parquet(self.archive.spark, source_path, COMMENT.schema)
        with self.snapshots.publish() as path:
            storage.write_text(self.archive.spark, f"{path}/source", source_path)
            stories = latest_versions(self.archive.submissions, SUBMISSION)
            stories = stage_parquet(stories, f"{path}/submissions")
            scored_comments = self._flag(latest_versions(comments, COMMENT))
            inserts = _build_insert_entries(
                scored_comments, stories, strip_key_prefix(comments)
            )
            self._report(
                _aggregate_changes(stage_parquet(inserts, f"{path}/scored")), path
            )

    def _winners(self, table_name: str, lines: DataFrame, path: str) -> DataFrame:
        spec = RECORD_SPECS[table_name]
        validated = dumps.validate_lines(lines, spec.schema)
        incoming = dumps.stage_lines(
            validated, spec.schema, f"{path}/{table_name}_dump"
        )
        changed = changed_versions(self._versions(table_name), incoming, spec)
        return stage_parquet(changed, f"{path}/{table_name}")

    def _entries(self, comments: DataFrame, stories: DataFrame) -> DataFrame:
        """Build a changelog that deletes potentially affected rows and reinserts them updated.

        Bloom filter false positives are reinserted unchanged, so their delete and insert cancel out.
        """
        id_matches, remaining = split_by_keys(self._ledger(), comments, "id")
        story_matches, _ = split_by_keys(
            remaining, select_story_facts(stories), "submission_id"
        )
        affected = materialize(_net_changes(id_matches.union(story_matches)))
        unchanged_comments = affected.selectExpr(*_FLAG_COLUMNS).join(
            comments, "id", "left_anti"
        )
        scored_comments = materialize(
            unchanged_comments.unionByName(self._flag(comments))
        )
        story_versions = self._versions("submissions").union(stories)
        parent_stories, _ = split_by_keys(
            story_versions, scored_comments.selectExpr("submission_id AS id"), "id"
        )
        inserts = _build_insert_entries(
            scored_comments,
            latest_versions(parent_stories, SUBMISSION),
            scored_comments,
        )
        return _net_changes(
            inserts.union(affected.selectExpr(*_STAGE_SCHEMA.names, "-sign"))
        )

    def apply(self, comment_lines: DataFrame, submission_lines: DataFrame) -> None:
        """Apply a batch's inserts, updates and deletes to the scored table and refresh the reports.

        Unaffected rows are scanned, but not shuffled or rewritten.
        """
        self.build()
        with self.snapshots.publish() as path:
            comments, stories = run_concurrently(
                self.archive.spark,
                [
                    partial(self._winners, "comments", comment_lines, path),
                    partial(self._winners, "submissions", submission_lines, path),
                ],
            )
            changelog = stage_parquet(
                self._entries(comments, stories), f"{path}/entries"
            )
            if len(self._stage_parts()) >= self.max_stage_parts:
                _net_changes(self._ledger().union(changelog)).write.parquet(
                    f"{path}/scored"
                )
            counts = pool(
                self._stacked(_TALLY_SCHEMA).union(_aggregate_changes(changelog)),
                "report",
                "report_key",
            )
            self._report(counts.where("n_comments > 0"), path)

    def scored(self) -> DataFrame:
        """Return the current scored rows, one per usable comment that has a story."""
        changelog = self._ledger().where("has_story")
        changed, unchanged = split_by_keys(changelog, changelog.where("sign < 0"), "id")
        return unchanged.union(_net_changes(changed)).select(
            schemas.SCORED_SCHEMA.names
        )

    def reports(self) -> DataFrame:
        """Return the current reports combined in one DataFrame."""
        return self._stacked(schemas.COMBINED_REPORTS_SCHEMA)
