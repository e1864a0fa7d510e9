"""Streaming jobs that incrementally update sentiment rates by day, story and hour, or state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadmood.execution import materialize
from threadmood.functions import dates, fields
from threadmood.operators.bloom import split_by_keys
from threadmood.operators.corpus import (
    COUNT_COLUMNS,
    filter_to_regions,
    pool,
    score_corpus,
    count_flags,
)
from threadmood.operators.grouping import aggregate
from threadmood.operators.rates import daily_counts, order_by_date, rates
from threadmood.operators.versions import COMMENT, latest_versions
from threadmood.sources import schemas
from threadmood.sources.schemas import DATE, LONG, TEXT
from threadmood.sources.tables import read_parquet, stage_parquet
from threadmood.streaming.job import ScoringJob

_COUNT_COLUMN_TYPES = dict.fromkeys(COUNT_COLUMNS, LONG)
_DAILY_COUNTS_SCHEMA = schemas.columns(date=DATE, **_COUNT_COLUMN_TYPES)
_HOURLY_COUNTS_SCHEMA = schemas.columns(
    submission_id=TEXT, hour_start=LONG, **_COUNT_COLUMN_TYPES
)
_STATE_COUNTS_SCHEMA = schemas.columns(state=TEXT, **_COUNT_COLUMN_TYPES)


class _RateJob(ScoringJob):
    def _upsert(
        self,
        deltas: DataFrame,
        schema: StructType,
        previous_path: str | None,
        path: str,
    ) -> None:
        """Merge a batch's count deltas with the previous ``report`` and write the new one."""
        group_key = schema.names[0]
        counts = deltas.selectExpr(*schema.names)
        if previous_path:
            counts = counts.union(
                read_parquet(counts.sparkSession, f"{previous_path}/report", schema)
            )
        report = rates(pool(counts, group_key).where("n_comments > 0"), *schema.names)
        report.coalesce(1).write.parquet(f"{path}/report")

    def _report(self, name: str, schema: StructType) -> DataFrame:
        latest_paths = [f"{path}/report" for path in self._batches(name).history()[-1:]]
        return rates(
            read_parquet(self.spark, latest_paths, schema),
            schema.names[0],
            "n_comments",
        )


class DailyRates(_RateJob):
    """Upserts the daily sentiment report after every micro-batch.

    The report's counts are the only state, so no watermark is needed and no late data is dropped.
    """

    def start(self, comments: DataFrame) -> list[StreamingQuery]:
        def write_batch(
            batch_df: DataFrame, previous_path: str | None, path: str
        ) -> None:
            deltas = daily_counts(score_corpus(batch_df, self.stories, self.model))
            self._upsert(deltas, _DAILY_COUNTS_SCHEMA, previous_path, path)

        return [self._publish_batches(comments, "days", write_batch)]

    def result(self) -> DataFrame:
        """Return the current comment count and sentiment rates for each UTC date."""
        return order_by_date(self._report("days", _DAILY_COUNTS_SCHEMA))


@dataclass(frozen=True)
class StoryHours(_RateJob):
    """Aggregates sentiment per story and clock hour.

    A comment is counted if it was retrieved within ``patience`` seconds of its creation; all others
    go to the ``late`` table. Lateness depends only on the row itself, and each batch appends its
    own partial counts. There is therefore no watermark for a bad timestamp to advance, and results
    are independent of arrival order.
    """

    patience: int = dates.DAY

    def start(self, comments: DataFrame) -> list[StreamingQuery]:
        delay = "try_subtract(retrieved_on, created_utc)"
        is_on_time = f"coalesce({delay} >= 0 AND {delay} <= {self.patience}, false)"

        def write_batch(
            batch_df: DataFrame, previous_path: str | None, path: str
        ) -> None:
            corpus = score_corpus(batch_df, self.stories, self.model)
            count_flags(
                corpus, "submission_id", hour_start=dates.hour_start("time")
            ).write.parquet(path)

        return [
            self._publish_batches(comments.where(is_on_time), "hours", write_batch),
            self._append(comments.where(f"NOT {is_on_time}"), "late"),
        ]

    def result(self) -> DataFrame:
        """Return the comment count and rates per story and hour, including incomplete hours."""
        counts = read_parquet(
            self.spark, self._batches("hours").history(), _HOURLY_COUNTS_SCHEMA
        )
        group_keys = "submission_id", "hour_start"
        return rates(pool(counts, *group_keys), *group_keys, "n_comments")

    def late(self) -> DataFrame:
        """Return the comments that failed the lateness check."""
        return self._appended("late", schemas.COMMENTS_SCHEMA)


@dataclass(frozen=True)
class LatestStateRates(_RateJob):
    """Aggregates sentiment by state, deduplicating each comment to its latest version.

    A narrow changelog stores each ID's latest version stamp and its contribution to the rates, so a
    superseded contribution can be retracted without a full recount. Comment bodies are stored in
    each batch's ``versions`` table and reread only to break ties between versions with equal stamps
    but different contributions. Once the changelog has ``max_ledger_parts`` parts, they are
    compacted into a single ``balance`` table.
    """

    max_ledger_parts: int = 50

    def _entries(self, versions: DataFrame, batch_number: int) -> DataFrame:
        """Build each version's changelog ``entry``. An ID's maximum entry is its current one.

        The entry's ``share`` is null if the version does not contribute to any state.
        """
        story_ids = versions.selectExpr(
            f"{fields.story_key('link_id')} AS id"
        ).distinct()
        corpus = score_corpus(
            versions, self.stories.join(story_ids, "id", "left_semi"), self.model
        )
        contributions = (
            filter_to_regions(corpus)
            .weighted()
            .selectExpr("id", "struct(state, pos, neg) AS share")
        )
        entry_expr = f"struct({COMMENT.stamp} AS stamp, {batch_number}L AS batch, share) AS entry"
        return versions.join(contributions, "id", "left").selectExpr("id", entry_expr)

    def _replacements(
        self, entries: DataFrame, changelog: DataFrame, snapshot_paths: list[str]
    ) -> DataFrame:
        """Return the entries to upsert, each with the ``old`` entry it supersedes, if any."""
        existing, _ = split_by_keys(changelog, entries, "id")
        joined = materialize(
            entries.join(aggregate(existing, ["id"], old="max(entry)"), "id", "left")
        )
        newer = joined.where("old IS NULL OR entry.stamp > old.stamp")
        conflicts = joined.where(
            "entry.stamp = old.stamp AND NOT entry.share <=> old.share"
        )
        if conflicts.isEmpty():
            return newer
        version_paths = [f"{path}/versions" for path in snapshot_paths]
        stored_versions, _ = split_by_keys(
            read_parquet(self.spark, version_paths, COMMENT.schema), conflicts, "id"
        )
        resolved = self._entries(
            latest_versions(stored_versions, COMMENT), len(snapshot_paths)
        )
        return newer.union(resolved.join(conflicts.drop("entry"), "id"))

    def _write(self, batch_df: DataFrame, previous_path: str | None, path: str) -> None:
        snapshots = self._batches("states")
        snapshot_paths = [*snapshots.history(), path]
        changelog_paths = snapshots.ledger("balance", "entries")
        versions = stage_parquet(latest_versions(batch_df, COMMENT), f"{path}/versions")
        entries = materialize(self._entries(versions, len(snapshot_paths)))
        changelog = read_parquet(batch_df.sparkSession, changelog_paths, entries.schema)
        changes = stage_parquet(
            self._replacements(entries, changelog, snapshot_paths), f"{path}/entries"
        )
        if len(changelog_paths) >= self.max_ledger_parts:
            compacted = aggregate(
                changelog.union(changes.drop("old")), ["id"], entry="max(entry)"
            )
            compacted.write.parquet(f"{path}/balance")
        new_counts, old_counts = (
            count_flags(
                changes.select(f"{entry_col}.share.*").where("state IS NOT NULL"),
                "state",
            )
            for entry_col in ("entry", "old")
        )
        retractions = old_counts.selectExpr(
            "state", *(f"-{name}" for name in COUNT_COLUMNS)
        )
        self._upsert(
            new_counts.union(retractions), _STATE_COUNTS_SCHEMA, previous_path, path
        )

    def start(self, comments: DataFrame) -> list[StreamingQuery]:
        return [self._publish_batches(comments, "states", self._write)]

    def result(self) -> DataFrame:
        """Return the current comment count and sentiment rates for each state with comments."""
        return self._report("states", _STATE_COUNTS_SCHEMA)
