"""Append-only streaming jobs: dump cleaning, comment scoring and the comment-story join."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadmood.execution import materialize
from threadmood.functions import dates, fields
from threadmood.operators.corpus import score_corpus
from threadmood.operators.text import SANITIZED_COLUMNS, sanitize_table
from threadmood.sources import dumps, schemas, storage
from threadmood.sources.schemas import LONG, TEXT
from threadmood.sources.tables import read_parquet
from threadmood.streaming.job import ScoringJob, StreamJob

_LINE_BASE_SCHEMA = schemas.columns(line_id=LONG, status=TEXT, id=TEXT)
CLEANED_LINES_SCHEMA = schemas.columns(
    *_LINE_BASE_SCHEMA, **dict.fromkeys(SANITIZED_COLUMNS, TEXT)
)
QUARANTINED_LINES_SCHEMA = schemas.columns(
    *_LINE_BASE_SCHEMA, file_name=TEXT, raw_line=TEXT
)
STORY_MATCHES_SCHEMA = schemas.columns(
    id=TEXT,
    submission_id=TEXT,
    title=TEXT,
    comment_score=LONG,
    story_score=LONG,
    wait_seconds=LONG,
)
ARRIVALS_SCHEMA = schemas.columns(side=TEXT, id=TEXT, retrieved_on=LONG)


class DumpCleaningJob(StreamJob):
    """Cleans incoming dump lines, routing each to the ``cleaned`` or ``quarantine`` table."""

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        status_expr = (
            "if(fault IS NOT NULL, 'malformed', if(body IS NULL, 'no_body', 'cleaned'))"
        )
        parsed = dumps.parse_json_lines(
            lines, schemas.COMMENT_BODIES_SCHEMA
        ).withColumn("status", F.expr(status_expr))
        cleaned = sanitize_table(parsed.where("status = 'cleaned'"))
        quarantined = parsed.where("status != 'cleaned'")
        return [
            self._append(cleaned.selectExpr(*CLEANED_LINES_SCHEMA.names), "cleaned"),
            self._append(
                quarantined.selectExpr(*QUARANTINED_LINES_SCHEMA.names), "quarantine"
            ),
        ]

    def result(self) -> DataFrame:
        """Return all processed lines with their ``status`` and, where available, cleaned text."""
        quarantined = self._appended("quarantine", _LINE_BASE_SCHEMA)
        cleaned = self._appended("cleaned", CLEANED_LINES_SCHEMA)
        return cleaned.unionByName(quarantined, allowMissingColumns=True)


class CommentScorer(ScoringJob):
    """Stateless job that classifies incoming comments and appends them to the ``scored`` table."""

    def start(self, comments: DataFrame) -> list[StreamingQuery]:
        def write_batch(
            batch_df: DataFrame, previous_path: str | None, path: str
        ) -> None:
            scored = score_corpus(batch_df, self.stories, self.model).pairs()
            scored.selectExpr(*schemas.CLASSIFIED_SCHEMA.names).write.parquet(path)

        return [self._publish_batches(comments, "scored", write_batch)]

    def result(self) -> DataFrame:
        """Return all rows scored so far."""
        return read_parquet(
            self.spark, self._batches("scored").history(), schemas.CLASSIFIED_SCHEMA
        )


@dataclass(frozen=True)
class CommentStoryJoinJob(StreamJob):
    """Stream-stream join of comments to stories retrieved within ``max_gap`` seconds of them.

    Each stream must arrive in ``retrieved_on`` order, with a tolerance of ``disorder`` seconds.
    Rows are evicted from state once the watermark rules out further matches. A row that arrives
    behind the watermark may have missed matches, so it is recorded in the ``late`` table.

    Hot keys (megathreads) cannot be known in advance, so the join is always salted: comments are
    spread over ``lanes`` salt values and each story is replicated to all of them. ``lanes`` must
    not change between runs that use the same job directory.
    """

    max_gap: int = 7 * dates.DAY
    disorder: int = dates.HOUR
    lanes: int = 16

    def _timed(self, stream: DataFrame, side: str, *columns: str) -> DataFrame:
        return (
            stream.where("retrieved_on IS NOT NULL")
            .selectExpr(
                *columns,
                f"retrieved_on AS {side}_fetched",
                f"{dates.event_time('retrieved_on')} AS {side}_time",
            )
            .withWatermark(f"{side}_time", f"{self.disorder + 1} seconds")
        )

    def start(
        self, comments: DataFrame, submissions: DataFrame
    ) -> list[StreamingQuery]:
        salted_comments = self._timed(
            comments,
            "comment",
            "id",
            "score AS comment_score",
            f"{fields.story_key('link_id')} AS answered_id",
            f"pmod(hash(id, spark_partition_id()), {self.lanes}) AS comment_lane",
        )
        salted_stories = self._timed(
            submissions, "story", "id AS submission_id", "title", "score AS story_score"
        ).selectExpr("*", f"explode(sequence(0, {self.lanes - 1})) AS story_lane")
        interval = f"INTERVAL {self.max_gap} SECONDS"
        delay = "try_subtract(story_fetched, comment_fetched)"
        # The event-time bounds let Spark evict state; the raw epoch seconds determine matches.
        join_condition = F.expr(
            "answered_id = submission_id AND comment_lane = story_lane"
            f" AND story_time >= comment_time - {interval} AND story_time <= comment_time + {interval}"
            f" AND {delay} >= {-self.max_gap} AND {delay} <= {self.max_gap}"
        )
        joined = salted_comments.join(salted_stories, join_condition).selectExpr(
            "*", f"greatest({delay}, 0) wait_seconds"
        )
        output = joined.selectExpr(*STORY_MATCHES_SCHEMA.names)
        for side, stream in ("comment", comments), ("story", submissions):
            arrivals = stream.selectExpr(f"'{side}' AS side", "id", "retrieved_on")
            output = output.unionByName(
                arrivals.dropna(subset="retrieved_on"), allowMissingColumns=True
            )
        return [self._publish_batches(output, "pairs", self._write, mode="append")]

    def _write(self, batch_df: DataFrame, previous_path: str | None, path: str) -> None:
        """Write a batch's matches and late rows, and update each side's maximum event time."""
        rows = materialize(batch_df)
        rows.where("side IS NULL").select(STORY_MATCHES_SCHEMA.names).write.parquet(
            f"{path}/pairs"
        )
        max_event_times = {"comment": 0, "story": 0}
        if previous_path:
            max_event_times = json.loads(
                storage.read_text(self.spark, f"{previous_path}/newest")
            )
        event_seconds = f"unix_seconds({dates.event_time('retrieved_on')})"
        arrivals = rows.where("side IS NOT NULL").select(ARRIVALS_SCHEMA.names)
        late = arrivals.where(
            f"{event_seconds} < {min(max_event_times.values()) - self.disorder}"
        )
        late.write.parquet(f"{path}/late")
        for side, batch_max in (
            arrivals.groupBy("side").agg(F.expr(f"max({event_seconds})")).collect()
        ):
            max_event_times[side] = max(max_event_times[side], batch_max)
        storage.write_text(self.spark, f"{path}/newest", json.dumps(max_event_times))

    def _gathered(self, name: str, schema: StructType) -> DataFrame:
        paths = [f"{snapshot}/{name}" for snapshot in self._batches("pairs").history()]
        return read_parquet(self.spark, paths, schema)

    def result(self) -> DataFrame:
        """Return all matches so far, with the seconds each comment waited for its story."""
        return self._gathered("pairs", STORY_MATCHES_SCHEMA)

    def late(self) -> DataFrame:
        """Return the ``side``, ``id`` and ``retrieved_on`` of rows that missed the watermark."""
        return self._gathered("late", ARRIVALS_SCHEMA)
