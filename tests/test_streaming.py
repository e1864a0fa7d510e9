"""Streaming job tests. Each batch is processed by a new run, which also exercises restarts."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    bag,
    comment,
    make_line_rows,
    table,
    create_word_model,
    write_table,
)
from threadmood.functions.dates import DAY, HOUR
from threadmood.model import MAX_VOCABULARY, SentimentModel
from threadmood.sources import schemas, storage
from threadmood.sources.tables import read_parquet_stream
from threadmood.streaming.appends import (
    CommentScorer,
    DumpCleaningJob,
    CommentStoryJoinJob,
)
from threadmood.streaming.rates import DailyRates, LatestStateRates, StoryHours

START = 1_000 * DAY
OPTIONS = {
    "trigger": {"availableNow": True},
    "settings": {"spark.sql.shuffle.partitions": "2"},
}


class StreamHarness:
    """Writes input batches for a streaming job and runs the job until they are processed."""

    def __init__(self, job, *input_schemas):
        self.job = job
        self.inputs = input_schemas
        self.deliveries = 0

    def deliver(self, *batches):
        self.deliveries += 1
        streams = []
        for index, (schema, rows) in enumerate(zip(self.inputs, batches)):
            input_dir = Path(self.job.folder) / f"input-{index}"
            write_table(input_dir / f"{self.deliveries}.parquet", schema, rows)
            streams.append(read_parquet_stream(self.job.spark, str(input_dir), schema))
        queries = self.job.start(*streams)
        for query in queries:
            assert query.awaitTermination(300)
        return queries[0].lastProgress


def create_comment_harness(spark, job_dir, job_type, **options):
    stories = table(
        spark,
        schemas.SUBMISSIONS_SCHEMA,
        [{"id": "s"}, {"id": "twice"}, {"id": "twice"}],
    )
    job = job_type(
        spark, str(job_dir), stories, create_word_model(spark), **OPTIONS, **options
    )
    return StreamHarness(job, schemas.COMMENTS_SCHEMA)


def run_with_injected_failure(monkeypatch, harness, rows, after_publishing):
    """Process rows in a run that fails just before or just after publishing the batch."""
    create_marker = storage.create_marker

    def failing_create_marker(spark, path):
        if after_publishing:
            create_marker(spark, path)
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(storage, "create_marker", failing_create_marker)
        harness.deliver(rows)


def test_every_line_is_cleaned_or_quarantined(spark, tmp_path):
    harness = StreamHarness(
        DumpCleaningJob(spark, str(tmp_path), **OPTIONS), schemas.DUMP_LINES_SCHEMA
    )
    harness.deliver(make_line_rows({"body": "Hi there"}, {"id": "a"}))
    harness.deliver(make_line_rows("", {"id": "b", "body": ""}, first_id=2))
    assert sorted(
        harness.job.result().select("line_id", "status", "id", "bigrams").collect()
    ) == [
        (0, "cleaned", None, "hi_there"),
        (1, "no_body", "a", None),
        (2, "malformed", None, None),
        (3, "cleaned", "b", ""),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") != "2"


def test_scored_rows_are_appended_exactly_once(spark, tmp_path):
    harness = create_comment_harness(spark, tmp_path, CommentScorer)
    harness.deliver([comment("a", "good"), comment("q", "&gt; good")])
    # Delete the commit log to replay the batch, simulating a crash right after the write.
    for commit_file in (tmp_path / "checkpoints/scored/commits").iterdir():
        commit_file.unlink()
    harness.deliver(
        [
            comment("a", "good"),
            comment("b", "bad", "twice"),
            comment("c", "bad", "lost"),
        ]
    )
    assert bag(harness.job.result().select("id", "pos", "neg")) == {
        ("a", 1, 0): 2,
        ("b", 0, 1): 2,
    }


@pytest.mark.parametrize("after_publishing", [False, True])
def test_daily_rates_count_late_comment_exactly_once(
    spark, tmp_path, monkeypatch, after_publishing
):
    harness = create_comment_harness(spark, tmp_path, DailyRates)
    harness.deliver(
        [comment("a", "good", created_utc=0), comment("b", created_utc=20_000 * DAY)]
    )
    run_with_injected_failure(
        monkeypatch, harness, [comment("c", "bad", created_utc=1)], after_publishing
    )
    harness.deliver([comment("d", "good")])
    assert harness.job.result().collect() == [
        (None, 1, 100, 0),
        (date(1970, 1, 1), 2, 50, 50),
        (date(2024, 10, 4), 1, 0, 0),
    ]


def test_hourly_rates_allow_one_day_of_lateness_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_comment(comment_id, body, offset, delay, story_id="s"):
        return comment(
            comment_id,
            body,
            story_id,
            created_utc=START + offset,
            retrieved_on=START + offset + delay,
        )

    harness = create_comment_harness(spark, tmp_path, StoryHours)
    harness.deliver(
        [
            make_comment("a", "good", 0, 0),
            make_comment("future", "bad", 900 * DAY, -900 * DAY),
        ]
    )
    harness.deliver([make_comment("b", "good", DAY, 0, "twice"), comment("undated")])
    harness.deliver(
        [
            make_comment("c", "bad", HOUR - 1, DAY),
            make_comment("late", "bad", HOUR, DAY + 1),
        ]
    )
    harness.deliver([make_comment("ahead", "so", 400 * DAY, 0)])
    harness.deliver([make_comment("d", "so", 9 * DAY, 0)])
    progress = harness.deliver([make_comment("e", "bad", 9 * DAY, 1)])

    assert sorted(harness.job.result().collect()) == [
        ("s", START, 2, 50, 50),
        ("s", START + 9 * DAY, 2, 0, 50),
        ("s", START + 400 * DAY, 1, 0, 0),
        ("twice", START + DAY, 2, 100, 0),
    ]
    assert sorted(row.id for row in harness.job.late().collect()) == [
        "future",
        "late",
        "undated",
    ]
    assert not progress.stateOperators


def test_superseded_version_is_retracted(spark, tmp_path, monkeypatch):
    def make_version(comment_id, body, state, retrieved_on, story_id="s"):
        return comment(
            comment_id,
            body,
            story_id,
            author_flair_text=state,
            retrieved_on=retrieved_on,
        )

    harness = create_comment_harness(
        spark, tmp_path, LatestStateRates, max_ledger_parts=2
    )
    originals = [
        make_version(comment_id, "good", "Ohio", 5)
        for comment_id in ("moves", "retracts")
    ]
    harness.deliver([*originals, make_version("stays", "bad", "Utah", 5, "twice")])
    assert sorted(harness.job.result().collect()) == [
        ("Ohio", 2, 100, 0),
        ("Utah", 1, 0, 100),
    ]

    edits = [
        make_version("moves", "bad", "Iowa", 6),
        make_version("retracts", "good /s", "Ohio", 6),
    ]
    run_with_injected_failure(monkeypatch, harness, edits, after_publishing=True)
    stale = [*originals, make_version("stays", "good", "Ohio", 4)]
    harness.deliver([*stale, make_version("moves", "good", "Utah", 7)])
    assert harness.job.result().collect() == [("Utah", 2, 50, 50)]

    harness.deliver([make_version("stays", "bad", "Narnia", 8)])
    assert harness.job.result().collect() == [("Utah", 1, 100, 0)]


def test_version_ties_are_broken_by_body_without_state_store(spark, tmp_path):
    def make_tied_version(comment_id, body, state="Ohio"):
        return comment(comment_id, body, author_flair_text=state, retrieved_on=5)

    harness = create_comment_harness(
        spark, tmp_path, LatestStateRates, max_ledger_parts=1
    )
    harness.deliver(
        [
            make_tied_version("x", "a good"),
            make_tied_version("y", "a good"),
            make_tied_version("z", "b good"),
        ]
    )
    # Version 2 of x leaves the counts unchanged, but version 3 must still be compared against it.
    harness.deliver(
        [
            make_tied_version("x", "c good"),
            make_tied_version("y", "b bad", "Utah"),
            make_tied_version("z", "c good /s"),
        ]
    )
    progress = harness.deliver(
        [
            make_tied_version("x", "b bad"),
            make_tied_version("y", "a good"),
            make_tied_version("z", "b good"),
        ]
    )
    assert sorted(harness.job.result().collect()) == [
        ("Ohio", 1, 100, 0),
        ("Utah", 1, 0, 100),
    ]
    assert not progress.stateOperators

    # Corrupt the stored bodies to verify that neither a duplicate nor a newer version reads them.
    for version_file in tmp_path.glob("states/*/versions/*.parquet"):
        version_file.write_bytes(b"unreadable")
    harness.deliver(
        [
            make_tied_version("x", "c good"),
            make_tied_version("y", "good") | {"retrieved_on": 6},
        ]
    )
    assert harness.job.result().collect() == [("Ohio", 2, 100, 0)]


def test_stream_stream_join_matches_in_either_order_within_one_week(spark, tmp_path):
    def retrieved_at(offset):
        return {"retrieved_on": START + offset}

    job = CommentStoryJoinJob(spark, str(tmp_path), lanes=3, **OPTIONS)
    harness = StreamHarness(job, schemas.COMMENTS_SCHEMA, schemas.SUBMISSIONS_SCHEMA)
    week = 7 * DAY
    early_comments = [
        comment("too early", **retrieved_at(-1)),
        comment("early", **retrieved_at(0)),
    ]
    harness.deliver([*early_comments, comment("never fetched")], [])
    harness.deliver(
        [comment("same", **retrieved_at(week))] * 2, [{"id": "s", **retrieved_at(week)}]
    )
    harness.deliver(
        [
            comment("last", **retrieved_at(2 * week)),
            comment("too late", **retrieved_at(2 * week + 1)),
        ],
        [{"id": "other", **retrieved_at(2 * week)}],
    )
    progress = harness.deliver([comment("unmatched", **retrieved_at(3 * week))], [])

    expected_waits = {("early", week): 1, ("same", 0): 2, ("last", 0): 1}
    assert bag(job.result().select("id", "wait_seconds")) == expected_waits
    assert progress.stateOperators[0].numRowsRemoved == 2
    assert job.late().count() == 0

    harness.deliver(
        [comment("behind", **retrieved_at(week))], [{"id": "old", **retrieved_at(0)}]
    )
    assert sorted(job.late().collect()) == [
        ("comment", "behind", START + week),
        ("story", "old", START),
    ]


@pytest.mark.parametrize(
    "job_type", [CommentScorer, DailyRates, StoryHours, LatestStateRates]
)
def test_model_too_large_for_lookup_table_gives_same_results(spark, tmp_path, job_type):
    small_model = create_word_model(spark)
    padding = spark.range(MAX_VOCABULARY - 1).selectExpr("string(id)", "0D", "0D")
    large_model = SentimentModel(small_model.terms.union(padding))
    assert large_model.lookup_table is None
    fields = {"author_flair_text": "Ohio", "created_utc": START, "retrieved_on": START}
    rows = [
        comment("a", "good \U00031350", **fields),
        comment("b", "good, bad", **fields),
    ]
    stories = table(spark, schemas.SUBMISSIONS_SCHEMA, [{"id": "s"}])
    results = []
    for name, model in ("small", small_model), ("large", large_model):
        job = job_type(spark, str(tmp_path / name), stories, model, **OPTIONS)
        StreamHarness(job, schemas.COMMENTS_SCHEMA).deliver(rows)
        results.append(bag(job.result()))
    assert results[0] and results[0] == results[1]
