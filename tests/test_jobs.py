import bz2
import json
from pathlib import Path

import pytest

from tests.support import (
    WORD_WEIGHTS,
    bag,
    comment,
    create_dump_lines_df,
    table,
    write_archive,
)
from threadmood.jobs import deliveries, publishing, resumable
from threadmood.jobs.refresh import IncrementalReports
from threadmood.jobs.resumable import ReportingRun
from threadmood.jobs.validation import validate_inputs
from threadmood.operators.rates import six_reports
from threadmood.operators.versions import COMMENT
from threadmood.plans import upkeep
from threadmood.plans.scoring import scored_archive
from threadmood.sources import schemas
from threadmood.sources.archive import Archive
from threadmood.sources.reports import read_report, read_reports


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application crash."""


def stop(*_):
    raise SimulatedCrash


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.fixture
def forum(tmp_path):
    return write_archive(
        tmp_path / "forum",
        forum_comments=[
            comment("kept", "good", retrieved_on=5, created_utc=86_400),
            comment("edited", "good", retrieved_on=5, created_utc=0),
            comment("retracted", "bad", retrieved_on=5),
            comment("orphan", "bad", "late", retrieved_on=5),
        ],
        forum_submissions=[{"id": "s", "title": "Old", "retrieved_on": 5}],
        model_terms=WORD_WEIGHTS,
    )


@pytest.fixture
def dump(tmp_path):
    """Write a synthetic two-file dump that includes a deliberately truncated line."""
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    record = json.dumps(comment("a", "Good, I dont mind"))
    (dump_dir / "0.json").write_text(f'{record}\n{{"id": "cut\n{{"body": "no id"}}\n')
    (dump_dir / "1.json.bz2").write_bytes(
        bz2.compress(f'{record}\n\n{{"id": "bare"}}\n'.encode())
    )
    return str(dump_dir)


def test_ingestion_accounts_for_every_line_and_is_idempotent(spark, dump, tmp_path):
    for _ in range(2):
        comments_table = deliveries.ingest_dump(
            spark, dump, str(tmp_path / "forum_comments"), COMMENT
        )
        assert sorted(row.id for row in comments_table.rows().collect()) == [
            "a",
            "a",
            "bare",
        ]
    rejected_rows = comments_table.rejected().collect()
    assert {
        (Path(row.file_name).name, row.raw_line, row.reason) for row in rejected_rows
    } == {
        ("0.json", '{"id": "cut', "malformed"),
        ("0.json", '{"body": "no id"}', "missing_id"),
        ("1.json.bz2", "", "blank"),
    }
    assert bag(Archive(spark, str(tmp_path)).comments) == bag(comments_table.rows())


def test_empty_dump_produces_empty_table(spark, tmp_path):
    (tmp_path / "0.json").touch()
    comments_table = deliveries.ingest_dump(
        spark, str(tmp_path / "0.json"), str(tmp_path / "out"), COMMENT
    )
    assert comments_table.rows().isEmpty() and comments_table.rejected().isEmpty()


def test_sanitize_dump_counts_unreadable_lines(spark, dump):
    sanitized = deliveries.sanitize_dump(spark, dump)
    assert sanitized.n_unreadable == 2
    expected = {("a", "i_don't don't_mind"): 2, (None, "no_i'd"): 1}
    assert bag(sanitized.records.select("id", "bigrams")) == expected


@pytest.mark.parametrize("damage", ["not compressed", "cut short"])
def test_corrupt_file_raises_instead_of_reading_as_empty(spark, tmp_path, damage):
    # Write a synthetic, deliberately corrupted file.
    payload = json.dumps(comment("a")).encode()
    path = tmp_path / "a dump.json.bz2"
    path.write_bytes(
        payload if damage == "not compressed" else bz2.compress(payload)[:40]
    )
    with pytest.raises(OSError, match="cannot read dump.*dump.json.bz2"):
        deliveries.sanitize_dump(spark, str(path))


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    rows = [
        comment(key, retrieved_on=timestamp)
        for key, timestamp in (("a", 2), ("b", 2), ("b", 1))
    ]
    target_table = deliveries.bootstrap_table(
        table(spark, schemas.COMMENTS_SCHEMA, rows), str(tmp_path), COMMENT
    )
    rows_before = bag(target_table.rows())
    lines_df = create_dump_lines_df(
        spark,
        comment("a", "[deleted]", retrieved_on=3),
        comment("b", "stale", retrieved_on=1),
        comment("c"),
        "not json",
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("threadmood.sources.storage.create_marker", stop)
        deliveries.merge_dump(lines_df, target_table, COMMENT)
    assert bag(target_table.rows()) == rows_before

    merged_df = deliveries.merge_dump(lines_df, target_table, COMMENT)
    assert sorted(merged_df.select("id", "body", "action").collect()) == [
        ("a", "[deleted]", "updated"),
        ("b", "fine", "unchanged"),
        ("c", "fine", "inserted"),
    ]
    assert [row.raw_line for row in target_table.rejected().collect()] == ["not json"]
    rerun_df = deliveries.merge_dump(lines_df, target_table, COMMENT)
    assert bag(rerun_df.select("action")) == {("unchanged",): 3}
    assert bag(target_table.rows()) == bag(merged_df.drop("action"))


def test_publish_writes_one_csv_per_report(spark, forum, tmp_path):
    output_dir = tmp_path / "reports"
    publishing.publish_reports(scored_archive(spark, forum), str(output_dir))
    report_lines = {}
    for report_dir in output_dir.iterdir():
        (part_file,) = report_dir.glob("*.csv")
        report_lines[report_dir.name] = part_file.read_text().splitlines()
    assert {
        name: lines[0].removesuffix(",Positive,Negative")
        for name, lines in report_lines.items()
    } == {
        "total.csv": "title",
        "day.csv": "date",
        "state.csv": "state",
        "comment_score.csv": "comment_score",
        "story_score.csv": "submission_score",
        "gilded.csv": "gilded",
    }
    assert report_lines["day.csv"][1:] == [
        ",0.0,100.0",
        "1970-01-01,100.0,0.0",
        "1970-01-02,100.0,0.0",
    ]


def test_publish_writes_nothing_if_any_report_exists(spark, forum, tmp_path):
    (tmp_path / "reports" / "gilded.csv").mkdir(parents=True)
    mtimes_before = get_file_mtimes(tmp_path / "reports")
    with pytest.raises(FileExistsError, match="gilded.csv"):
        publishing.publish_reports(
            scored_archive(spark, forum), str(tmp_path / "reports")
        )
    assert get_file_mtimes(tmp_path / "reports") == mtimes_before


def test_run_resumes_after_crash_in_any_stage(spark, forum, tmp_path, monkeypatch):
    run = ReportingRun(Archive(spark, forum), str(tmp_path / "run"))
    stages = {
        "enrich_comments": run.enriched,
        "score_comments": run.scored,
        "six_reports": run.reports,
    }
    for transform_name, run_stage in stages.items():
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr("threadmood.sources.storage.create_marker", stop)
            run.reports()
        run_stage()
        # Make any later recomputation of this stage fail.
        monkeypatch.setattr(resumable, transform_name, stop)

    completed_mtimes = get_file_mtimes(tmp_path / "run")
    expected_df = six_reports(scored_archive(spark, forum))
    assert bag(run.reports()) == bag(expected_df)
    assert bag(read_reports(spark, run.report_folder())) == bag(
        expected_df.drop("n_comments")
    )
    assert get_file_mtimes(tmp_path / "run") == completed_mtimes
    with pytest.raises(FileExistsError, match="holds a run on"):
        ReportingRun(Archive(spark, forum, "another-model"), run.folder).reports()


def test_incremental_refresh_scores_only_incoming_changes(spark, forum, tmp_path):
    IncrementalReports(Archive(spark, forum), str(tmp_path / "live")).build()

    # Swap the model weights so that any rescored comment is detectable by its flipped flags.
    swapped_weights = [
        {**row, "term": term} for row, term in zip(WORD_WEIGHTS, ("bad", "good"))
    ]
    swapped_archive_dir = write_archive(tmp_path / "later", model_terms=swapped_weights)
    incremental = IncrementalReports(
        Archive(spark, swapped_archive_dir), str(tmp_path / "live")
    )
    comments_df = create_dump_lines_df(
        spark,
        comment("kept", "stale", retrieved_on=4),
        comment("edited", "good good", retrieved_on=7),
        comment("retracted", "bad /s", retrieved_on=7),
        comment("new", "bad"),
    )
    stories_df = create_dump_lines_df(
        spark, {"id": "s", "title": "New", "retrieved_on": 7}, {"id": "late"}
    )
    expected = [
        ("edited", "New", 0, 1),
        ("kept", "New", 1, 0),
        ("new", "New", 1, 0),
        ("orphan", None, 0, 1),
    ]

    stale_edit_df = create_dump_lines_df(spark, comment("edited", "so", retrieved_on=6))
    for batch_df in (comments_df, comments_df.union(stale_edit_df), stale_edit_df):
        incremental.apply(batch_df, stories_df)
        assert (
            sorted(incremental.scored().select("id", "title", "pos", "neg").collect())
            == expected
        )
    title_report_df = read_report(spark, incremental.snapshots.current(), "total")
    assert set(title_report_df.collect()) == {("New", 200 / 3, 100 / 3), (None, 0, 100)}


def test_incremental_refresh_writes_only_changed_rows(spark, tmp_path, shuffled_joins):
    archive_dir = write_archive(
        tmp_path / "forum",
        forum_comments=[comment(str(i), "good", str(i // 2)) for i in range(200)],
        forum_submissions=[{"id": str(i), "title": "Old"} for i in range(100)],
        model_terms=WORD_WEIGHTS,
    )
    incremental = IncrementalReports(
        Archive(spark, archive_dir), str(tmp_path / "live"), max_stage_parts=2
    )

    def apply_batch(comments, stories):
        incremental.apply(
            create_dump_lines_df(spark, *comments),
            create_dump_lines_df(spark, *stories),
        )
        changelog_df = spark.read.parquet(f"{incremental.snapshots.current()}/entries")
        assert bag(incremental.reports()) == bag(six_reports(incremental.scored()))
        return sorted(changelog_df.select("id", "sign", "title", "pos").collect())

    assert apply_batch(
        [comment("9", "bad", "0", score=1)], [{"id": "0", "title": "Renamed"}]
    ) == [
        *(
            (key, sign, title, 1)
            for key in "01"
            for sign, title in ((-1, "Old"), (1, "Renamed"))
        ),
        ("9", -1, "Old", 1),
        ("9", 1, "Renamed", 0),
    ]
    assert apply_batch([comment("9", "bad /s", "0", score=1)], []) == [
        ("9", -1, "Renamed", 0)
    ]
    assert (
        spark.read.parquet(f"{incremental.snapshots.current()}/scored").count() == 199
    )
    assert len(apply_batch([], [{"id": "0", "title": "Old", "retrieved_on": 1}])) == 4
    assert incremental.reports().where("report = 'total'").collect() == [
        ("total", "Old", 199, 100, 0)
    ]


def test_incremental_refresh_applies_batch_already_merged_into_archive(
    spark, forum, tmp_path
):
    IncrementalReports(Archive(spark, forum), str(tmp_path / "live")).build()
    lines_df = create_dump_lines_df(spark, comment("edited", "bad", retrieved_on=7))
    existing_df = Archive(spark, forum).comments
    deliveries.merge_dump(
        lines_df,
        deliveries.bootstrap_table(existing_df, f"{forum}/forum_comments", COMMENT),
        COMMENT,
    )
    incremental = IncrementalReports(Archive(spark, forum), str(tmp_path / "live"))
    incremental.apply(lines_df, create_dump_lines_df(spark))
    assert incremental.scored().where("id = 'edited'").select(
        "pos", "neg"
    ).collect() == [(0, 1)]


def test_validation_writes_invalid_rows_with_violated_rule(spark, forum, tmp_path):
    validate_inputs(Archive(spark, forum), str(tmp_path / "failures"))
    failures_df = spark.read.parquet(str(tmp_path / "failures" / "forum_comments"))
    assert failures_df.where("rule = 'orphan'").select("id", "body").collect() == [
        ("orphan", "bad")
    ]


def test_trial_run_reports_on_small_sample_of_corpus(spark, archive):
    report_sizes = (
        upkeep.sampled_trial_run(spark, archive)
        .groupBy("report")
        .sum("n_comments")
        .collect()
    )
    (sample_size,) = {size for report, size in report_sizes if report != "state"}
    assert 0 < sample_size < 0.2 * Archive(spark, archive).comments.count()
