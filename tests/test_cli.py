import csv
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import WORD_WEIGHTS, comment, write_archive, write_table
from threadmood.cli import main
from threadmood.sources import schemas
from threadmood.sources.reports import read_report, read_reports


def run(*args):
    return main([str(arg) for arg in args])


def write_dump(path, *records):
    path.write_text("\n".join(map(json.dumps, records)))
    return path


def test_run_then_publish_and_plot_with_trained_model(spark, archive, tmp_path):
    labels_path = tmp_path / "ratings.csv"
    with labels_path.open("w", newline="") as file:
        label_rows = pq.read_table(f"{archive}/comment_labels.parquet").to_pylist()
        csv.writer(file).writerows(
            [("Input.id", "stance"), *(row.values() for row in label_rows)]
        )
    run_dir = tmp_path / "job"
    publish_dir = tmp_path / "again"
    plots_dir = tmp_path / "plots"

    assert (
        run(
            "run", archive, run_dir, "--labels", labels_path, "--label-column", "stance"
        )
        == 0
    )
    auc_rows = spark.read.parquet(str(run_dir / "roc_auc")).collect()
    point_counts = Counter(
        row.target for row in spark.read.parquet(str(run_dir / "roc_curve")).collect()
    )
    assert {row.target: row.n_points + 1 for row in auc_rows} == point_counts
    assert all(0 <= row.auc <= 1 for row in auc_rows)

    assert (
        run("publish", archive, publish_dir, "--model", run_dir / "model", "--parts")
        == 0
    )
    run_rows, publish_rows = (
        set(read_reports(spark, str(path)).collect()) for path in (run_dir, publish_dir)
    )
    assert run_rows and run_rows == publish_rows

    assert run("plot", archive, run_dir, plots_dir, "--model", run_dir / "model") == 0
    expected_names = {"time", "map", "story_score", "comment_score", "gilded"}
    assert {path.name for path in plots_dir.iterdir()} == expected_names


def test_ingest_merge_and_query(spark, tmp_path):
    archive_dir = tmp_path / "forum"
    result_dir = tmp_path / "result"
    initial_dump = write_dump(
        tmp_path / "first.json", comment("a", "Old"), comment("b", "I dont")
    )
    update_dump = write_dump(
        tmp_path / "second.json", comment("a", "New", retrieved_on=1)
    )
    submissions_dump = write_dump(
        tmp_path / "stories.json", {"id": "s", "title": "Story"}
    )
    assert run("ingest", archive_dir, "comments", initial_dump) == 0
    assert run("ingest", archive_dir, "submissions", submissions_dump) == 0
    assert run("merge", archive_dir, "comments", update_dump) == 0
    sql = """
        SELECT title, sanitize(body) AS san
        FROM comments JOIN submissions s ON s.id = three(link_id)
    """
    assert run("sql", archive_dir, sql, "--save", result_dir) == 0
    rows = spark.read.parquet(str(result_dir)).collect()
    assert sorted(rows) == [("Story", "i don't i_don't"), ("Story", "new ")]


def test_publishes_reports_directly_from_dumps(spark, tmp_path, capsys):
    archive_dir = write_archive(tmp_path / "forum", model_terms=WORD_WEIGHTS)
    comments_dump = write_dump(
        tmp_path / "c.json", comment("a", "good"), comment("b", "so"), [], {}
    )
    submissions_dump = write_dump(tmp_path / "s.json", {"id": "s", "title": "Story"})
    assert (
        run(
            "publish-dumps",
            archive_dir,
            comments_dump,
            submissions_dump,
            tmp_path / "out",
        )
        == 0
    )
    assert "comments: 2 lines rejected" in capsys.readouterr().out
    assert read_report(spark, str(tmp_path / "out"), "total").collect() == [
        ("Story", 50, 0)
    ]


def test_stream_once_processes_available_files(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path, forum_submissions=[{"id": "s"}], model_terms=WORD_WEIGHTS
    )
    write_table(
        tmp_path / "incoming/comments/0.parquet",
        schemas.COMMENTS_SCHEMA,
        [comment("a", "bad")],
    )
    assert run("stream", archive_dir, "days", tmp_path / "out", "--once") == 0
    (report_path,) = tmp_path.glob("out/days/*/report")
    assert spark.read.parquet(str(report_path)).select(
        "positive", "negative"
    ).collect() == [(0, 100)]


@pytest.mark.parametrize(
    ("command", "message"),
    [(["clean"], "cannot read dump"), (["validate", "absent"], "not exist")],
)
def test_missing_input_reports_clear_error(spark, tmp_path, capsys, command, message):
    assert run(*command, tmp_path / "absent") == 1
    assert message in capsys.readouterr().err
