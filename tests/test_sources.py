import bz2
import csv
import random
from datetime import date
from types import SimpleNamespace

import pytest

from tests.support import bag, create_dump_lines_df, table, write_table
from threadmood.sources import dumps, reports, schemas, storage
from threadmood.sources.archive import Archive
from threadmood.sources.labels import project_labels, scan_labels_csv
from threadmood.sources.snapshots import SnapshotStore

# Synthetic lines, most deliberately invalid, mapped to their reject reason (None if valid).
REJECT_REASONS = {
    '{"id": "a"}': None,
    ' {"id": ""}\r': None,
    "": "blank",
    " \t": "blank",
    "null": "not_an_object",
    '[{"id": "a"}]': "not_an_object",
    "<html>": "not_an_object",
    '{"id": "a", "body": "cut': "malformed",
    '{"id": "a"} and more': "malformed",
    '{"id": "a"},{"id": "b"}': "malformed",
    '{"id": "a"}]}': "malformed",
    "{'id': 'a'}": "malformed",
    '{"id": "a", "unused": "\\x"}': "malformed",
    "{}": "missing_id",
    '{"ID": "a", "attachment": {"id": "b"}}': "missing_id",
}


def test_validate_lines_assigns_reject_reasons(spark):
    validated = dumps.validate_lines(
        create_dump_lines_df(spark, *REJECT_REASONS), schemas.COMMENTS_SCHEMA
    )
    assert dict(validated.select("raw_line", "reason").collect()) == REJECT_REASONS


def test_invalid_value_nulls_only_its_own_column(spark):
    lines = create_dump_lines_df(
        spark,
        {"id": 7, "body": {"a": [1, True]}, "score": "-12", "gilded": 2**63 - 1},
        {"id": "é\n", "body": "&amp;", "score": "1.2k", "gilded": 2**63},
        {"id": "c", "body": "", "score": 1.0, "gilded": True},
    )
    parsed = dumps.parse_json_lines(lines, schemas.COMMENTS_SCHEMA).select(
        "id", "body", "score", "gilded"
    )
    assert parsed.collect() == [
        ("7", '{"a":[1,true]}', -12, 2**63 - 1),
        ("é\n", "&amp;", None, None),
        ("c", "", None, None),
    ]


def test_uncompressed_and_bzip2_files_yield_same_records(spark, tmp_path):
    content = '{"id": "a",\r"body": "é"}\r\n\n{"id": "b"}'.encode()
    (tmp_path / "one.json").write_bytes(content)
    (tmp_path / "two.json.bz2").write_bytes(bz2.compress(content))
    records = dumps.scan_json_lines(spark, str(tmp_path), schemas.COMMENT_BODIES_SCHEMA)
    assert bag(records) == {("a", "é"): 2, ("b", None): 2}
    assert dumps.scan_lines(spark, str(tmp_path)).count() == 6


def test_report_csv_round_trips_special_characters(spark, tmp_path):
    rng = random.Random(0)
    alphabet = "\",\\\n\r\t aN#'\x00\ufeff é"
    random_titles = {
        "".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(9_000)
    }
    titles = [None, *sorted(random_titles)]
    rows = [{"title": title, "score": i} for i, title in enumerate(titles)]
    df = (
        table(spark, schemas.SUBMISSIONS_SCHEMA, rows)
        .select("title", "score")
        .repartition(3)
    )
    reports.write_report_csv(df, str(tmp_path / "out"), "title")

    reloaded = reports.read_report_csv(
        spark, str(tmp_path / "out"), "title string, score long"
    )
    assert bag(reloaded) == bag(df)
    (part_file,) = (tmp_path / "out").glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert [record[0] for record in csv.reader(csv_file)] == [
            "title",
            "",
            *titles[1:],
        ]


def test_multi_file_report_round_trips(spark, tmp_path):
    rows = [(None, 0.1), (date(1, 1, 1), 100 / 3), (date(9999, 12, 31), 1e-7)]
    schema = "date date, Positive double"
    path = str(tmp_path / "out")
    reports.write_report_csv(
        spark.createDataFrame(rows, schema), path, "date", single_file=False
    )
    assert set(reports.read_report_csv(spark, path, schema).collect()) == set(rows)


def test_label_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_bytes(
        b'note,stance,Input.id\r\n"a\r\nb","1,-1", c1 \r\n,"",\r\n,"a ""1""",#2\r\n'
    )
    raw_labels = scan_labels_csv(spark, str(path))
    rows = project_labels(raw_labels, label_col="stance").collect()
    assert rows == [(" c1 ", "1,-1"), (None, None), ("#2", 'a "1"')]
    with pytest.raises(schemas.SchemaError, match="sentiment .* is missing"):
        project_labels(raw_labels)


def test_schema_check_reports_all_mismatches(spark, tmp_path):
    invalid_schema = schemas.columns(
        id=schemas.LONG, title=schemas.TEXT, extra=schemas.TEXT
    )
    write_table(tmp_path / "forum_submissions.parquet", invalid_schema, [])
    with pytest.raises(
        schemas.SchemaError, match="id is bigint, expected string.*missing"
    ):
        Archive(spark, str(tmp_path)).check("forum_submissions")


def test_uncommitted_snapshot_is_never_current(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path / "table"))
    assert snapshots.latest() is None
    with snapshots.publish() as first:
        pass
    with pytest.raises(ZeroDivisionError), snapshots.publish() as aborted:
        spark.range(1).write.parquet(aborted)
        raise ZeroDivisionError
    assert snapshots.current() == first
    with snapshots.publish() as second:
        assert snapshots.current() == first
    assert snapshots.history() == [first, second] and snapshots.find(1) == second


def test_concurrent_publish_keeps_only_first_commit(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), snapshots.publish(), snapshots.publish() as committed:
        pass
    assert snapshots.history() == [committed]


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(settings):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(make_fake_session({}))
    session = make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.new_workspace(session, "x").startswith(
        "hdfs:///shared/threadmood/x-"
    )
