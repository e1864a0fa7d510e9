"""Test the readers and tokenizer on synthetic adversarial input, some deliberately corrupted."""

from tests.support import comment, create_dump_lines_df, write_archive
from threadmood.jobs.resumable import ReportingRun
from threadmood.plans import cleaning, learning, reports, scoring
from threadmood.sources import dumps, schemas
from threadmood.sources.archive import Archive
from threadmood.sources.labels import scan_labels_csv


def parse_and_collect(spark, *lines):
    parsed_df = dumps.parse_json_lines(
        create_dump_lines_df(spark, *lines), schemas.COMMENTS_SCHEMA
    )
    return parsed_df.orderBy("line_id").collect()


def test_rejects_json_injection_and_malformed_numbers(spark):
    lines = [
        '],"items":[{"id":"c","body":"x"}',
        '{"id":"a"}],"items":[{"id":"b"}',
        "{1e400:1}",
    ]
    lines += [
        '{"id":"a","body":012345678901234567890.5}',
        '{"id":"a","body":1.2.34567890123456789}',
    ]
    assert all(row.fault and row.id is None for row in parse_and_collect(spark, *lines))


def test_numbers_in_string_fields_preserve_precision(spark):
    expected_bodies = {
        "12345678901234567890.5": "12345678901234567890.5",
        '{"a": [-1e400 , 2.5], "b": "\\":1e400]"}': '{"a":[-1e400,2.5],"b":"\\":1e400]"}',
    }
    lines = (
        f'{{"id":"a","body":{body},"score":9223372036854775807}}'
        for body in expected_bodies
    )
    rows = parse_and_collect(spark, *lines)
    assert [(row.body, row.score) for row in rows] == [
        (b, 2**63 - 1) for b in expected_bodies.values()
    ]


def test_labels_csv_preserves_nul_before_quote(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_text('Input.id,sentiment\n"a\0""b",1\n')
    assert scan_labels_csv(spark, str(path)).collect() == [('a\0"b', "1")]


def test_jobs_tokenize_recent_unicode_letter_consistently(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path,
        forum_comments=[comment("a", "not \U00031350 good")],
        forum_submissions=[{"id": "s"}],
        comment_labels=[{"input_id": "a", "sentiment": "-1"}] * 5,
        model_terms=[{"term": "not_good", "pos_weight": 0.0, "neg_weight": 3.0}],
    )
    sanitized_row = cleaning.sanitize_comments(spark, archive_dir).first()
    terms = sorted(f"{sanitized_row.unigrams} {sanitized_row.bigrams}".split())
    assert (
        learning.vectorize_comments(spark, archive_dir).first().features.split()
        == terms
    )
    expected_flag = int("not_good" in terms)
    assert scoring.score_comments(spark, archive_dir).first().neg == expected_flag
    resumable_reports_df = ReportingRun(
        Archive(spark, archive_dir), str(tmp_path / "run")
    ).reports()
    for reports_df in reports.publish_reports(spark, archive_dir), resumable_reports_df:
        assert {row.negative for row in reports_df.collect()} == {100 * expected_flag}
