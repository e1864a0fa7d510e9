"""Test job configuration, legacy rules, saved training metadata and backtesting."""

from collections import Counter
from dataclasses import replace

import pytest

from tests.support import bag, create_bodies_df, comment, write_archive
from threadmood import cli
from threadmood.functions.dates import DAY, HOUR
from threadmood.jobs.config import LEGACY_RULES, JobConfig
from threadmood.jobs.sentiment import run_sentiment_job
from threadmood.model import POSITIVE
from threadmood.operators.scoring import score_comments
from threadmood.plans import learning, runs
from threadmood.sources.models import describe_saved_model, load_model

JAN_1 = 1_514_764_800

# One-word comments are positive, but none of their words is frequent enough for the vocabulary.
LABELED_TEMPLATES = [("word{}", "1"), ("that was bad", "-1"), ("not much here", "0")]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    comments, labels = [], []
    for i in range(120):
        template, label = LABELED_TEMPLATES[i % 3]
        flair = "Abroad" if i % 2 else "District of Columbia"
        created_utc = JAN_1 + i // 60 * 31 * DAY + HOUR
        fields = {"author_flair_text": flair, "created_utc": created_utc}
        comments.append(comment(str(i), template.format(i), **fields))
        labels.append({"input_id": str(i), "sentiment": label})
    tables = {"forum_comments": comments, "comment_labels": labels}
    stories = [{"id": "s", "title": "A"}] * 2
    return write_archive(
        tmp_path_factory.mktemp("forum"), forum_submissions=stories, **tables
    )


def report(reports_df, report_name):
    return dict(
        reports_df.where(f"report = '{report_name}'")
        .select("report_key", "n_comments")
        .collect()
    )


def test_region_and_time_zone_settings_apply_to_reports(spark, folder):
    result_df = runs.configured_sentiment_job(spark, folder)
    assert report(result_df, "state") == {"Abroad": 120}
    assert report(result_df, "day") == {"2017-12-31": 120, "2018-01-31": 120}
    assert bag(result_df.select("n_terms", "auc_positive", "auc_negative")).keys() == {
        (10, 1, 1)
    }


def test_legacy_rules_apply_to_training_scoring_and_reports(spark, folder, tmp_path):
    run = run_sentiment_job(
        spark, folder, str(tmp_path), config=JobConfig(rules=LEGACY_RULES)
    )
    # The 40 bodies containing an "s" are filtered out. Each remaining comment is scored twice
    # (its story is duplicated) and fans out to four joined rows.
    assert report(run.summary().where("n_terms = 11"), "total") == {"A": 320}
    last_roc_point = run.curves.where(
        "target = 'positive' AND tpr = 1 AND fpr = 1"
    ).first()
    assert last_roc_point.tp > last_roc_point.fp

    model = load_model(spark, f"{tmp_path}/model")
    weight = model.terms.where("term = ''").first().pos_weight
    assert weight > 0
    bodies_df = create_bodies_df(spark, ["new", "", "new. words", "new words", None])
    for max_lookup_terms in 1, 100:
        scored_rows = score_comments(
            bodies_df, replace(model, max_lookup_terms=max_lookup_terms)
        ).collect()
        weight_sums = {
            row.body: row.pos_margin - model.intercepts[POSITIVE] for row in scored_rows
        }
        expected = {
            "new": weight,
            "": weight,
            "new. words": weight,
            "new words": 0,
            None: 0,
        }
        assert weight_sums == pytest.approx(expected)


def test_cli_settings_are_saved_with_model(spark, folder, tmp_path):
    model_path = str(tmp_path / "model")
    options = "--thresholds 0.6 0.7 --folds 2 --train-share 1 --penalties 0.5 --min-term-rows 1"
    assert cli.main(["train", folder, model_path, *options.split()]) == 0
    assert describe_saved_model(spark, model_path).collect() == [
        ("positive", 0.5, 10, 2, 0.6, 120, 50, 120, 1.0),
        ("negative", 0.5, 10, 2, 0.7, 120, 50, 120, 1.0),
    ]


def test_training_query_returns_same_weights_as_saved_model(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(learning, "new_workspace", lambda *_: str(tmp_path))
    weights_df = learning.train_sentiment_models(spark, folder).where(
        "target = 'positive'"
    )
    saved_model = load_model(spark, str(tmp_path))
    intercept = Counter([("(intercept)", saved_model.intercepts[POSITIVE])])
    saved_weights = bag(saved_model.terms.select("term", "pos_weight")) + intercept
    assert bag(weights_df.select("term", "weight")) == saved_weights


def test_describe_model_trained_without_labels(spark, empty_archive):
    assert sorted(learning.describe_saved_model(spark, empty_archive).collect()) == [
        ("negative", 1.0, 10, 5, 0.25, 0, 0, 0, None, True),
        ("positive", 1.0, 10, 5, 0.2, 0, 0, 0, None, True),
    ]


def test_backtest_excludes_test_month_from_training(spark, tmp_path):
    examples_by_day = {
        0: [("good", "1"), ("plain", "0")] * 5,
        31: [("good", "0"), ("plain", "1"), ("bad", "-1")] * 5,
        59: [("bad", "-1")] * 2,
        364: [("good", "1")],
        None: [("good", "1")],
    }
    rows = [
        (day, *example) for day in examples_by_day for example in examples_by_day[day]
    ]
    comments = [
        comment(str(i), body, created_utc=None if day is None else JAN_1 + day * DAY)
        for i, (day, body, _) in enumerate(rows)
    ]
    labels = [{"input_id": str(i), "sentiment": row[2]} for i, row in enumerate(rows)]
    archive_dir = write_archive(
        tmp_path, forum_comments=comments, comment_labels=labels
    )
    assert sorted(learning.backtest_by_month(spark, archive_dir).collect()) == [
        ("negative", "2018-02", 10, 2, 15, 5, None, None),
        ("negative", "2018-03", 25, 3, 2, 2, 2, None),
        ("positive", "2018-02", 10, 2, 15, 5, 15, 0.0),
        ("positive", "2018-03", 25, 3, 2, 0, 2, None),
    ]


@pytest.mark.parametrize(
    "wrong", [{"folds": 1}, {"thresholds": (0.5,)}, {"penalties": ()}]
)
def test_invalid_config_raises_value_error(wrong):
    with pytest.raises(ValueError):
        JobConfig(**wrong)
