"""Test queries against hand-computed results on a small archive.

"good" makes a comment positive and "bad" makes it negative. Six rows are scored: a, b, d, e, and
c twice, because its story is duplicated. The other four comments are filtered out, each for a
different reason.
"""

import math
from datetime import date

import pytest

from tests.support import WORD_WEIGHTS, comment, write_archive
from threadmood.cli import get_named_queries
from threadmood.functions.dates import DAY

QUERIES = get_named_queries()

JAN_30 = 1_517_270_400
HIGH = 1 / (1 + math.exp(-1))
LOW = 1 / (1 + math.exp(2))


def make_comment(comment_id, body, story_id, state, day_offset, score, **fields):
    created_utc = None if day_offset is None else JAN_30 + day_offset * DAY
    return comment(
        comment_id,
        body,
        story_id,
        author_flair_text=state,
        created_utc=created_utc,
        score=score,
        **fields,
    )


def labels(*pairs):
    return [{"input_id": pair[0], "sentiment": pair[1:]} for pair in pairs]


def association_row(factor, target, n_groups, chi_square):
    return factor, target, 5, n_groups, chi_square, math.sqrt(chi_square / 5)


def confusion_rows(target, active_threshold_pct, everything, only_high):
    """Yield the expected confusion matrix and metrics for each threshold.

    Thresholds up to 10% flag every row, those up to 70% flag only rows containing the target's
    word, and higher ones flag nothing.
    """
    for threshold_pct in range(5, 100, 5):
        tp, fp = (
            everything
            if threshold_pct <= 10
            else only_high if threshold_pct <= 70 else (0, 0)
        )
        counts = tp, fp, everything[0] - tp, everything[1] - fp
        precision = tp / (tp + fp) if tp + fp else None
        yield target, threshold_pct, *counts, precision, tp / everything[
            0
        ], threshold_pct == active_threshold_pct


def funnel_rows(mode, *counts):
    outcomes = "null_body", "quoted", "sarcasm", "orphan", "kept"
    return [(mode, outcome, n, 100 * n / 9) for outcome, n in zip(outcomes, counts)]


STORIES = [
    {"id": "s", "title": "A", "score": 10},
    *[{"id": "t", "title": "B", "score": 20}] * 2,
    {"id": "u"},
]
TABLES = {
    "forum_comments": [
        make_comment("a", "good", "s", "Ohio", 0, 1, gilded=0),
        make_comment("b", "bad", "s", "Ohio", 0, 2),
        make_comment("c", "good bad", "t", "Ohio", 2, 3),
        make_comment("d", "so so", "u", "Utah", 7, 3),
        make_comment("e", "good", "s", None, None, None),
        make_comment("q", "&gt; good", "s", "Ohio", 1, 1, retrieved_on=JAN_30),
        make_comment("x", "bad /s", "s", "Ohio", 3, 1),
        make_comment("n", None, "s", "Ohio", 4, 1),
        make_comment("o", "Good, good", "lost", "Ohio", 6, 1),
    ],
    "forum_submissions": STORIES,
    "comment_labels": labels("a1", "a1", "b-1", "b0", "c1", "d0", "e-1"),
    "model_terms": [
        *WORD_WEIGHTS,
        {"term": "unused", "pos_weight": 1.0, "neg_weight": -1.0},
    ],
    "state_shapes": [
        {"vertex_id": 1, "region": "ohio", "polygon_id": 1, "lon": -83.0, "lat": 40.0},
        {"vertex_id": 2, "region": "iowa", "polygon_id": 2, "lon": -93.0, "lat": 42.0},
    ],
}

EXPECTED = {
    "rater_agreement": [("positive", 2, 4, 1, 1), ("negative", 2, 4, 0.5, 0)],
    "calibration_table": [
        ("positive", 1, 3, LOW, 0),
        ("positive", 7, 4, HIGH, 3 / 4),
        ("negative", 1, 4, LOW, 1 / 4),
        ("negative", 7, 3, HIGH, 1 / 3),
    ],
    "state_rate_intervals": [
        *(
            ("Ohio", target, 4, 75, 30.0642, 95.4413)
            for target in ("positive", "negative")
        ),
        *(("Utah", target, 1, 0, 0, 79.3451) for target in ("positive", "negative")),
    ],
    "corrected_state_rates": [
        ("Ohio", "positive", 4, 75, (75 - 25) / (1 - 1 / 4)),
        ("Ohio", "negative", 4, 75, 100),
        ("Utah", "positive", 1, 0, 0),
        ("Utah", "negative", 1, 0, 0),
    ],
    "factor_association": [
        *(
            association_row("day", target, 3, 35 / 12)
            for target in ("positive", "negative")
        ),
        *(
            association_row("state", target, 2, 15 / 8)
            for target in ("positive", "negative")
        ),
        *(
            association_row("comment_score", target, 3, 20 / 9)
            for target in ("positive", "negative")
        ),
        association_row("story_score", "positive", 2, 5 / 6),
        association_row("story_score", "negative", 2, 20 / 9),
        *(("gilded", target, 1, 1, None, None) for target in ("positive", "negative")),
    ],
    "state_trends": [("Ohio", 4, 0, 1, 25, 25), ("Utah", 1, 0, 1, None, None)],
    "rolling_state_rates": [
        ("Ohio", date(2018, 1, 30), 2, 50, 50),
        ("Ohio", date(2018, 2, 1), 4, 75, 75),
        ("Utah", date(2018, 2, 6), 1, 0, 0),
    ],
    "state_month_totals": [
        ("Ohio", "2018-01", 2, 50, 50),
        ("Ohio", "2018-02", 2, 100, 100),
        ("Ohio", "all", 4, 75, 75),
        *(("Utah", month, 1, 0, 0) for month in ("2018-02", "all")),
        *(("other", month, 1, 100, 0) for month in ("unknown", "all")),
        ("all", "2018-01", 2, 50, 50),
        ("all", "2018-02", 3, 200 / 3, 200 / 3),
        ("all", "unknown", 1, 100, 0),
        ("all", "all", 6, 200 / 3, 50),
    ],
    "score_correlation": [
        ("comment_score", 3, -math.sqrt(3 / 28), math.sqrt(3 / 7)),
        ("submission_score", 2, 1, 1),
    ],
    "top_stories": [
        ("positive", 1, "B", 2, 100),
        ("positive", 2, "A", 3, 200 / 3),
        ("negative", 1, "B", 2, 100),
        ("negative", 2, "A", 3, 100 / 3),
    ],
    "top_phrases_by_flag": [
        ("positive", 1, 1, "good", 4, 0, 1),
        ("positive", 1, 2, "bad", 2, 1, 0),
        ("positive", 1, 3, "so", 0, 1, -1 / 2),
        ("positive", 2, 1, "good_bad", 2, 0, 1 / 2),
        ("positive", 2, 2, "so_so", 0, 1, -1 / 2),
        ("negative", 1, 1, "bad", 3, 0, 1),
        ("negative", 1, 2, "good", 2, 2, 0),
        ("negative", 1, 3, "so", 0, 1, -1 / 3),
        ("negative", 2, 1, "good_bad", 2, 0, 2 / 3),
        ("negative", 2, 2, "so_so", 0, 1, -1 / 3),
    ],
    "term_contributions": [("good", 4, 4, 0), ("bad", 3, 0, 3), ("unused", 0, 0, 0)],
    "vocabulary_coverage": [
        ("2018-01", 2, 2, 2, 100, 0),
        ("2018-02", 3, 8, 4, 50, 1),
        (None, 1, 1, 1, 100, 0),
    ],
    "ngram_counts": [(1, "good", 5, 6)],
    "tune_thresholds": [
        ("positive", HIGH, 6 / 7, 6, 200 / 3, 200 / 3),
        ("negative", LOW, 4 / 9, 6, 50, 100),
    ],
    "threshold_metrics": [
        *confusion_rows("positive", 20, everything=(3, 4), only_high=(3, 1)),
        *confusion_rows("negative", 25, everything=(2, 5), only_high=(1, 2)),
    ],
    "suspect_days": [
        (date(2018, 1, 31), "bad_clock", 1, 1),
        (date(2018, 2, 4), "missing", 0, 0),
    ],
    "filter_funnel": [
        *funnel_rows("marker", 1, 1, 1, 1, 5),
        *funnel_rows("literal", 1, 1, 2, 1, 4),
    ],
    "reports_as_written": [
        ("total", "A", 3, 200 / 3, 100 / 3),
        ("total", "B", 4, 100, 100),
        ("day", "2018-01-30", 2, 50, 50),
        ("day", "2018-02-01", 4, 100, 100),
        ("day", None, 1, 100, 0),
        ("state", "Ohio", 6, 500 / 6, 500 / 6),
        ("comment_score", "1", 1, 100, 0),
        ("comment_score", "2", 1, 0, 100),
        ("comment_score", "3", 4, 100, 100),
        ("comment_score", None, 1, 100, 0),
        ("story_score", "10", 3, 200 / 3, 100 / 3),
        ("story_score", "20", 4, 100, 100),
        ("gilded", "0", 1, 100, 0),
        ("gilded", None, 6, 500 / 6, 500 / 6),
    ],
    "join_predictions": [
        ("a", "Ohio", JAN_30, 0, "A", 1, 10, 1, 0),
        ("b", "Ohio", JAN_30, None, "A", 2, 10, 0, 1),
        *[("c", "Ohio", JAN_30 + 2 * DAY, None, "B", 3, 20, 1, 1)] * 4,
        ("d", "Utah", JAN_30 + 7 * DAY, None, None, 3, None, 0, 0),
        ("e", None, None, None, "A", None, 10, 1, 0),
    ],
}


def assert_rows(actual_df, expected):
    def normalize_rows(rows):
        def round_if_numeric(value):
            return round(value, 4) + 0.0 if isinstance(value, int | float) else value

        return sorted((tuple(map(round_if_numeric, row)) for row in rows), key=repr)

    assert normalize_rows(actual_df.collect()) == normalize_rows(expected)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_rows(QUERIES[name](spark, folder), EXPECTED[name])


def test_state_map_vertices(spark, folder):
    vertices_df = QUERIES["state_map_vertices"](spark, folder)
    rates_df = vertices_df.select("vertex_id", "positive", "negative", "difference")
    assert_rows(rates_df, [(1, 75, 75, 0), (2, None, None, None)])


def test_vectorize_comments(spark, tmp_path):
    bodies = {
        "a": "very good",
        "b": "rare",
        "c": "Good! Very, very good rare",
        "d": None,
    }
    comments = [comment(comment_id, body) for comment_id, body in bodies.items()]
    label_rows = labels(*["a1"] * 5, *["b0"] * 4)
    archive_dir = write_archive(
        tmp_path, forum_comments=comments, comment_labels=label_rows
    )
    all_features = "good very very_good", 3
    expected = [("a", *all_features), ("b", "", 0), ("c", *all_features), ("d", "", 0)]
    assert_rows(QUERIES["vectorize_comments"](spark, archive_dir), expected)


def test_explain_daily_shifts(spark, tmp_path):
    comments_by_day = {
        0: [("good", "s"), ("so", "s")],
        7: [("bad", "t"), ("good", "s"), ("so", "u")],
        15: [("good", "s")],
    }
    rows = [
        make_comment("a", *fields, None, day, 0)
        for day in comments_by_day
        for fields in comments_by_day[day]
    ]
    archive_dir = write_archive(tmp_path, **TABLES | {"forum_comments": rows})
    contributions = [
        ("B", 2, 50, -75, -75, 1),
        ("A", 1, 50, -75, 12.5, 2),
        (None, 1, 50, -75, -12.5, 2),
    ]
    expected = [(date(2018, 2, 6), *contribution) for contribution in contributions]
    assert_rows(QUERIES["explain_daily_shifts"](spark, archive_dir), expected)
