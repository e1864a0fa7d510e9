"""Check that each query with a reference SQL statement returns exactly the same rows."""

from importlib.resources import files

import pytest

from tests.support import query_duckdb, assert_same_rows
from threadmood.cli import get_named_queries
from threadmood.plans import sql

QUERIES = get_named_queries()
EXACT_QUERIES = [
    name for name in QUERIES if files(sql).joinpath(f"{name}.sql").is_file()
]

# Queries that return rows even when the archive is empty.
NON_EMPTY_QUERIES = [
    "factor_association",
    "filter_funnel",
    "gilded_matrix",
    "plot_tables",
    "roc_auc",
    "roc_curve",
    "score_correlation",
    "threshold_metrics",
    "validate_inputs",
]

# Together, these queries cover every code path for tables too large to broadcast.
JOIN_QUERIES = [
    "explain_daily_shifts",
    "fit_vocabulary",
    "join_predictions",
    "rate_by_title",
    "refresh_reports",
    "reports_as_written",
    "term_contributions",
    "top_phrases_by_flag",
    "validate_inputs",
]


def check(spark, query_name, archive_dir):
    expected = query_duckdb(archive_dir, sql.statement(query_name))
    assert_same_rows(QUERIES[query_name](spark, archive_dir).toArrow(), expected)


def test_rate_by_day_is_sorted_by_date_with_nulls_first(spark, archive):
    first, *dates = [
        row.date for row in QUERIES["rate_by_day"](spark, archive).collect()
    ]
    assert first is None and dates == sorted(dates)
