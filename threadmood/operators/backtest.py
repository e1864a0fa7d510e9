"""Expanding-window backtest: evaluate each month with a model trained on all earlier months."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from threadmood.execution import run_concurrently, expand_copies, materialize
from threadmood.functions import dates
from threadmood.model import TARGET_NAMES, TARGETS, stack_targets
from threadmood.operators.evaluation import holdout_outcomes
from threadmood.operators.examples import HELD_OUT, Examples, counted_examples
from threadmood.operators.features import featurize
from threadmood.operators.filters import exclude_dates
from threadmood.operators.grouping import aggregate
from threadmood.operators.roc import roc_auc, roc_points
from threadmood.operators.scoring import score_comments
from threadmood.operators.training import NO_VALIDATION, train_model
from threadmood.sources.constants import create_dataframe

_TRAIN_FOLD = 0

_RESULT_SCHEMA = (
    "target string, month string, n_train bigint, n_terms bigint, n_test bigint, n_ones bigint,"
    " n_flagged bigint, auc double"
)


def _examples_for_month(
    rows: DataFrame, cells: list[tuple], month: str, include_holdout: bool
) -> Examples:
    """Return rows before ``month`` as one training fold, optionally with ``month`` as the holdout."""
    fold_expr = f"if(month = '{month}', {HELD_OUT}, {_TRAIN_FOLD})"
    window_df = rows.where(f"month {'<=' if include_holdout else '<'} '{month}'")
    sizes = Counter()
    for cell_month, target, label, count in cells:
        if cell_month < month or cell_month == month and include_holdout:
            sizes[
                target, HELD_OUT if cell_month == month else _TRAIN_FOLD, label
            ] += count
    with_folds = window_df.selectExpr(
        "*", *(f"{fold_expr} AS {target.fold}" for target in TARGETS)
    )
    return Examples(with_folds, sizes, (_TRAIN_FOLD,))


def _evaluate_month(
    rows: DataFrame, cells: list[tuple], month: str, n_months: int
) -> list[tuple]:
    settings = replace(NO_VALIDATION, feature_sets=n_months)
    training = train_model(
        featurize(_examples_for_month(rows, cells, month, False)), settings
    )
    examples = _examples_for_month(rows, cells, month, True)
    test_examples = Examples(
        examples.rows.where(f"month = '{month}'"),
        examples.sizes,
        examples.training_folds,
    )
    points = roc_points(holdout_outcomes(test_examples, training.model))
    auc_by_target = dict(roc_auc(points).select("target", "auc").collect())
    flagged_counts = (
        score_comments(test_examples.rows, training.model)
        .groupBy()
        .sum("pos", "neg")
        .first()
    )
    result = []
    for target, n_flagged in zip(TARGETS, flagged_counts):
        train_sizes, test_sizes = (
            examples.class_sizes(target, [fold]) for fold in (_TRAIN_FOLD, HELD_OUT)
        )
        counts = (
            sum(train_sizes),
            training.features.n_features,
            sum(test_sizes),
            test_sizes[1],
        )
        metrics = n_flagged if all(train_sizes) else None, auc_by_target[target.name]
        result.append((target.name, month, *counts, *metrics))
    return result


def backtest_by_month(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate each target on each UTC month after the first, training on earlier labeled rows.

    No data from the test month or later leaks into the vocabulary or weights. Rows without a valid
    date are dropped. ``n_flagged`` and ``auc`` are null if the training rows are missing a class,
    and ``auc`` is also null if the test month is.
    """
    counted_df = counted_examples(
        comments, labels, f"{dates.epoch_date('created_utc')} AS date"
    )
    dated_df = exclude_dates(counted_df).selectExpr(
        "id", "body", *TARGET_NAMES, "left(string(date), 7) AS month", "copies"
    )
    rows = materialize(expand_copies(dated_df).drop("copy_no"))
    target_labels = rows.selectExpr(
        "month", stack_targets(lambda target: {"label": target.name})
    )
    label_counts = aggregate(
        target_labels, ["month", "target", "label"], n="count(*)"
    ).collect()
    test_months = sorted({month for month, *_ in label_counts})[1:]
    monthly_results = run_concurrently(
        rows.sparkSession,
        [
            partial(_evaluate_month, rows, label_counts, m, len(test_months))
            for m in test_months
        ],
    )
    return create_dataframe(
        rows.sparkSession, chain.from_iterable(monthly_results), _RESULT_SCHEMA
    )
