"""Classifier evaluation and threshold tuning on labeled comments.

*Outcomes* are tables of ``target``, ``margin`` and label counts (``ones`` and ``zeros``), from
which ``threadmood.operators.roc`` computes ROC curves.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from threadmood.execution import materialize, spread
from threadmood.functions.arithmetic import percent, probability, total
from threadmood.functions.syntax import double, literal, literals, explode_rows
from threadmood.model import (
    TARGET_NAMES,
    TARGETS,
    SentimentModel,
    Target,
    stack_targets,
)
from threadmood.operators.corpus import ScoredCorpus, sum_over_pairs
from threadmood.operators.examples import (
    HELD_OUT,
    Examples,
    counted_examples,
    labeled_comments,
    split_name_expr,
)
from threadmood.operators.grouping import aggregate, pad_missing_groups
from threadmood.operators.roc import merge_ties, roc_auc, roc_points
from threadmood.operators.scoring import add_margins, is_flagged

THRESHOLD_PERCENTS = tuple(range(5, 100, 5))


def _round_margin(margin: str) -> str:
    """Round a margin to six decimals so that floating-point summation order cannot break ties."""
    return f"round({margin}, 6)"


def labeled_outcomes(
    comments: DataFrame, labels: DataFrame, model: SentimentModel
) -> DataFrame:
    """Score all labeled comments and return their outcomes."""
    scored = add_margins(spread(counted_examples(comments, labels), comments), model)

    def target_columns(target: Target) -> dict[str, str]:
        ones = f"copies * {target.name}"
        return {"margin": target.margin, "ones": ones, "zeros": f"copies - {ones}"}

    return scored.selectExpr(stack_targets(target_columns))


def labeled_roc_points(
    comments: DataFrame, labels: DataFrame, model: SentimentModel
) -> DataFrame:
    """Compute ROC points over all labeled comments, with margins rounded to six decimals."""
    rounded_cols = ("target", f"{_round_margin('margin')} AS margin", "ones", "zeros")
    return roc_points(
        labeled_outcomes(comments, labels, model).selectExpr(*rounded_cols)
    )


def holdout_scores(examples: Examples, model: SentimentModel) -> DataFrame:
    """Return the label and split per target and example, with predictions for holdout rows."""

    def target_columns(target: Target) -> dict[str, str]:
        margin = f"if({target.fold} = {HELD_OUT}, {target.margin}, NULL)"
        return {
            "id": "id",
            "label": target.name,
            "split": split_name_expr(target),
            "margin": margin,
            "probability": probability(margin),
            "prediction": is_flagged(margin, model.thresholds[target]),
        }

    return add_margins(examples.rows, model).selectExpr(stack_targets(target_columns))


def holdout_outcomes(
    examples: Examples, model: SentimentModel, target_class: int = 1
) -> DataFrame:
    """Return holdout outcomes for targets that have both classes in the train and test splits.

    ``target_class=0`` ranks rows by the probability of label 0, which mirrors the ROC curve.
    """
    splits = (examples.training_folds, [HELD_OUT])
    valid_targets = [
        t.name for t in TARGETS if all(all(examples.class_sizes(t, s)) for s in splits)
    ]
    holdout = holdout_scores(examples, model).where("split = 'test'")
    return holdout.where(holdout["target"].isin(valid_targets)).selectExpr(
        "target",
        f"{1 if target_class else -1} * margin AS margin",
        f"int(label = {target_class}) AS ones",
        f"int(label != {target_class}) AS zeros",
    )


def _bin_edges(quantiles: Sequence[float]) -> list[float]:
    """Build bin edges from quantiles. A margin that spans multiple quantiles gets its own bin."""
    repeated = (margin for margin, count in Counter(quantiles).items() if count > 1)
    edges = {*quantiles, *(math.nextafter(margin, math.inf) for margin in repeated)}
    return [-math.inf, *sorted(edges or [0.0]), math.inf]


def approx_roc_auc(
    comments: DataFrame, labels: DataFrame, model: SentimentModel, bins: int = 1_000
) -> DataFrame:
    """Approximate ROC AUC using at most ``bins`` quantile bins, without sorting the margins.

    Only pairs within the same bin can be misranked, so the error is at most about 1 / bins.
    """
    margin_cols = [target.margin for target in TARGETS]
    scored = add_margins(labeled_comments(comments, labels), model)
    rounded_cols = (f"{_round_margin(col)} AS {col}" for col in margin_cols)
    rounded = materialize(scored.selectExpr(*TARGET_NAMES, *rounded_cols))
    percentiles = f"array({', '.join(f'{step / bins}D' for step in range(1, bins))})"
    (quantiles,) = rounded.selectExpr(
        *(
            f"percentile_approx({col}, {percentiles}, {5 * bins}) AS {col}"
            for col in margin_cols
        )
    ).collect()
    binned = Bucketizer(
        splitsArray=[_bin_edges(values or []) for values in quantiles],
        inputCols=margin_cols,
        outputCols=[f"{target.flag}_bin" for target in TARGETS],
    ).transform(rounded)
    outcomes = binned.selectExpr(
        stack_targets(
            lambda t: {
                "margin": f"{t.flag}_bin",
                "ones": t.name,
                "zeros": f"1 - {t.name}",
            }
        )
    )
    tp = "sum(ones) OVER (PARTITION BY target ORDER BY margin DESC) AS tp"
    return roc_auc(merge_ties(outcomes).selectExpr("*", tp)).selectExpr(
        "target", "n_ones + n_zeros AS n_rows", "int(n_points) AS n_bins", "auc"
    )


def threshold_metrics(
    outcomes: DataFrame,
    model: SentimentModel,
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per target and probability threshold."""
    by_threshold = merge_ties(outcomes).selectExpr(
        "*", f"explode(array({literals(percents)})) AS threshold_pct"
    )
    flagged = f"{probability('margin')} > threshold_pct / 100"
    confusion = aggregate(
        pad_missing_groups(by_threshold, target=TARGET_NAMES, threshold_pct=percents),
        ["target", "threshold_pct"],
        tp=total("ones", flagged),
        fp=total("zeros", flagged),
        fn=total("ones", f"NOT {flagged}"),
        tn=total("zeros", f"NOT {flagged}"),
    )
    thresholds = literals(
        value for t in TARGETS for value in (t.name, float(model.thresholds[t]))
    )
    return confusion.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        f"threshold_pct / 100 = map({thresholds})[target] AS in_use",
    )


def tune_thresholds(points: DataFrame, corpus: ScoredCorpus) -> DataFrame:
    """Find each target's best-F1 threshold and report the current and tuned corpus-wide rates.

    Ties resolve to the higher threshold. Targets with no examples of label 1 are omitted.
    """
    argmax_f1 = "max(named_struct('f1', 2 * tp / (tp + fp + all_tp), 'margin', margin))"
    best_points = dict(
        aggregate(points.where("all_tp > 0"), ["target"], best=argmax_f1).collect()
    )
    sums, rows = {"n_comments": "1"}, []
    for target in TARGETS:
        f1, margin = map(double, best_points.get(target.name, (None, None)))
        sums[f"{target.flag}_now"] = target.flag
        sums[f"{target.flag}_tuned"] = (
            f"int({_round_margin(target.margin)} >= {margin})"
        )
        rows.append(
            {
                "target": literal(target.name),
                "threshold": probability(margin),
                "f1": f1,
                "n_comments": "coalesce(n_comments, 0)",
                "rate_now": percent(f"{target.flag}_now", "n_comments"),
                "rate_tuned": percent(f"{target.flag}_tuned", "n_comments"),
            }
        )
    return (
        sum_over_pairs(corpus, {}, **sums)
        .selectExpr(explode_rows(rows))
        .where("f1 IS NOT NULL")
    )
