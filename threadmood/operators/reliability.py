"""Reliability metrics: inter-rater agreement, calibration, confidence intervals, bias correction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadmood.functions import fields
from threadmood.functions.arithmetic import clamp, percent, probability, total
from threadmood.functions.syntax import double, literal
from threadmood.model import TARGETS, SentimentModel, Target, stack_targets
from threadmood.operators.grouping import aggregate
from threadmood.operators.scoring import is_flagged

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.959963984540054


def rater_agreement(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute inter-rater agreement per target on comments with more than one label.

    ``agreement`` is the probability that another label of the same comment matches. ``alpha`` is
    Krippendorff's alpha: 1 for perfect agreement, 0 for chance level. Both are derived from
    per-comment label counts, which avoids generating label pairs.
    """
    label_class = fields.label_class("label")
    label_counts = aggregate(
        labels,
        ["id"],
        n="count(*)",
        positive=f"count_if({label_class} = 1)",
        negative=f"count_if({label_class} = -1)",
    ).where("n > 1")
    # Drop IDs with no matching comment: an invalid key can group labels of different comments.
    label_counts = label_counts.join(
        comments.select("id").distinct(), "id", "left_semi"
    )
    target_totals = aggregate(
        label_counts.selectExpr(
            "n", stack_targets(lambda target: {"ones": target.name})
        ),
        ["target"],
        n_comments="count(*)",
        n_labels="sum(n)",
        n_ones="sum(ones)",
        clashes="sum(double(ones) * (n - ones) / (n - 1))",
    )
    expected_disagreement = "double(n_ones) * (n_labels - n_ones) / (n_labels - 1)"
    return target_totals.selectExpr(
        "target",
        "n_comments",
        "n_labels",
        "1 - 2 * clashes / n_labels AS agreement",
        f"1 - try_divide(clashes, {expected_disagreement}) AS alpha",
    )


def calibration_table(outcomes: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the mean prediction and observed fraction of ones per target and probability bin."""
    probability_expr = probability("margin")
    bin_expr = f"int(least(floor({probability_expr} * {bins}), {bins - 1})) AS band"
    return aggregate(
        outcomes.selectExpr("*", bin_expr),
        ["target", "band"],
        n_rows="sum(ones + zeros)",
        predicted=f"sum({probability_expr} * (ones + zeros)) / sum(ones + zeros)",
        observed="sum(ones) / sum(ones + zeros)",
    )


def rate_intervals(counts: DataFrame, *keys: str, z: float = Z_95) -> DataFrame:
    """Compute the ``rate`` and its Wilson interval (``low``, ``high``) per group and target."""
    flagged_counts = stack_targets(lambda target: {"flagged": f"n_{target.flag}"})
    center = f"flagged + {double(z * z / 2)}"
    variance = "double(flagged) * (n_comments - flagged) / n_comments"
    half_width = f"{double(z)} * sqrt({variance} + {double(z * z / 4)})"

    def build_bound(sign: str) -> str:
        bound = percent(
            f"{center} {sign} {half_width}", f"n_comments + {double(z * z)}"
        )
        return clamp(bound, "0", "100")

    return counts.selectExpr(*keys, "n_comments", flagged_counts).selectExpr(
        *keys,
        "target",
        "n_comments",
        f"{percent('flagged', 'n_comments')} AS rate",
        f"{build_bound('-')} AS low",
        f"{build_bound('+')} AS high",
    )


def corrected_rates(
    counts: DataFrame, outcomes: DataFrame, model: SentimentModel, *keys: str
) -> DataFrame:
    """Compute the flagged ``rate`` and the estimated true rate ``corrected`` per group and target.

    Low thresholds flag many neutral comments. The Rogan-Gladen estimator corrects for this using
    the model's true and false positive rates on labeled outcomes, assumed constant across groups.
    ``corrected`` is null if the model performs no better than chance on those outcomes.
    """
    metric_exprs = {}
    for target in TARGETS:
        target_filter = f"target = {literal(target.name)}"
        flagged_filter = (
            f"{target_filter} AND {is_flagged('margin', model.thresholds[target])} = 1"
        )
        for metric, count_col in (("tpr", "ones"), ("fpr", "zeros")):
            n_flagged = total(count_col, flagged_filter)
            n_labeled = total(count_col, target_filter)
            metric_exprs[f"{target.flag}_{metric}"] = (
                f"try_divide({n_flagged}, {n_labeled})"
            )
    metrics = aggregate(outcomes, [], **metric_exprs).first()

    def build_target_columns(target: Target) -> dict[str, str]:
        rate = percent(f"n_{target.flag}", "n_comments")
        tpr = metrics[f"{target.flag}_tpr"]
        fpr = metrics[f"{target.flag}_fpr"]
        if tpr is None or fpr is None or tpr <= fpr:
            return {"rate": rate, "corrected": double(None)}
        corrected = f"({rate} - {double(100 * fpr)}) / {double(tpr - fpr)}"
        return {"rate": rate, "corrected": clamp(corrected, "0", "100")}

    target_rates = counts.selectExpr(
        *keys, "n_comments", stack_targets(build_target_columns)
    )
    return target_rates.selectExpr(*keys, "target", "n_comments", "rate", "corrected")
