"""Exact ROC curves and AUC for datasets of any size.

The input is a table of *outcomes*: per ``target`` and ``margin``, the number of rows labeled
1 (``ones``) and 0 (``zeros``). A margin may appear more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from threadmood.functions.arithmetic import probability, total
from threadmood.functions.syntax import Scalar
from threadmood.model import TARGET_NAMES
from threadmood.operators.grouping import aggregate, running_totals, pad_missing_groups


def merge_ties(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes to one row per target and margin."""
    return aggregate(
        outcomes, ["target", "margin"], ones="sum(ones)", zeros="sum(zeros)"
    )


def roc_points(outcomes: DataFrame) -> DataFrame:
    """Return one ``point`` per distinct margin, descending, with cumulative ``tp`` and ``fp``.

    ``all_tp`` and ``all_fp`` are the sizes of the positive and negative classes.
    """
    margin_counts = merge_ties(outcomes)
    return running_totals(
        margin_counts, "target", "margin", point="1", tp="ones", fp="zeros"
    )


def roc_curve(points: DataFrame, targets: Sequence[Scalar] = TARGET_NAMES) -> DataFrame:
    """Return full ROC curves with each point's threshold and rates, and the origin as point 0."""
    first_points = pad_missing_groups(points.where("point = 1"), target=targets)
    class_sizes = {"all_tp": "max(all_tp)", "all_fp": "max(all_fp)"}
    origins = aggregate(
        first_points, ["target"], point="0L", tp="0L", fp="0L", **class_sizes
    )
    return points.unionByName(origins, allowMissingColumns=True).selectExpr(
        "target",
        "point",
        f"{probability('margin')} AS threshold",
        "tp",
        "fp",
        "try_divide(tp, all_tp) AS tpr",
        "try_divide(fp, all_fp) AS fpr",
    )


def roc_auc(points: DataFrame, targets: Sequence[Scalar] = TARGET_NAMES) -> DataFrame:
    """Compute class sizes and AUC per target. The AUC is null if either class is empty."""
    return aggregate(
        pad_missing_groups(points, target=targets),
        ["target"],
        n_ones=total("ones"),
        n_zeros=total("zeros"),
        n_points="count(tp)",
        auc="try_divide(sum(zeros * (tp - ones / 2)), double(sum(ones)) * sum(zeros))",
    )


def roc_on_grid(
    points: DataFrame, targets: Sequence[Scalar] = TARGET_NAMES
) -> DataFrame:
    """Return each curve's ``auc`` and maximum ``tpr`` at each integer ``fpr_pct`` from 0 to 100."""
    # Each point ends a line segment. Interpolate the TPR at every grid value that segment spans.
    first_pct = "(100 * (fp - zeros) + all_fp - 1) div nullif(all_fp, 0)"
    last_pct = "100 * fp div nullif(all_fp, 0)"
    spanned_pcts = f"if(all_tp > 0 AND {first_pct} <= {last_pct}, sequence({first_pct}, {last_pct}), NULL)"
    segment_fraction = (
        "if(zeros = 0, 1D, (fpr_pct * all_fp - 100 * (fp - zeros)) / (100 * zeros))"
    )
    interpolated = points.selectExpr(
        "*", f"explode({spanned_pcts}) AS fpr_pct"
    ).selectExpr(
        "target",
        "int(fpr_pct) AS fpr_pct",
        f"(tp - ones + ones * {segment_fraction}) / all_tp AS tpr",
    )
    grid = pad_missing_groups(interpolated, target=targets, fpr_pct=range(101))
    auc_by_target = roc_auc(points, targets).selectExpr("target", "auc")
    return aggregate(grid, ["target", "fpr_pct"], tpr="max(tpr)").join(
        auc_by_target, "target"
    )
