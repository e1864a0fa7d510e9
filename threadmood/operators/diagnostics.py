"""Model diagnostics: vocabulary coverage and per-term contributions to predictions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions import dates
from threadmood.functions.arithmetic import percent, total
from threadmood.model import TARGETS, SentimentModel
from threadmood.operators.corpus import ScoredCorpus, sum_over_pairs
from threadmood.operators.grouping import aggregate
from threadmood.operators.scoring import is_flagged, score_comments
from threadmood.operators.skew import skew_join


def vocabulary_coverage(
    comments: DataFrame, submissions: DataFrame, model: SentimentModel
) -> DataFrame:
    """Compute the in-vocabulary share of usable comments' distinct terms per UTC month.

    ``n_blind`` counts comments with no in-vocabulary terms. Declining coverage indicates that the
    model needs retraining.
    """
    monthly = sum_over_pairs(
        ScoredCorpus(
            comments, submissions, partial(score_comments, model=model, detailed=True)
        ),
        {"month": dates.epoch_month("time")},
        n_comments="1",
        n_terms="n_terms",
        n_known="array_size(known_terms)",
        n_blind="int(array_size(known_terms) = 0)",
    )
    coverage = f"{percent('n_known', 'n_terms')} AS coverage"
    return monthly.selectExpr(
        "month", "n_comments", "n_terms", "n_known", coverage, "n_blind"
    )


def term_contributions(
    comments: DataFrame, submissions: DataFrame, model: SentimentModel
) -> DataFrame:
    """Count the scored rows containing each model term and measure its effect on each flag.

    The effect is the number of flagged rows minus the number that would be flagged if the term's
    weight were 0.
    """
    score_cols = [name for target in TARGETS for name in (target.margin, target.flag)]
    score_fn = partial(score_comments, model=model, detailed=True)
    scored = ScoredCorpus(comments, submissions, score_fn).texts()
    exploded = scored.selectExpr(
        "copies", *score_cols, "explode_outer(known_terms) AS term"
    )
    effects = {}
    for target in TARGETS:
        ablated_flag = is_flagged(
            f"{target.margin} - {target.weight}", model.thresholds[target]
        )
        effects[f"{target.flag}_effect"] = total(
            f"copies * ({target.flag} - {ablated_flag})"
        )
    if model.lookup_table is None:
        with_weights = skew_join(exploded, model.weights, "term", right_is_even=True)
    else:
        with_weights = exploded.join(F.broadcast(model.weights), "term")
    with_unused = with_weights.unionByName(model.weights, allowMissingColumns=True)
    return aggregate(with_unused, ["term"], n_comments=total("copies"), **effects)
