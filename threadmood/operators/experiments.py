"""Experiments that compare feature sets and model versions."""

from __future__ import annotations

from collections.abc import Hashable, Mapping
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from threadmood.execution import run_concurrently
from threadmood.functions import fields
from threadmood.functions.arithmetic import total
from threadmood.functions.lexicon import ALL_ORDERS
from threadmood.model import (
    TARGET_NAMES,
    TARGETS,
    SentimentModel,
    Target,
    stack_targets,
)
from threadmood.operators.columns import select_story_facts
from threadmood.operators.corpus import ScoredCorpus, sum_over_pairs
from threadmood.operators.examples import counted_examples, prepare_examples
from threadmood.operators.features import FeatureSet, featurize
from threadmood.operators.grouping import aggregate, pad_missing_groups
from threadmood.operators.scoring import score_with_both
from threadmood.operators.skew import skew_join
from threadmood.operators.training import Trial, evaluate_trials
from threadmood.sources.constants import create_dataframe


def _holdout_aucs(
    variants: Mapping[Hashable, FeatureSet],
) -> dict[tuple[Target, Hashable], float | None]:
    """Fit each (target, variant) pair on the training split and return its holdout AUC."""
    pairs = product(TARGETS, variants)
    return evaluate_trials(
        {(target, name): Trial(variants[name], target) for target, name in pairs}
    )


def compare_ngram_orders(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare vocabulary size and holdout AUC for each maximum n-gram order on the same split."""
    spark = comments.sparkSession
    examples = prepare_examples(counted_examples(comments, labels))
    tasks = [
        partial(featurize, examples, ALL_ORDERS[:max_order]) for max_order in ALL_ORDERS
    ]
    variants = dict(zip(ALL_ORDERS, run_concurrently(spark, tasks)))
    rows = [
        (target.name, max_order, variants[max_order].n_features, auc)
        for (target, max_order), auc in _holdout_aucs(variants).items()
    ]
    return create_dataframe(
        spark, rows, "target string, max_order int, n_terms bigint, auc double"
    )


def _signed_log(score_col: str) -> str:
    """Apply a signed log1p transform to a heavy-tailed score, treating null as 0."""
    value = f"double(coalesce({score_col}, 0))"
    return f"signum({value}) * log1p(abs({value}))"


def compare_score_features(
    comments: DataFrame, submissions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute text-only holdout AUC and the gain from adding the submission or comment score.

    Duplicate submissions are deduplicated by taking the maximum score.
    """
    extra_cols = (
        "score AS comment_score",
        f"{fields.story_key('link_id')} AS submission_id",
    )
    example_counts = counted_examples(comments, labels, *extra_cols)
    stories = aggregate(
        select_story_facts(submissions),
        ["submission_id"],
        story_score="max(story_score)",
    )
    examples = prepare_examples(
        skew_join(example_counts, stories, "submission_id", "left").drop(
            "submission_id"
        )
    )
    text_features = featurize(examples)
    variants = {
        "text": text_features,
        "text_story": text_features.with_feature(_signed_log("story_score")),
        "text_comment": text_features.with_feature(_signed_log("comment_score")),
    }
    aucs = _holdout_aucs(variants)
    rows = []
    for (target, name), auc in aucs.items():
        gain = None if auc is None else auc - aucs[target, "text"]
        rows.append(
            (target.name, name, examples.n_rows, variants[name].n_features, auc, gain)
        )
    schema = (
        "target string, feature_set string, n_rows bigint, n_features bigint,"
        " auc double, gain double"
    )
    return create_dataframe(comments.sparkSession, rows, schema)


def score_corpus_with_both_models(
    comments: DataFrame,
    submissions: DataFrame,
    old: SentimentModel,
    new: SentimentModel,
) -> ScoredCorpus:
    """Score the corpus with both models, prefixing the old model's output columns with ``old_``."""
    return ScoredCorpus(
        comments, submissions, partial(score_with_both, old=old, new=new)
    )


def compare_model_versions(corpus: ScoredCorpus) -> DataFrame:
    """Count total and changed predictions per target and old flag in a two-model corpus."""
    sums = {"n_comments": "1"}
    for target in TARGETS:
        sums[f"{target.flag}_changed"] = f"int({target.flag} != old_{target.flag})"
        sums[f"{target.flag}_mass"] = target.probability
    old_flags = {f"old_{target.flag}": f"old_{target.flag}" for target in TARGETS}

    def target_columns(target: Target) -> dict[str, str]:
        flag = target.flag
        return {
            "saved_flag": f"old_{flag}",
            "changed": f"{flag}_changed",
            "mass": f"{flag}_mass",
        }

    unpivoted = sum_over_pairs(corpus, old_flags, **sums).selectExpr(
        "n_comments", stack_targets(target_columns)
    )
    return aggregate(
        pad_missing_groups(unpivoted, target=TARGET_NAMES, saved_flag=(0, 1)),
        ["target", "saved_flag"],
        n_comments=total("n_comments"),
        n_changed=total("changed"),
        mean_new_probability="sum(mass) / sum(n_comments)",
    )
