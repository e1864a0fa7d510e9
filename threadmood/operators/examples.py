"""Labeled examples and their deterministic split into training folds and a holdout set."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadmood.execution import expand_copies, materialize, spread
from threadmood.functions.syntax import literal, literals
from threadmood.model import TARGET_NAMES, TARGETS, Target, stack_targets
from threadmood.operators.columns import label_targets
from threadmood.operators.grouping import aggregate
from threadmood.operators.joins import join_labels
from threadmood.operators.text import feature_terms

SEED = 42
FOLDS = 5

# Sentinel fold number for holdout rows, which are excluded from training.
HELD_OUT = -1

# Duplicates of a comment share a fold to prevent train/test leakage. Larger groups are split into
# chunks of this size so that one heavily duplicated comment cannot skew the split.
_MAX_COLOCATED_DUPLICATES = 4


def labeled_comments(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``id``, ``body``, ``positive`` and ``negative`` for each (comment, label) pair.

    Quotes and sarcasm are not filtered out, because annotators labeled those comments too.
    """
    targets = label_targets(labels).selectExpr("id", *TARGET_NAMES)
    return spread(join_labels(comments.selectExpr("id", "body"), targets), comments)


def build_training_set(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labeled comments with the body replaced by its model ``terms``."""
    tokenized = feature_terms(labeled_comments(comments, labels))
    return tokenized.selectExpr("id", "terms", *TARGET_NAMES)


def counted_examples(
    comments: DataFrame, labels: DataFrame, *carried: str
) -> DataFrame:
    """Join comments to labels, collapsing duplicate labels into a ``copies`` count.

    ``carried`` lists additional comment columns to pass through.
    """
    label_counts = aggregate(
        label_targets(labels), ["id", *TARGET_NAMES], copies="count(*)"
    )
    return join_labels(
        comments.selectExpr("id", "body", *carried), label_counts, few_per_id=True
    )


def assign_folds(
    example_counts: DataFrame,
    n_folds: int = FOLDS,
    train_share: float = 0.5,
    seed: int = SEED,
) -> DataFrame:
    """Expand ``copies`` into rows and assign each a zero-based fold or ``HELD_OUT`` per target.

    Assignment hashes the comment, so it is independent of labels, row order and partitioning.
    """
    keys = [name for name in example_counts.columns if name != "copies"]
    expanded = expand_copies(aggregate(example_counts, keys, copies="sum(copies)"))

    def fold_expr(target: Target) -> str:
        hash_key = f"id, body, copy_no div {_MAX_COLOCATED_DUPLICATES}"
        row_hash = f"xxhash64({seed}, {literal(target.name)}, {hash_key})"
        is_train = f"pmod({row_hash}, {2**32}) < {int(train_share * 2**32)}"
        return f"if({is_train}, int(pmod({row_hash} >> 32, {n_folds})), {HELD_OUT}) AS {target.fold}"

    return expanded.selectExpr(*keys, *map(fold_expr, TARGETS))


def split_name_expr(target: Target) -> str:
    """Return a SQL expression for a row's split name, ``train`` or ``test``."""
    return f"if({target.fold} = {HELD_OUT}, 'test', 'train')"


def split_train_test(
    example_counts: DataFrame, train_share: float = 0.5, seed: int = SEED
) -> DataFrame:
    """Return ``id``, ``label`` and ``split`` per target and labeled row, as used in training."""
    unpivot = stack_targets(
        lambda t: {"id": "id", "label": t.name, "split": split_name_expr(t)}
    )
    return assign_folds(example_counts, train_share=train_share, seed=seed).selectExpr(
        unpivot
    )


def training_frame(df: DataFrame, target: Target, folds: Collection[int]) -> DataFrame:
    """Select the MLlib ``label`` and ``features`` columns for one target in the given folds."""
    fold_df = df.where(f"array_contains(array({literals(folds)}), {target.fold})")
    return fold_df.selectExpr(f"double({target.name}) AS label", "features")


@dataclass(frozen=True)
class Examples:
    """Materialized labeled rows with fold assignments and counts per (target, fold, label)."""

    rows: DataFrame
    sizes: Counter[tuple[str, int, int]]
    training_folds: tuple[int, ...]

    @property
    def n_rows(self) -> int:
        return self.sizes.total() // len(TARGETS)

    def class_sizes(self, target: Target, folds: Collection[int]) -> tuple[int, int]:
        """Return the row counts for label 0 and label 1 in the given folds."""
        zeros, ones = (
            sum(self.sizes[target.name, f, label] for f in folds) for label in (0, 1)
        )
        return zeros, ones


def prepare_examples(
    example_counts: DataFrame,
    n_folds: int = FOLDS,
    train_share: float = 0.5,
    seed: int = SEED,
) -> Examples:
    """Assign folds and materialize the result for reuse across fits and evaluations."""
    rows = materialize(assign_folds(example_counts, n_folds, train_share, seed))
    unpivoted = rows.selectExpr(
        stack_targets(lambda t: {"fold": t.fold, "label": t.name})
    )
    sizes = aggregate(unpivoted, ["target", "fold", "label"], n="count(*)").collect()
    return Examples(
        rows, Counter({tuple(key): n for *key, n in sizes}), tuple(range(n_folds))
    )
