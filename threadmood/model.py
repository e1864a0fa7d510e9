"""The sentiment model: two independent logistic classifiers with a shared vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from threadmood.functions.lexicon import MODEL_ORDERS
from threadmood.functions.syntax import literal, explode_rows

# Maximum vocabulary size kept during training and sent to every task during scoring.
MAX_VOCABULARY = 262_144

# Intercept for both classifiers when a model is built from a weights table alone.
DEFAULT_INTERCEPT = -2.0


@dataclass(frozen=True)
class Target:
    """One of the two binary classification targets, with its column names and threshold."""

    name: str
    flag: str
    threshold: float

    @property
    def weight(self) -> str:
        return f"{self.flag}_weight"

    @property
    def margin(self) -> str:
        return f"{self.flag}_margin"

    @property
    def probability(self) -> str:
        return f"p_{self.flag}"

    @property
    def fold(self) -> str:
        return f"{self.flag}_fold"


POSITIVE = Target("positive", "pos", threshold=0.2)
NEGATIVE = Target("negative", "neg", threshold=0.25)
TARGETS = (POSITIVE, NEGATIVE)
TARGET_NAMES = tuple(target.name for target in TARGETS)


def stack_targets(get_columns: Callable[[Target], Mapping[str, str]]) -> str:
    """Build a SQL generator with one row per target: its name, then ``get_columns(target)``."""
    return explode_rows(
        {"target": literal(target.name), **get_columns(target)} for target in TARGETS
    )


@dataclass(frozen=True)
class TrainingMetadata:
    """A classifier's hyperparameters, row counts and cross-validated ROC AUC."""

    penalty: float | None = None
    max_iterations: int | None = None
    n_folds: int | None = None
    n_labeled: int | None = None
    n_train: int | None = None
    cv_auc: float | None = None


@dataclass(frozen=True)
class SentimentModel:
    """Term weights, intercepts and probability thresholds for both classifiers.

    ``terms`` has one row per ``term``, with its ``pos_weight`` and ``neg_weight`` in log-odds.
    """

    terms: DataFrame
    intercepts: Mapping[Target, float] = field(
        default_factory=lambda: dict.fromkeys(TARGETS, DEFAULT_INTERCEPT)
    )
    thresholds: Mapping[Target, float] = field(
        default_factory=lambda: {target: target.threshold for target in TARGETS}
    )
    orders: tuple[int, ...] = MODEL_ORDERS
    max_lookup_terms: int = MAX_VOCABULARY
    records: Mapping[Target, TrainingMetadata] = field(
        default_factory=lambda: dict.fromkeys(TARGETS, TrainingMetadata())
    )

    @property
    def weights(self) -> DataFrame:
        return self.terms.select("term", *(target.weight for target in TARGETS))

    @cached_property
    def lookup_table(self) -> pa.Table | None:
        """The weights collected to the driver, or None if too large to send to every task."""
        table = self.weights.coalesce(1).limit(self.max_lookup_terms + 1).toArrow()
        return table.sort_by("term") if len(table) <= self.max_lookup_terms else None
