"""Job configuration and the pipeline steps that depend on it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from threadmood.functions.lexicon import EMPTY_TERM, MODEL_ORDERS
from threadmood.model import TARGETS, SentimentModel
from threadmood.operators.corpus import (
    apply_id_join_fanout,
    row_level_counts,
    score_corpus,
)
from threadmood.operators.examples import (
    FOLDS,
    SEED,
    counted_examples,
    prepare_examples,
)
from threadmood.operators.features import MIN_ROWS_PER_TERM, featurize
from threadmood.operators.rates import report_rates
from threadmood.operators.training import FitSettings, TrainingResult, train_model
from threadmood.sources.regions import region_dimension


@dataclass(frozen=True)
class CountingRules:
    """Options that select between the current and the legacy counting behavior.

    ``sarcasm`` is ``marker``, or ``literal`` to drop every body containing a lowercase "s". With
    ``empty_term``, a body without bigrams gets the empty term. With ``pair_by_id``, k scored rows
    sharing an id count as k * k pairs. ``roc_class`` is the positive label for the ROC curves.
    """

    sarcasm: str = "marker"
    empty_term: bool = False
    pair_by_id: bool = False
    roc_class: int = 1


LEGACY_RULES = CountingRules(
    sarcasm="literal", empty_term=True, pair_by_id=True, roc_class=0
)


@dataclass(frozen=True)
class JobConfig:
    """Configuration for a job run.

    A comment is flagged when it scores above the ``thresholds`` (positive, then negative). A term
    must appear in at least ``min_term_rows`` labeled rows. Each classifier is trained on a
    ``train_share`` fraction of the rows, using cross-validation with ``folds`` folds to select one
    of the regularization ``penalties``. ``regions`` lists the flairs in the state report (US states
    by default), and ``tz`` is the time zone that defines day boundaries.
    """

    thresholds: Sequence[float] = tuple(target.threshold for target in TARGETS)
    min_term_rows: int = MIN_ROWS_PER_TERM
    train_share: float = 0.5
    folds: int = FOLDS
    penalties: Sequence[float] = FitSettings.penalties
    max_iterations: int = FitSettings.max_iter
    seed: int = SEED
    regions: Sequence[str] | None = None
    tz: str = "UTC"
    rules: CountingRules = CountingRules()

    def __post_init__(self) -> None:
        if len(self.thresholds) != len(TARGETS) or not all(
            0 <= t <= 1 for t in self.thresholds
        ):
            raise ValueError("give two thresholds from 0 to 1")
        if not 0 < self.train_share <= 1 or self.folds < 2:
            raise ValueError(
                "train_share must be above 0 and at most 1, with two folds or more"
            )
        if min(self.penalties, default=-1) < 0:
            raise ValueError("give at least one penalty, and none below 0")

    def train(self, comments: DataFrame, labels: DataFrame) -> TrainingResult:
        """Cross-validate both classifiers, then refit each on its full training set."""
        example_counts = counted_examples(comments, labels)
        examples = prepare_examples(
            example_counts, self.folds, self.train_share, self.seed
        )
        orders = (*MODEL_ORDERS, EMPTY_TERM) if self.rules.empty_term else MODEL_ORDERS
        settings = FitSettings(tuple(self.penalties), self.max_iterations)
        training = train_model(
            featurize(examples, orders, self.min_term_rows), settings
        )
        model = replace(training.model, thresholds=dict(zip(TARGETS, self.thresholds)))
        return replace(training, model=model)

    def reports(
        self, comments: DataFrame, submissions: DataFrame, model: SentimentModel
    ) -> DataFrame:
        """Score the corpus and return all six reports combined in one DataFrame."""
        counts = row_level_counts(
            score_corpus(comments, submissions, model, self.rules.sarcasm)
        )
        region_dim = (
            region_dimension(counts.sparkSession, self.regions)
            if self.regions
            else None
        )
        return report_rates(
            apply_id_join_fanout(counts) if self.rules.pair_by_id else counts,
            region_dim,
            self.tz,
        )
