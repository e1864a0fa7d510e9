"""Training and cross-validation for the two sentiment classifiers."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product
from statistics import fmean
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from threadmood.execution import run_concurrently
from threadmood.functions.syntax import double, explode_rows
from threadmood.functions.vectors import dot_product
from threadmood.model import (
    TARGETS,
    SentimentModel,
    Target,
    TrainingMetadata,
    stack_targets,
)
from threadmood.operators.examples import (
    HELD_OUT,
    counted_examples,
    prepare_examples,
    training_frame,
)
from threadmood.operators.features import FeatureSet, featurize
from threadmood.operators.regression import RegressionSpec, fit_regressions
from threadmood.operators.roc import roc_auc, roc_points
from threadmood.sources.constants import create_dataframe

K = TypeVar("K")

# ROC AUC keyed by (target, penalty, fold).
FoldAucs = Mapping[tuple[Target, float, int], float | None]

INTERCEPT_TERM = "(intercept)"

# MLlib has lower startup overhead but sends every gradient to the driver, so it is used only when
# the fits have at most this many weights in total (0.8 MB per pass).
MAX_DRIVER_WEIGHTS = 100_000


@dataclass(frozen=True)
class FitSettings:
    """Training configuration: candidate L2 penalties and solver stopping criteria.

    The objective is the mean log loss plus penalty / 2 times the squared norm of the weights of the
    standardized features. With a single penalty, cross-validation only produces metrics and does
    not affect the model, so ``validate=False`` skips it. A job that trains on multiple
    ``feature_sets`` divides ``MAX_DRIVER_WEIGHTS`` equally among them.
    """

    penalties: tuple[float, ...] = (1.0,)
    max_iter: int = 10
    tolerance: float = 1e-6
    validate: bool = True
    feature_sets: int = 1

    @property
    def max_driver_weights(self) -> int:
        return MAX_DRIVER_WEIGHTS // self.feature_sets


NO_VALIDATION = FitSettings(validate=False)
TO_CONVERGENCE = FitSettings(max_iter=1_000, tolerance=0.0, validate=False)
PENALTY_SEARCH = FitSettings(penalties=(0.01, 0.1, 1.0, 10.0))


@dataclass(frozen=True)
class Classifier:
    """Logistic regression feature weights and intercept for one target."""

    weights: np.ndarray
    intercept: float


def _fit_on_executors(
    features: FeatureSet, specs: Sequence[RegressionSpec], settings: FitSettings
) -> list[Classifier]:
    weight_vectors = fit_regressions(
        features, specs, settings.max_iter, settings.tolerance
    )
    return [Classifier(weights[:-1], float(weights[-1])) for weights in weight_vectors]


def train_classifier(
    features: FeatureSet,
    target: Target,
    folds: Collection[int],
    penalty: float = 1.0,
    settings: FitSettings = NO_VALIDATION,
) -> Classifier:
    """Fit one target's logistic regression on the given folds."""
    n_negative, n_positive = features.examples.class_sizes(target, folds)
    if not (n_negative and n_positive and features.n_features):
        # Only the intercept can be fitted. Use a pseudocount of 0.5 for a missing class.
        return Classifier(
            np.zeros(features.n_features),
            math.log((n_positive or 0.5) / (n_negative or 0.5)),
        )
    if features.n_features > settings.max_driver_weights:
        return _fit_on_executors(
            features, [RegressionSpec(target, [*folds], penalty)], settings
        )[0]
    estimator = LogisticRegression(
        regParam=penalty, maxIter=settings.max_iter, tol=settings.tolerance
    )
    model = estimator.fit(training_frame(features.rows, target, folds))
    return Classifier(model.coefficients.toArray(), model.intercept)


def train_classifiers(
    features: FeatureSet,
    specs: Sequence[RegressionSpec],
    settings: FitSettings = NO_VALIDATION,
) -> list[Classifier]:
    """Train multiple classifiers concurrently. Large fits share their passes over the data."""
    class_sizes = (
        features.examples.class_sizes(target, folds) for target, folds, _ in specs
    )
    n_weights = len(specs) * features.n_features
    if n_weights > settings.max_driver_weights and all(map(all, class_sizes)):
        return _fit_on_executors(features, specs, settings)
    tasks = [partial(train_classifier, features, *spec, settings) for spec in specs]
    return run_concurrently(features.rows.sparkSession, tasks)


@dataclass(frozen=True)
class Trial:
    """A classifier to evaluate on ``test_fold`` after fitting on all other training folds."""

    features: FeatureSet
    target: Target
    test_fold: int = HELD_OUT
    penalty: float = 1.0

    @property
    def fit_folds(self) -> list[int]:
        return [
            fold
            for fold in self.features.examples.training_folds
            if fold != self.test_fold
        ]

    @property
    def has_both_classes(self) -> bool:
        class_sizes = partial(self.features.examples.class_sizes, self.target)
        return all(class_sizes(self.fit_folds) + class_sizes([self.test_fold]))

    @property
    def regression(self) -> RegressionSpec:
        return RegressionSpec(self.target, self.fit_folds, self.penalty)


def _fit_and_score_trials(
    features: FeatureSet, trials: Mapping[int, Trial], settings: FitSettings
) -> DataFrame:
    """Fit the trials, keyed by ID, and score all their test folds in one additional pass."""
    classifiers = train_classifiers(
        features, [t.regression for t in trials.values()], settings
    )
    weights = np.stack([classifier.weights for classifier in classifiers])
    explode_expr = explode_rows(
        {
            "target": str(trial_id),
            "tested": f"{trial.target.fold} = {trial.test_fold}",
            "line": str(row_index),
            "ones": trial.target.name,
            "zeros": f"1 - {trial.target.name}",
        }
        for row_index, (trial_id, trial) in enumerate(trials.items())
    )
    test_df = features.rows.selectExpr("features", explode_expr).where("tested")
    margin = dot_product("features", weights, "line").alias("margin")
    return test_df.select("target", margin, "ones", "zeros")


def evaluate_trials(
    trials: Mapping[K, Trial], settings: FitSettings = NO_VALIDATION
) -> dict[K, float | None]:
    """Return each trial's exact ROC AUC, or None if its training or test set lacks a class.

    The trials are fitted concurrently, then evaluated together in one job.
    """
    valid_keys = [key for key, trial in trials.items() if trial.has_both_classes]
    if not valid_keys:
        return dict.fromkeys(trials)
    spark = trials[valid_keys[0]].features.rows.sparkSession
    trials_by_features = defaultdict(dict)
    for trial_id, key in enumerate(valid_keys):
        trials_by_features[trials[key].features][trial_id] = trials[key]
    group_settings = replace(
        settings, feature_sets=settings.feature_sets * len(trials_by_features)
    )
    tasks = [
        partial(_fit_and_score_trials, *group, group_settings)
        for group in trials_by_features.items()
    ]
    outcomes_df = reduce(DataFrame.union, run_concurrently(spark, tasks))
    auc_rows = roc_auc(roc_points(outcomes_df), range(len(valid_keys))).collect()
    return dict.fromkeys(trials) | {valid_keys[row.target]: row.auc for row in auc_rows}


def cross_validate(
    features: FeatureSet, settings: FitSettings = FitSettings()
) -> FoldAucs:
    """Compute the ROC AUC for every combination of target, penalty and training fold."""
    grid = product(TARGETS, settings.penalties, features.examples.training_folds)
    trials = {
        (t, penalty, fold): Trial(features, t, fold, penalty)
        for t, penalty, fold in grid
    }
    return evaluate_trials(trials, settings)


def mean_auc(fold_aucs: FoldAucs, target: Target, penalty: float) -> float | None:
    """Return the mean AUC across folds, ignoring folds where it is undefined."""
    aucs = [
        auc
        for key, auc in fold_aucs.items()
        if key[:2] == (target, penalty) and auc is not None
    ]
    return fmean(aucs) if aucs else None


def best_penalty(
    fold_aucs: FoldAucs, target: Target, penalties: Sequence[float]
) -> float:
    """Return the penalty with the highest mean AUC, preferring the smaller penalty on ties."""

    def ranking_key(penalty: float) -> tuple[float, float]:
        auc = mean_auc(fold_aucs, target, penalty)
        return -math.inf if auc is None else auc, -penalty

    return max(penalties, key=ranking_key)


@dataclass(frozen=True)
class TrainingResult:
    """A trained model with its feature set, cross-validation AUCs and selected penalties."""

    model: SentimentModel
    features: FeatureSet
    areas: FoldAucs
    penalties: Mapping[Target, float]

    def cv_auc(self, target: Target) -> float | None:
        """Return the mean cross-validated ROC AUC for the target's selected penalty."""
        return self.model.records[target].cv_auc

    def coefficients(self) -> DataFrame:
        """Return ``n_rows``, ``weight`` and ``cv_auc`` per target and term, intercept included."""

        def target_columns(target: Target) -> dict[str, str]:
            cv_auc = double(self.cv_auc(target))
            return {
                "term": "term",
                "n_rows": "n_rows",
                "weight": target.weight,
                "cv_auc": cv_auc,
            }

        terms_df = self.model.terms
        intercepts = [self.model.intercepts[target] for target in TARGETS]
        intercept_row = (INTERCEPT_TERM, self.features.examples.n_rows, *intercepts)
        weights_df = terms_df.union(
            create_dataframe(
                terms_df.sparkSession, [intercept_row], terms_df.schema.toDDL()
            )
        )
        return weights_df.selectExpr(stack_targets(target_columns))

    def fold_report(self) -> DataFrame:
        """Return the row count, AUC, mean AUC and ``chosen`` flag per target, penalty and fold."""
        rows = [
            (
                target.name,
                str(penalty),
                fold,
                sum(self.features.examples.class_sizes(target, [fold])),
                auc,
                mean_auc(self.areas, target, penalty),
                penalty == self.penalties[target],
            )
            for (target, penalty, fold), auc in self.areas.items()
        ]
        schema = (
            "target string, penalty string, fold int, n_rows bigint,"
            " auc double, mean_auc double, chosen boolean"
        )
        return create_dataframe(self.model.terms.sparkSession, rows, schema)


def _refit(
    features: FeatureSet, penalties: Mapping[Target, float], settings: FitSettings
) -> dict[Target, Classifier]:
    folds = features.examples.training_folds
    specs = [RegressionSpec(target, folds, penalties[target]) for target in TARGETS]
    return dict(zip(TARGETS, train_classifiers(features, specs, settings)))


def train_model(
    features: FeatureSet, settings: FitSettings = FitSettings()
) -> TrainingResult:
    """Cross-validate, then refit each target on all training folds with its best penalty."""
    spark = features.rows.sparkSession
    if len(settings.penalties) > 1:
        fold_aucs = cross_validate(features, settings)
        penalties = {t: best_penalty(fold_aucs, t, settings.penalties) for t in TARGETS}
        classifiers = _refit(features, penalties, settings)
    else:
        # With a single penalty, the final fits can run concurrently with cross-validation.
        penalties = dict.fromkeys(TARGETS, settings.penalties[0])
        validate = (
            partial(cross_validate, features, settings)
            if settings.validate
            else lambda: {}
        )
        refit = partial(_refit, features, penalties, settings)
        fold_aucs, classifiers = run_concurrently(spark, [validate, refit])

    terms = features.vocabulary.entries
    for target, classifier in classifiers.items():
        terms = terms.append_column(target.weight, pa.array(classifier.weights))
    examples = features.examples
    folds = features.examples.training_folds
    metadata = {
        target: TrainingMetadata(
            penalty=penalty,
            max_iterations=settings.max_iter,
            n_folds=len(folds) if fold_aucs else 0,
            n_labeled=examples.n_rows,
            n_train=sum(examples.class_sizes(target, folds)),
            cv_auc=mean_auc(fold_aucs, target, penalty),
        )
        for target, penalty in penalties.items()
    }
    model = SentimentModel(
        spark.createDataFrame(terms),
        intercepts={
            target: classifier.intercept for target, classifier in classifiers.items()
        },
        orders=features.vocabulary.orders,
        records=metadata,
    )
    return TrainingResult(model, features, fold_aucs, penalties)


def train_on_labels(
    comments: DataFrame,
    labels: DataFrame,
    settings: FitSettings = FitSettings(),
    train_share: float = 0.5,
) -> TrainingResult:
    """Train a model on a ``train_share`` fraction of the labeled comments, holding out the rest."""
    examples = prepare_examples(
        counted_examples(comments, labels), train_share=train_share
    )
    return train_model(featurize(examples), settings)
