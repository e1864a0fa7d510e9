"""Positive-unlabelled (PU) learning of a linear classifier.

Unlabelled data is a mixture of positives (a fraction ``prior``) and negatives, so the risk on
negatives is the risk on the unlabelled data minus the contribution of the positives. This estimator
is unbiased, but a flexible model can overfit and drive it negative, so it is clamped at zero (Kiryo
et al., 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from threadmood.llm.kernels.text_features import WORD_BUCKETS, TextFeatures

_STEPS = 200
_LEARNING_RATE = 0.1
_MOMENTUM = 0.9

# The L2 regularization strength is this value divided by the number of positives.
_PENALTY = 2.0

# Added to each feature's standard deviation to avoid amplifying noise in near-constant features.
_MIN_SCALE = 0.05

# Select a word if its positive and unlabelled frequencies differ by this many standard errors.
_INFORMATIVE_WORD_THRESHOLD = 4.0

# Class weights are inversely proportional to the class fraction, which is floored at this value.
_MIN_FRACTION = 0.05

# Maps the positive and unlabelled margins to the gradient of the risk with respect to each margin.
GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class FeatureEncoding:
    """Standardization parameters for dense features, and a mask of the selected word buckets."""

    center: np.ndarray
    spread: np.ndarray
    telling: np.ndarray

    @classmethod
    def of(cls, positives: TextFeatures, unlabelled: TextFeatures) -> FeatureEncoding:
        datasets = positives, unlabelled
        sizes = np.array([[len(texts)] for texts in datasets])
        counts = np.array(
            [np.bincount(t.buckets.values, minlength=WORD_BUCKETS) for t in datasets]
        )
        pooled_freq = counts.sum(axis=0) / sizes.sum()
        std_error = np.sqrt(pooled_freq * (1 - pooled_freq) * (1 / sizes).sum())
        is_informative = (
            np.abs(np.subtract(*counts / sizes))
            > _INFORMATIVE_WORD_THRESHOLD * std_error
        )
        dense_features = unlabelled.measures
        return cls(
            dense_features.mean(axis=0),
            dense_features.std(axis=0) + _MIN_SCALE,
            is_informative,
        )


class _DesignMatrix:
    """A design matrix with a column per word bucket, an intercept, and standardized features."""

    def __init__(self, texts: TextFeatures, encoding: FeatureEncoding):
        standardized = (texts.measures - encoding.center) / encoding.spread
        self.dense = np.column_stack([np.ones(len(texts)), standardized])
        self.words = texts.buckets.where(encoding.telling[texts.buckets.values])
        self.columns = self.words.values.astype(np.intp)
        self.word_value = 1 / np.sqrt(np.maximum(self.words.sizes, 1))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        word_margins = self.words.sums(weights[self.columns]) * self.word_value
        return word_margins + (self.dense * weights[WORD_BUCKETS:]).sum(axis=1)

    def gradient(self, margin_grads: np.ndarray) -> np.ndarray:
        word_grads = np.repeat(margin_grads * self.word_value, self.words.sizes)
        bucket_grads = np.bincount(self.columns, word_grads, WORD_BUCKETS)
        return np.concatenate([bucket_grads, margin_grads @ self.dense])


@dataclass(frozen=True)
class LinearModel:
    encoding: FeatureEncoding
    weights: np.ndarray

    def probabilities(self, texts: TextFeatures) -> np.ndarray:
        return sigmoid(_DesignMatrix(texts, self.encoding).margins(self.weights))


def _run_gradient_descent(
    positives: TextFeatures, unlabelled: TextFeatures, gradient_fn: GradientFn
) -> LinearModel:
    encoding = FeatureEncoding.of(positives, unlabelled)
    matrices = [_DesignMatrix(texts, encoding) for texts in (positives, unlabelled)]
    weights, velocity = np.zeros((2, WORD_BUCKETS + matrices[0].dense.shape[1]))
    penalty = np.full(len(weights), _PENALTY / len(positives))
    penalty[WORD_BUCKETS] = 0
    for step in range(_STEPS):
        margin_grads = gradient_fn(*(matrix.margins(weights) for matrix in matrices))
        gradient = sum(
            matrix.gradient(grads) for matrix, grads in zip(matrices, margin_grads)
        )
        velocity = _MOMENTUM * velocity + gradient + penalty * weights
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * velocity
    return LinearModel(encoding, weights)


def fit_ranker(positives: TextFeatures, unlabelled: TextFeatures) -> LinearModel:
    """Fit a positive-vs-unlabelled classifier, which ranks like a positive-vs-negative one."""

    def compute_gradients(positive_margins: np.ndarray, unlabelled_margins: np.ndarray):
        return -sigmoid(-positive_margins) / len(positives), sigmoid(
            unlabelled_margins
        ) / len(unlabelled)

    return _run_gradient_descent(positives, unlabelled, compute_gradients)


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from histograms of ranker scores.

    Above a score that no negative reaches, the ratio of the unlabelled tail fraction to the
    held-out positive tail fraction equals the prior. The threshold with the lowest upper confidence
    bound is used (Garg et al., 2021). Taking the minimum biases the estimate downward, so two
    standard errors are added to compensate.
    """
    sizes = np.array([positive_counts.sum(), unlabelled_counts.sum()])
    tail_fractions = (
        np.cumsum([positive_counts[::-1], unlabelled_counts[::-1]], axis=1)
        / sizes[:, None]
    )
    positive_tail, unlabelled_tail = tail_fractions[:, tail_fractions[0] > 0]
    error_bound = np.sqrt(np.log(40) / (2 * sizes)).sum()
    best = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    relative_error = np.sqrt(
        (1 - positive_tail[best]) / (positive_tail[best] * sizes[0])
    )
    return float(
        min(1, unlabelled_tail[best] / positive_tail[best] * (1 + 2 * relative_error))
    )


def fit_non_negative_risk(
    positives: TextFeatures, unlabelled: TextFeatures, prior: float
) -> LinearModel:
    """Minimise ``a * prior * R+(positives) + b * max(0, R-(unlabelled) - prior * R-(positives))``.

    R+ and R- are the mean sigmoid losses for positive and negative labels, and the class weights
    a and b balance the two classes. While the term inside ``max`` is negative, each step performs
    gradient ascent on it to counteract overfitting.
    """
    a, b = 2 / np.maximum([prior, 1 - prior], _MIN_FRACTION)

    def compute_gradients(positive_margins: np.ndarray, unlabelled_margins: np.ndarray):
        positive_probs = sigmoid(positive_margins)
        unlabelled_probs = sigmoid(unlabelled_margins)
        positive_grads = (
            prior * positive_probs * (1 - positive_probs) / len(positive_probs)
        )
        unlabelled_grads = (
            unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled_probs)
        )
        if unlabelled_probs.mean() < prior * positive_probs.mean():
            return b * positive_grads, -b * unlabelled_grads
        return -(a + b) * positive_grads, b * unlabelled_grads

    return _run_gradient_descent(positives, unlabelled, compute_gradients)
