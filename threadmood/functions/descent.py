"""L-BFGS as immutable state, advanced one evaluation at a time and storable in a row between jobs.

Follows Nocedal and Wright (algorithms 3.5, 3.6 and 7.4). The constants and stopping criteria match
MLlib, so a fit that is stopped after a few iterations produces the same weights.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CORRECTIONS, _RECENT_VALUES, _PROBES = 10, 20, 10
_DECREASE, _CURVATURE, _GROWTH = 1e-4, 0.9, 1.5
_LEAST_GRADIENT, _LEAST_MOVE = 1e-8, 1e-10


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product; BLAS would spawn threads in every task."""
    return np.einsum("i,i", left, right)


def _norm(vector: np.ndarray) -> float:
    return np.sqrt(dot(vector, vector))


class _LineSearchPoint(NamedTuple):
    """The objective value and directional derivative at a given step size."""

    step: float
    value: float
    slope: float


def _cubic_interpolate(*endpoints: _LineSearchPoint) -> float:
    """Return the minimizer of the cubic through two endpoints, clipped away from both."""
    left, right = sorted(endpoints)
    width = right.step - left.step
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
        d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * (
        0.5 if np.isnan(fraction) else np.clip(fraction, 0.1, 0.9)
    )


def _search_direction(gradient: np.ndarray, corrections: tuple) -> np.ndarray:
    """Compute the quasi-Newton direction with the two-loop recursion.

    ``corrections`` holds (position delta, gradient delta, curvature) tuples, newest first.
    """
    direction, alphas = -gradient, []
    for delta_x, delta_grad, curvature in corrections:
        alphas.append(dot(delta_x, direction) / curvature)
        direction -= alphas[-1] * delta_grad
    for _, delta_grad, curvature in corrections[:1]:
        direction *= curvature / dot(delta_grad, delta_grad)
    for delta_x, delta_grad, curvature in reversed(corrections):
        direction += (alphas.pop() - dot(delta_grad, direction) / curvature) * delta_x
    return direction


@dataclass(frozen=True)
class LbfgsState:
    """Optimizer state at ``point``. Unless ``done``, ``candidate`` is evaluated next."""

    point: np.ndarray
    max_iter: int
    tolerance: float
    done: bool = False
    iteration: int = 0
    values: tuple[float, ...] = ()
    gradient: np.ndarray | None = None
    corrections: tuple[tuple[np.ndarray, np.ndarray, float], ...] = ()
    direction: np.ndarray | None = None
    step: float = 0.0
    probes: int = 0
    low: _LineSearchPoint | None = None
    high: _LineSearchPoint | None = None

    @property
    def candidate(self) -> np.ndarray:
        return (
            self.point
            if self.direction is None
            else self.point + self.step * self.direction
        )

    def advanced(self, value: float, gradient: np.ndarray) -> LbfgsState:
        """Return the next state, given the objective value and gradient at ``candidate``."""
        if self.direction is None:
            return replace(self, values=(value,), gradient=gradient)._aimed()
        trial = _LineSearchPoint(self.step, value, dot(gradient, self.direction))
        slope = dot(self.gradient, self.direction)
        low = self.low
        high = self.high
        satisfies_armijo = value <= self.values[-1] + _DECREASE * self.step * slope
        if not satisfies_armijo or (value >= low.value and (self.probes or high)):
            high = trial
        elif abs(trial.slope) <= _CURVATURE * abs(slope):
            return self._moved(value, gradient)
        else:
            overshot = trial.slope * (high.step - low.step if high else 1) >= 0
            low, high = trial, low if overshot else high
        n_trials = 0 if high and not self.high else self.probes + 1
        if n_trials == _PROBES:
            return self._restarted()
        step = _cubic_interpolate(low, high) if high else self.step * _GROWTH
        return replace(self, step=step, probes=n_trials, low=low, high=high)

    def _moved(self, value: float, gradient: np.ndarray) -> LbfgsState:
        if self.step * _norm(self.gradient) < _LEAST_MOVE:
            return self._restarted()
        point = self.candidate
        delta_x = point - self.point
        delta_grad = gradient - self.gradient
        return replace(
            self,
            point=point,
            iteration=self.iteration + 1,
            values=(*self.values, value)[-_RECENT_VALUES:],
            gradient=gradient,
            corrections=(
                (delta_x, delta_grad, dot(delta_x, delta_grad)),
                *self.corrections,
            )[:_CORRECTIONS],
        )._aimed()

    def _aimed(self) -> LbfgsState:
        """Start the next line search, unless a stopping criterion is met."""
        value = self.values[-1]
        stalled = (
            self.iteration >= _RECENT_VALUES
            and max(self.values) - value <= self.tolerance
        )
        converged = _norm(self.gradient) <= max(
            self.tolerance * abs(value), _LEAST_GRADIENT
        )
        if self.iteration >= self.max_iter or stalled or converged:
            return self._finished()
        if self.corrections and not self.corrections[0][2] > 0:
            return self._restarted()
        direction = _search_direction(self.gradient, self.corrections)
        start = _LineSearchPoint(0.0, value, dot(self.gradient, direction))
        if not start.slope < 0:
            return self._restarted()
        step = 1.0 if self.iteration else 1 / _norm(direction)
        return replace(
            self, direction=direction, step=step, probes=0, low=start, high=None
        )

    def _restarted(self) -> LbfgsState:
        """Retry a failed line search with steepest descent; if that also fails, stop here."""
        return (
            replace(self, corrections=())._aimed()
            if self.corrections
            else self._finished()
        )

    def _finished(self) -> LbfgsState:
        return LbfgsState(self.point, self.max_iter, self.tolerance, done=True)
