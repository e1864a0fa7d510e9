"""Numeric expressions shared by the reports and the model."""

from __future__ import annotations


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio as an unrounded percentage, or NULL if ``denominator`` is zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def probability(margin: str) -> str:
    """Convert a log-odds margin to a probability with the sigmoid function."""
    return f"(1D / (1D + exp(-({margin}))))"


def clamp(value: str, low: str, high: str) -> str:
    """Clamp a non-null value to ``[low, high]`` to guard against floating-point error."""
    return f"least(greatest({value}, {low}), {high})"


def total(value: str, where: str = "true") -> str:
    """Sum ``value`` over the rows matching ``where``, returning 0 if none match."""
    return f"coalesce(sum(if({where}, {value}, 0)), 0)"
