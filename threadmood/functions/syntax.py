"""Helpers for safely embedding values and identifiers in Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Scalar = str | int | float


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal; floats become doubles rather than decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return double(value) if isinstance(value, float) else str(value)


def double(value: float | None) -> str:
    """Format a number as a SQL double literal; None becomes a typed NULL."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def literals(values: Iterable[Scalar]) -> str:
    """Format comma-separated literals for ``IN (...)``, ``array(...)`` and ``map(...)``."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    """Quote a column name so that dots and spaces are treated as part of it."""
    return "`" + name.replace("`", "``") + "`"


def record(**fields: str) -> str:
    """Build a ``named_struct`` from field names and SQL expressions."""
    struct_args = ", ".join(
        f"{literal(name)}, {value}" for name, value in fields.items()
    )
    return f"named_struct({struct_args})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that expands each input row into one row per name-to-expression mapping."""
    return f"inline(array({', '.join(record(**row) for row in rows)}))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once.

    Spark does not eliminate common subexpressions inside higher-order functions. If the result
    feeds a Python UDF, no lambda inside ``body`` may reference ``name``: Spark 4.1 cannot plan that.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
