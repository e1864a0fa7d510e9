"""DuckDB SQL reference implementations of the exact queries over the archive's tables.

The statements are written for clarity rather than speed. They share the word lists with the Spark
jobs but no logic, which makes them an independent check.

A ``-- uses: a, b AS c`` directive includes ``a.sql`` and ``b.sql`` as the CTEs ``a`` and ``c``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from importlib.resources import files

from threadmood.functions.lexicon import CONTRACTED_FORMS
from threadmood.sources.regions import US_STATES

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _word_list_sql(column: str, words: Iterable[str]) -> str:
    return (
        f"SELECT unnest([{', '.join(f'$${word}$$' for word in words)}]) AS {column}\n"
    )


_WORD_LISTS = {
    "us_states": _word_list_sql("state", US_STATES),
    "contracted_forms": _word_list_sql("form", CONTRACTED_FORMS),
}


def _read_sql(name: str) -> str:
    return _WORD_LISTS.get(name) or files(__name__).joinpath(f"{name}.sql").read_text(
        "utf-8"
    )


def _collect_dependencies(sql: str, tables: dict[str, str]) -> None:
    """Add the transitive dependencies of ``sql`` to ``tables`` in topological order."""
    for directive in _USES_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            name, _, alias = dependency.partition(" AS ")
            _collect_dependencies(_read_sql(name), tables)
            tables.setdefault(alias or name, _read_sql(name))


def with_ctes(sql: str) -> str:
    """Make a query self-contained by prepending a CTE for each ``-- uses:`` dependency."""
    tables: dict[str, str] = {}
    _collect_dependencies(sql, tables)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in tables.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if tables else sql


def statement(name: str) -> str:
    """Return the SQL in ``<name>.sql`` with its dependencies included as CTEs."""
    return with_ctes(_read_sql(name))
