"""Ad-hoc SQL over comment tables, with the library's text functions callable by name.

``three(link_id)`` drops a key's three-character prefix. ``sanitize(body)`` gives the unigrams, a
space and the bigrams. Both give null for null.
"""

from __future__ import annotations

import re
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions import fields, text
from threadmood.functions.lexicon import JOINER
from threadmood.functions.pieces import cleaner

# Each of these uses its argument once, so a call becomes the text before it and the text after it.
_ARG_PLACEHOLDER = "\0"
_SQL_TEMPLATES = {
    "three": fields.story_key(_ARG_PLACEHOLDER).split(_ARG_PLACEHOLDER),
    "sanitize": text.term_text(_ARG_PLACEHOLDER).split(_ARG_PLACEHOLDER),
}

# What expansion has to see in SQL text: strings, quoted names and comments, which it leaves alone,
# the two calls, and brackets.
_SQL_TOKEN_PATTERN = re.compile(
    r"""\br'[^']*'|\br"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
    r"|(?<![\w.])(?P<call>three|sanitize)\s*\(|[()]",
    re.DOTALL | re.IGNORECASE,
)


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``three`` and ``sanitize`` callable in all the session's SQL, as Arrow functions."""
    rules = cleaner()

    def term_text(body: str) -> str:
        words = rules.words(rules.plain_text(body))
        bigrams = (JOINER.join(pair) for pair in pairwise(words) if None not in pair)
        return f"{' '.join(filter(None, words))} {' '.join(bigrams)}"

    def three(keys):
        return pc.utf8_slice_codeunits(keys.cast(pa.string()), 3)

    def sanitize(bodies):
        coded = bodies.cast(pa.string()).dictionary_encode()
        cleaned = pa.array(map(term_text, coded.dictionary.to_pylist()), pa.string())
        return cleaned.take(coded.indices)

    for function in three, sanitize:
        spark.udf.register(function.__name__, F.arrow_udf(function, "string"))


def inline_udf_calls(sql: str) -> str:
    """SQL text with each call of ``three`` and ``sanitize`` spelled out in built-in functions."""
    closings = []

    def expand(landmark: re.Match) -> str:
        if landmark[0] == ")" and closings:
            return closings.pop()
        if landmark[0] != "(" and not landmark["call"]:
            return landmark[0]
        opening, closing = (
            _SQL_TEMPLATES[landmark["call"].lower()] if landmark["call"] else "()"
        )
        closings.append(closing)
        return opening

    return _SQL_TOKEN_PATTERN.sub(expand, sql)


def run_sql_with_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Answer a SQL query in which each keyword argument is a table name.

    Its calls are expanded, so it runs in the JVM alone; name their columns with ``AS``. The tables
    and functions stay available to the session's later SQL.
    """
    register_sql_functions(spark)
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(inline_udf_calls(sql))
