"""Expressions that parse the archive's keys, comment bodies and labels."""

from __future__ import annotations

from threadmood.functions import lexicon
from threadmood.functions.syntax import literal

SARCASM_MODES = ("marker", "literal")


def story_key(link_id: str) -> str:
    """Strip the three-character type prefix from a link id; shorter ids yield an empty string."""
    return f"substring({link_id}, 4)"


def is_quote(body: str) -> str:
    """Check whether a body starts with a quote, whose sentiment is not the author's."""
    return f"startswith({body}, {literal(lexicon.QUOTE_PREFIX)})"


def is_sarcastic(body: str, mode: str = "marker") -> str:
    """Check whether a body counts as sarcastic.

    Mode ``marker`` looks for a standalone ``/s``. Mode ``literal`` is the legacy rule, which
    matches any lowercase ``s``; use it only to reproduce historical results.
    """
    if mode not in SARCASM_MODES:
        raise ValueError(f"sarcasm mode must be one of {SARCASM_MODES}, not {mode!r}")
    if mode == "literal":
        return f"contains({body}, 's')"
    prefilter = " OR ".join(
        f"contains({body}, {literal(marker)})" for marker in ("/s", "\\s")
    )
    return f"(({prefilter}) AND {body} RLIKE {literal(lexicon.SARCASM_MARKER)})"


def is_usable(body: str, sarcasm_mode: str = "marker") -> str:
    """Check that a body is neither a quote nor sarcastic; NULL for a NULL body."""
    return f"(NOT {is_quote(body)} AND NOT {is_sarcastic(body, sarcasm_mode)})"


def _matches_number(text: str, number_pattern: str) -> str:
    return f"{text} RLIKE " + literal(rf"\A\s*+{number_pattern}\s*+\z")


def is_decimal(label: str) -> str:
    """Check whether a label is a decimal, ignoring surrounding whitespace; false for NULL."""
    return (
        "coalesce("
        + _matches_number(label, r"[+-]?(?:\d++\.?\d*+|\.\d++)")
        + ", false)"
    )


def label_class(label: str) -> str:
    """Map a label to 1 or -1 if it equals that number in any decimal format, otherwise to 0."""
    is_positive = _matches_number(label, r"\+?0*+1(?:\.0*+)?")
    is_negative = _matches_number(label, r"-0*+1(?:\.0*+)?")
    return f"CASE WHEN {is_positive} THEN 1 WHEN {is_negative} THEN -1 ELSE 0 END"


def parse_bigint(text: str) -> str:
    """Strictly parse a string as a 64-bit integer, returning NULL if it is invalid."""
    integer_pattern = literal(r"\A-?\d+\z")
    return f"if({text} RLIKE {integer_pattern}, try_cast({text} AS BIGINT), NULL)"
