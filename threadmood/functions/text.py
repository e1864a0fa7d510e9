"""Text cleaning implemented with built-in Spark SQL expressions.

A body is normalized, stripped of Markdown link targets and split into *tokens*. *Words* are tokens
with clause punctuation replaced by NULL: concatenation propagates NULL, so an n-gram can never span
two clauses. NULL input propagates through every step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from threadmood.functions import lexicon
from threadmood.functions.syntax import let, literal, literals, record

# lexicon.WEB_LINK backtracks heavily on long text with many unclosed links, so this pattern makes
# the same match on the reversed text: the last ")", the nearest ".x" before it, the nearest
# "](http://x" before that, then the anchor text back to its "[". In this direction each part is a
# first occurrence, and \G chains consecutive links into a single pass. Anchor text containing ")"
# may close another link, so it ends the pass.
REVERSED_LINK_PATTERN = (
    r"(?s)\G([^)]*+)\)(?>.*?\w\.)(?>.*?\w//:s?ptth\(\])"
    r"(?:([^\[)]*+)\[|([^\[]*+)\[(.*))"
)


def _regex_literal(pattern: str) -> str:
    """Format a regex as a SQL literal, expanding ``\\w`` because it is ASCII-only on the JVM."""
    return literal(pattern.replace(r"\w", lexicon.WORD_CHARACTER))


def normalized(text: str) -> str:
    """Lowercase the text and replace each tab and line feed with a space."""
    return f"replace(replace(lower({text}), chr(9), ' '), chr(10), ' ')"


def _unwrapped(text: str, counted: bool) -> str:
    """Unwrap links in the reversed text until it stops shrinking, with at most one pass per "["."""
    link_regex = _regex_literal(REVERSED_LINK_PATTERN)
    passes = f"array_repeat(0, octet_length({text}) - octet_length(replace({text}, '[', '')))"
    initial_state = record(text=f"reverse({text})", n_links="0", size_before="-1")
    replaced = f"regexp_replace(_links.text, {link_regex}, '$1$2$3$4')"
    next_state = record(
        text=f"if(contains(_links.text, '(]'), {replaced}, _links.text)",
        n_links=(
            f"_links.n_links + regexp_count(_links.text, {link_regex})"
            if counted
            else "0"
        ),
        size_before="octet_length(_links.text)",
    )
    has_changed = "octet_length(_links.text) != _links.size_before"
    return (
        f"aggregate({passes}, {initial_state},"
        f" (_links, _pass) -> if({has_changed}, {next_state}, _links),"
        f" _links -> {record(text='reverse(_links.text)', n_links='_links.n_links')})"
    )


def links_unwrapped(text: str, counted: bool = True) -> str:
    """Replace Markdown links in normalized text with anchor text, as ``struct<text, n_links>``.

    Links are unwrapped right to left until none remain. A link target extends to the last ``)`` in
    the text, so ``[a](http://x.test) keep (this) end`` becomes ``a end``. Counting links doubles
    the work; if ``counted`` is false, ``n_links`` stays 0.
    """
    unchanged = record(text="_text", n_links="if(_text IS NULL, NULL, 0)")
    unwrapped = _unwrapped("_text", counted)
    return let(
        "_text", text, f"if(contains(_text, '](http'), {unwrapped}, {unchanged})"
    )


def plain_text(body: str) -> str:
    """Normalize a raw body and replace its Markdown links with their anchor text."""
    return f"{links_unwrapped(normalized(body), counted=False)}.text"


def tokens(text: str) -> str:
    """Split plain text into word and punctuation tokens, preserving punctuation within words."""
    return f"regexp_extract_all({text}, {_regex_literal(lexicon.TOKEN)}, 0)"


def is_contraction(
    token: str, mapping: Mapping[str, str] = lexicon.CONTRACTIONS
) -> str:
    """Build a predicate that checks whether a token is a key of ``mapping``."""
    return f"{token} IN ({literals(mapping)})" if mapping else "false"


def _replace_tokens(
    token_array: str, mapping: Mapping[str, str], to_null: Sequence[str] = ()
) -> str:
    """Replace tokens according to ``mapping``, and set those in ``to_null`` to NULL."""
    if not mapping and not to_null:
        return token_array
    # IN is a hash lookup while map access is a linear scan, so only look up matching tokens.
    is_match = f"_token IN ({literals([*mapping, *to_null])})"
    replacement = f"map({literals(chain.from_iterable(mapping.items()))})[_token]"
    if to_null:
        replacement = f"if(_token IN ({literals(to_null)}), NULL, {replacement})"
    return f"transform({token_array}, _token -> if({is_match}, {replacement}, _token))"


def with_contractions(
    token_array: str, mapping: Mapping[str, str] = lexicon.CONTRACTIONS
) -> str:
    """Restore missing apostrophes in contractions."""
    return _replace_tokens(token_array, mapping)


def remove_urls(token_array: str) -> str:
    """Drop URL tokens; the tokens on either side of a dropped URL become adjacent."""
    return f"filter({token_array}, _token -> NOT _token RLIKE {_regex_literal(lexicon.WEB_ADDRESS)})"


def _tokens_without_urls(body: str) -> str:
    raw_tokens = tokens("_plain")
    may_have_url = "contains(_plain, '://') OR contains(_plain, 'www')"
    return let(
        "_plain",
        plain_text(body),
        f"if({may_have_url}, {remove_urls(raw_tokens)}, {raw_tokens})",
    )


def clean_tokens(body: str) -> str:
    """Clean and tokenize a raw body, keeping clause punctuation."""
    return with_contractions(_tokens_without_urls(body))


def words(token_array: str) -> str:
    """Replace each clause punctuation token with NULL."""
    is_clause_mark = (
        f"octet_length(_token) = 1 AND _token IN ({literals(lexicon.CLAUSE_MARKS)})"
    )
    return f"transform({token_array}, _token -> if({is_clause_mark}, NULL, _token))"


def clean_words(body: str) -> str:
    """Extract the words of a raw body, like ``words(clean_tokens(body))`` with one fewer pass."""
    return _replace_tokens(
        _tokens_without_urls(body), lexicon.CONTRACTIONS, lexicon.CLAUSE_MARKS
    )


def ngram_at(word_array: str, position: str, n: int) -> str:
    """Return the n-gram at a 0-based position, or NULL if it runs past the end of its clause."""
    elements = (f"get({word_array}, {position} + {offset})" for offset in range(n))
    return "concat(" + f", {literal(lexicon.JOINER)}, ".join(elements) + ")"


def ngrams_by_position(word_array: str, n: int) -> str:
    """Return the n-gram starting at each word, or NULL. ``word_array`` should be an identifier."""
    if n == lexicon.EMPTY_TERM:
        return f"array(if(array_join({ngrams_by_position(word_array, 2)}, '') = '', '', NULL))"
    if n == 1:
        return word_array
    last_words = f"slice({word_array}, {n}, array_size({word_array}))"
    joined = f"concat(_head, {literal(lexicon.JOINER)}, _last)"
    return f"zip_with({ngrams_by_position(word_array, n - 1)}, {last_words}, (_head, _last) -> {joined})"


def ngrams(word_array: str, orders: Sequence[int]) -> str:
    """Return all n-grams of the given lengths, grouped by length and then in text order."""
    ngram_arrays = ", ".join(ngrams_by_position("_words", n) for n in orders)
    return let(
        "_words",
        word_array,
        f"filter(concat({ngram_arrays}), _gram -> _gram IS NOT NULL)",
    )


def ngram_text(word_array: str, n: int) -> str:
    """Join the n-grams of length ``n`` with spaces. ``word_array`` should be an identifier."""
    return f"array_join({ngrams_by_position(word_array, n)}, ' ')"


def terms(body: str, orders: Sequence[int] = lexicon.MODEL_ORDERS) -> str:
    """Extract a raw body's model terms, keeping order and duplicates; empty for a NULL body."""
    return f"coalesce({ngrams(clean_words(body), orders)}, array())"


def term_text(body: str, orders: Sequence[int] = lexicon.MODEL_ORDERS) -> str:
    """Concatenate the n-gram text of each length, separated by a space even if one is empty."""
    parts = ", ' ', ".join(ngram_text("_words", n) for n in orders)
    return let("_words", clean_words(body), f"concat({parts})")


def clause_list(word_array: str) -> str:
    """Return the non-empty clauses, each as a string of space-separated words."""
    # Words never contain a line feed, so it is safe to use as the clause delimiter.
    clauses = f"split(array_join({word_array}, ' ', chr(10)), chr(10))"
    return f"array_remove(transform({clauses}, _line -> trim(_line)), '')"
