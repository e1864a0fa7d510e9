"""DataFrame transformations for text cleaning. All use built-in functions and need no shuffle.

Apply ``normalize_text``, ``unwrap_links``, ``tokenize``, ``restore_contractions`` and ``drop_urls``
in that order. ``sanitize_table`` and ``feature_terms`` run the full pipeline in one call.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions import lexicon, text

SANITIZED_COLUMNS = ("parsed_text", "unigrams", "bigrams", "trigrams")


def _with_expressions(df: DataFrame, **expressions: str) -> DataFrame:
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def normalize_text(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Add ``text``, the lowercased input with tabs and line feeds replaced by spaces."""
    return _with_expressions(df, text=text.normalized(text_col))


def unwrap_links(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Unwrap Markdown web links, storing the result in ``text`` and their count in ``n_links``."""
    unwrapped_df = _with_expressions(df, _unwrapped=text.links_unwrapped(text_col))
    return _with_expressions(
        unwrapped_df, text="_unwrapped.text", n_links="_unwrapped.n_links"
    ).drop("_unwrapped")


def tokenize(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens``, an array of words and clause delimiters."""
    return _with_expressions(df, tokens=text.tokens(text_col))


def restore_contractions(
    df: DataFrame,
    tokens_col: str = "tokens",
    mapping: Mapping[str, str] = lexicon.CONTRACTIONS,
) -> DataFrame:
    """Restore missing apostrophes in ``tokens`` and count the replacements in ``n_restored``."""
    matches_expr = (
        f"filter({tokens_col}, _token -> {text.is_contraction('_token', mapping)})"
    )
    restored_expr = text.with_contractions(tokens_col, mapping)
    return _with_expressions(
        df, tokens=restored_expr, n_restored=f"array_size({matches_expr})"
    )


def drop_urls(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Set ``tokens`` to the input tokens with URLs removed."""
    return _with_expressions(df, tokens=text.remove_urls(tokens_col))


def clean_tokens(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Add ``tokens`` by applying all five cleaning steps to the raw text."""
    return _with_expressions(df, tokens=text.clean_tokens(text_col))


def unigrams(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Add ``unigrams``, the tokens excluding clause delimiters."""
    return _with_expressions(df, unigrams=text.ngrams(text.words(tokens_col), [1]))


def bigrams(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Add ``bigrams``, the adjacent word pairs within each clause."""
    return _with_expressions(df, bigrams=text.ngrams(text.words(tokens_col), [2]))


def trigrams(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Add ``trigrams``, the adjacent word triples within each clause."""
    return _with_expressions(df, trigrams=text.ngrams(text.words(tokens_col), [3]))


def explode_clauses(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Explode to one row per non-empty clause, adding ``clause_no``, ``clause`` and ``n_words``."""
    explode_expr = (
        f"posexplode({text.clause_list(text.words(tokens_col))}) AS (clause_no, clause)"
    )
    word_count_expr = (
        "octet_length(clause) - octet_length(replace(clause, ' ', '')) + 1"
    )
    return _with_expressions(df.selectExpr("*", explode_expr), n_words=word_count_expr)


def sanitize_table(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Add space-separated ``parsed_text``, ``unigrams``, ``bigrams`` and ``trigrams`` columns."""
    tokens_df = _with_expressions(df, _clean_tokens=text.clean_tokens(text_col))
    return _with_expressions(
        _with_expressions(tokens_df, _clean_words=text.words("_clean_tokens")),
        parsed_text="array_join(_clean_tokens, ' ')",
        unigrams=text.ngram_text("_clean_words", 1),
        bigrams=text.ngram_text("_clean_words", 2),
        trigrams=text.ngram_text("_clean_words", 3),
    ).drop("_clean_tokens", "_clean_words")


def feature_terms(
    df: DataFrame,
    text_col: str = "body",
    orders: Sequence[int] = lexicon.MODEL_ORDERS,
    keep_empty: bool = False,
) -> DataFrame:
    """Add ``terms``, the space-separated n-grams used as model input (empty for null text).

    ``keep_empty`` selects the legacy format, which has an empty term for each order with no
    n-grams. If ``orders`` includes ``EMPTY_TERM``, splitting on spaces also yields that term.
    """
    if lexicon.EMPTY_TERM in orders:
        return _with_expressions(
            df, terms=f"array_join({text.terms(text_col, orders)}, ' ')"
        )
    terms_expr = text.term_text(f"coalesce({text_col}, '')", sorted(orders))
    return _with_expressions(
        df, terms=terms_expr if keep_empty else f"rtrim({terms_expr})"
    )
