"""Model scoring: compute margins, probabilities and flags for both targets in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions import arithmetic, lookup, text
from threadmood.functions.lexicon import EMPTY_TERM
from threadmood.functions.syntax import double
from threadmood.model import TARGETS, SentimentModel
from threadmood.operators.skew import skew_join


def _sums_by_lookup(df: DataFrame, model: SentimentModel, detailed: bool) -> DataFrame:
    table = model.lookup_table
    vocabulary = table["term"].combine_chunks()
    weights = {target.weight: table[target.weight].to_numpy() for target in TARGETS}
    if "body" in df.columns:
        source = lookup.body_term_source("body", model.orders)
    else:
        source = lookup.tokenized_term_source("terms", model.orders)
    return df.withColumn(
        "_sums", lookup.weight_sums(source, vocabulary, weights, detailed)
    )


def _sums_by_join(df: DataFrame, model: SentimentModel, detailed: bool) -> DataFrame:
    """Sum term weights per distinct text via a join, then join back. Scales to any model size."""
    if "body" in df.columns:
        text_col = "body"
        terms_expr = text.terms("body", model.orders)
    elif EMPTY_TERM in model.orders:
        text_col = "terms"
        terms_expr = "split(terms, ' ')"
    else:
        text_col = "terms"
        terms_expr = "array_remove(split(terms, ' '), '')"
    with_digest = df.selectExpr("*", f"coalesce(sha2({text_col}, 256), '') AS _digest")
    distinct_texts = with_digest.select("_digest", text_col).distinct()
    text_terms = distinct_texts.selectExpr(
        "_digest", f"explode_outer(array_distinct({terms_expr})) AS term"
    )
    weights = model.weights.selectExpr("*", "term AS known_term")
    agg_exprs = [
        f"coalesce(sum({target.weight}), 0D) AS {target.weight}" for target in TARGETS
    ]
    if detailed:
        agg_exprs += [
            "count(term) AS n_terms",
            "sort_array(collect_list(known_term)) AS known_terms",
        ]
    weight_sums = (
        skew_join(text_terms, weights, "term", "left")
        .groupBy("_digest")
        .agg(F.expr(f"struct({', '.join(agg_exprs)}) AS _sums"))
    )
    return skew_join(with_digest, weight_sums, "_digest", "left").drop("_digest")


def add_margins(
    df: DataFrame, model: SentimentModel, detailed: bool = False
) -> DataFrame:
    """Add ``pos_margin`` and ``neg_margin``: the intercept plus the weight of each distinct term.

    Terms come from the raw ``body`` column if present, otherwise from the space-delimited ``terms``
    column of the enriched stage. ``detailed`` also adds ``n_terms`` and ``known_terms``.
    A model within its ``max_lookup_terms`` limit is applied map-side, without a shuffle.
    """
    add_sums = _sums_by_join if model.lookup_table is None else _sums_by_lookup
    new_columns = [
        f"{double(model.intercepts[target])} + _sums.{target.weight} AS {target.margin}"
        for target in TARGETS
    ]
    if detailed:
        new_columns += ["_sums.n_terms", "_sums.known_terms"]
    return add_sums(df, model, detailed).selectExpr("* EXCEPT (_sums)", *new_columns)


def is_flagged(margin: str, threshold: float) -> str:
    """Return SQL that is 1 if the margin's probability strictly exceeds the threshold, else 0."""
    return f"int({arithmetic.probability(margin)} > {double(threshold)})"


def score_comments(
    df: DataFrame, model: SentimentModel, detailed: bool = False
) -> DataFrame:
    """Add margins, the probabilities ``p_pos`` and ``p_neg``, and the flags ``pos`` and ``neg``.

    The flags are independent: both or neither may be 1.
    """
    new_columns = []
    for target in TARGETS:
        new_columns.append(
            f"{arithmetic.probability(target.margin)} AS {target.probability}"
        )
        new_columns.append(
            f"{is_flagged(target.margin, model.thresholds[target])} AS {target.flag}"
        )
    return add_margins(df, model, detailed).selectExpr("*", *new_columns)


def score_with_both(
    df: DataFrame, old: SentimentModel, new: SentimentModel
) -> DataFrame:
    """Score with two models, prefixing the ``old`` model's output columns with ``old_``."""
    score_columns = [
        name for t in TARGETS for name in (t.margin, t.probability, t.flag)
    ]
    old_scored = score_comments(df, old).withColumnsRenamed(
        {name: f"old_{name}" for name in score_columns}
    )
    return score_comments(old_scored, new)
