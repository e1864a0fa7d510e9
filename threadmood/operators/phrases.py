"""Corpus n-gram statistics: exact counts, discriminative phrases and sketch-based estimates."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.execution import materialize, spread
from threadmood.functions import dates, lookup, text
from threadmood.functions.lexicon import ALL_ORDERS
from threadmood.functions.syntax import explode_rows
from threadmood.model import TARGETS, SentimentModel, Target, stack_targets
from threadmood.operators.corpus import ScoredCorpus
from threadmood.operators.grouping import aggregate, top_per_group
from threadmood.sources.scratch import stored

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_HLL_BITS = 14

# Minimum number of hash shards for the term sketches, so that they merge in parallel.
_SKETCH_SHARDS = 64

# A frequent-items sketch with m counters overcounts by at most _SKETCH_ERROR * input size / m.
_SKETCH_ERROR = 3.5
_MAX_SKETCH_COUNTERS = 1_000_000
_MIN_SKETCH_ERROR = 1e-5


def _select_non_null_bodies(comments: DataFrame, *columns: str) -> DataFrame:
    return spread(
        comments.where("body IS NOT NULL").selectExpr("body", *columns), comments
    )


def ngram_counts(
    comments: DataFrame, orders: Sequence[int] = ALL_ORDERS, min_rows: int = 5
) -> DataFrame:
    """Count rows and occurrences for each n-gram that appears in at least ``min_rows`` comments."""
    source = lookup.body_term_source("body", orders)
    partial_counts = lookup.partial_ngram_counts(
        _select_non_null_bodies(comments), source, n_rows="1"
    )
    return aggregate(
        partial_counts.where(f"n != {lookup.ALL_ROWS}"),
        ["n", "ngram"],
        n_rows="sum(n_rows)",
        n_occurrences="sum(n_occurrences)",
    ).where(f"n_rows >= {min_rows}")


def top_phrases_by_flag(
    corpus: ScoredCorpus, orders: Sequence[int] = ALL_ORDERS, k: int = 25
) -> DataFrame:
    """Return the ``k`` n-grams with the largest ``gap`` per target and n-gram order.

    The gap is the fraction of flagged comments containing the n-gram minus the fraction of
    unflagged comments containing it. A target produces no rows if either group is empty.
    """
    count_exprs = {"n_rows": "copies"} | {
        f"n_{t.flag}": f"copies * {t.flag}" for t in TARGETS
    }
    partial_counts = lookup.partial_ngram_counts(
        corpus.texts(), lookup.body_term_source("body", orders), **count_exprs
    )
    counts = aggregate(
        partial_counts, ["n", "ngram"], **{name: f"sum({name})" for name in count_exprs}
    )
    counts = stored(counts, "phrases")
    totals = defaultdict(int)
    for row in counts.where(f"n = {lookup.ALL_ROWS}").collect():
        totals.update(row.asDict())

    def build_target_columns(target: Target) -> dict[str, str]:
        flagged_col = f"n_{target.flag}"
        return {
            "n_flagged": flagged_col,
            "n_other": f"n_rows - {flagged_col}",
            "all_flagged": f"{totals[flagged_col]}L",
            "all_other": f"{totals['n_rows'] - totals[flagged_col]}L",
        }

    by_target = counts.where(f"n != {lookup.ALL_ROWS}").selectExpr(
        "n", "ngram", stack_targets(build_target_columns)
    )
    # Scaled by the common denominator, the gap is an integer, so equal gaps tie exactly.
    gap_type = "BIGINT" if totals["n_rows"] < 2**32 else "DECIMAL(17, 0)"
    exact_gap = f"cast(n_flagged AS {gap_type}) * all_other - cast(n_other AS {gap_type}) * all_flagged"
    by_target = by_target.where("all_flagged > 0 AND all_other > 0")
    by_target = by_target.selectExpr("*", f"{exact_gap} AS exact_gap")
    group_keys = ["target", "n"]
    # Each top-k n-gram has one of the k largest gaps. Prefilter on those to avoid a full sort.
    top_gaps = top_per_group(
        by_target.select(*group_keys, "exact_gap").distinct(),
        group_keys,
        "exact_gap DESC",
        k,
    )
    candidates = by_target.join(
        F.broadcast(top_gaps), [*group_keys, "exact_gap"], "left_semi"
    )
    top_ngrams = top_per_group(candidates, group_keys, "exact_gap DESC, ngram", k)
    gap = "n_flagged / all_flagged - n_other / all_other AS gap"
    return top_ngrams.selectExpr(
        "target", "n", "rank", "ngram", "n_flagged", "n_other", gap
    )


def approx_ngram_cardinality(
    comments: DataFrame, orders: Sequence[int] = ALL_ORDERS
) -> DataFrame:
    """Count n-gram occurrences and estimate distinct n-grams per UTC month and overall (``all``).

    Only HyperLogLog sketches are shuffled. The overall estimate unions the monthly sketches.
    """
    month = f"coalesce({dates.epoch_month('created_utc')}, 'unknown') AS month"
    ngrams = explode_rows(
        {"n": str(n), "ngram": text.ngram_at("words", "position", n)} for n in orders
    )
    occurrences = (
        _select_non_null_bodies(comments, month)
        .selectExpr("month", f"{text.clean_words('body')} AS words")
        .selectExpr("*", "posexplode_outer(words) AS (position, word)")
        .selectExpr("month", ngrams)
    )
    monthly = aggregate(
        occurrences.where("ngram IS NOT NULL"),
        ["month", "n"],
        n_occurrences="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(ngram), {_HLL_BITS})",
    )
    return aggregate(
        monthly.withColumn("month", F.expr("explode(array(month, 'all'))")),
        ["month", "n"],
        n_occurrences="sum(n_occurrences)",
        n_distinct="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def approx_frequent_terms(
    comments: DataFrame,
    model: SentimentModel,
    min_share: float = 0.01,
    max_error: float = 0.002,
) -> DataFrame:
    """Find terms in roughly ``min_share`` or more of the comments, with an ``in_model`` flag.

    There are no false negatives, and ``n_rows`` overcounts by at most ``max_error`` times the
    number of comments. Only frequent-items sketches are shuffled. They are sized from the average
    text length and rebuilt with more counters if any shard exceeds the error bound.
    """
    # A sketch only reports terms whose frequency exceeds twice its error.
    max_error = min(max_error, min_share / 3)
    if max_error < _MIN_SKETCH_ERROR:
        raise ValueError(f"sketches cannot promise an error below {_MIN_SKETCH_ERROR}")
    n_comments, n_bytes = comments.selectExpr(
        "count(body)", "sum(octet_length(body))"
    ).first()
    distinct_terms = f"array_distinct({text.terms('body', model.orders)})"
    comment_terms = _select_non_null_bodies(comments).selectExpr(
        f"explode({distinct_terms}) AS term"
    )
    # Byte length is almost always an upper bound on the number of distinct terms in a text.
    total_counters = (
        _SKETCH_ERROR
        / max_error
        * max((n_bytes or 0) / max(n_comments, 1), _SKETCH_SHARDS)
    )
    while True:
        n_shards = max(_SKETCH_SHARDS, math.ceil(total_counters / _MAX_SKETCH_COUNTERS))
        counters_per_shard = math.ceil(total_counters / n_shards)
        sketches = aggregate(
            comment_terms.selectExpr("term", f"pmod(hash(term), {n_shards}) AS shard"),
            ["shard"],
            error=f"{_SKETCH_ERROR}D * count(*) / {counters_per_shard}",
            top=f"approx_top_k(term, {counters_per_shard}, {counters_per_shard})",
        )
        sketches = materialize(sketches)
        if sketches.where(f"error > {max_error * n_comments}").isEmpty():
            break
        total_counters *= 4
    counts = sketches.selectExpr("inline(top) AS (term, n_rows)")
    vocabulary = model.terms.selectExpr("term", "true AS known")
    return (
        counts.where(f"n_rows >= {min_share} * {n_comments}")
        .join(vocabulary, "term", "left")
        .selectExpr("term", "n_rows", "known IS NOT NULL AS in_model")
    )
