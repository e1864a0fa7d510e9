"""Vocabulary fitting and binary bag-of-words vectorization of comments."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.execution import materialize, repartition_by_row_count
from threadmood.functions import lookup, text, vectors
from threadmood.functions.lexicon import MODEL_ORDERS
from threadmood.model import MAX_VOCABULARY
from threadmood.operators.examples import Examples
from threadmood.operators.grouping import aggregate

MIN_ROWS_PER_TERM = 5

# Fitting runs one job per iteration, so task overhead outweighs the gain from smaller partitions.
ROWS_PER_FIT_TASK = 100_000


def _top_k_terms(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` terms by document frequency, breaking ties by ascending term."""
    if counts.count() <= k:
        return counts
    # Find the cutoff frequency first to avoid merging k rows from every partition.
    histogram = (
        counts.groupBy("n_rows").count().orderBy(F.desc("n_rows")).limit(k).collect()
    )
    cumulative = accumulate(n_terms for _, n_terms in histogram)
    cutoff = next(
        n_rows for (n_rows, _), n_terms in zip(histogram, cumulative) if n_terms >= k
    )
    return (
        counts.where(f"n_rows >= {cutoff}").orderBy(F.desc("n_rows"), "term").limit(k)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A size-limited table of ``term`` and ``n_rows``, with the n-gram orders used to build it."""

    table: DataFrame
    orders: tuple[int, ...]

    @cached_property
    def entries(self) -> pa.Table:
        """The table collected to the driver and sorted by term. Row position is feature index."""
        return self.table.toArrow().sort_by("term")

    @property
    def terms(self) -> pa.Array:
        return self.entries["term"].combine_chunks()


def fit_vocabulary(
    df: DataFrame,
    orders: Sequence[int] = MODEL_ORDERS,
    min_rows: int = MIN_ROWS_PER_TERM,
    max_terms: int = MAX_VOCABULARY,
    copies: str = "1",
) -> Vocabulary:
    """Fit a vocabulary of up to ``max_terms`` most frequent terms in at least ``min_rows`` rows.

    ``copies`` is a SQL expression for the number of rows that each input row represents.
    """
    distinct_terms = f"array_distinct({text.terms('body', orders)})"
    exploded = df.selectExpr(
        f"{copies} AS copies", f"explode({distinct_terms}) AS term"
    )
    counts = aggregate(exploded, ["term"], n_rows="sum(copies)").where(
        f"n_rows >= {min_rows}"
    )
    return Vocabulary(_top_k_terms(materialize(counts), max_terms), tuple(orders))


def vectorize(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``features``, a sparse vector with a 1 for each vocabulary term in the ``body``."""
    source = lookup.body_term_source("body", vocabulary.orders)
    return df.withColumn("features", lookup.term_vector(source, vocabulary.terms))


def list_features(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``features`` as a readable, sorted list of the distinct vocabulary terms in ``body``."""
    source = lookup.body_term_source("body", vocabulary.orders)
    return df.withColumn("features", lookup.term_list(source, vocabulary.terms))


@dataclass(frozen=True, eq=False)
class FeatureSet:
    """Vectorized examples whose ``rows`` have a ``features`` vector of size ``n_features``."""

    examples: Examples
    vocabulary: Vocabulary
    rows: DataFrame
    n_features: int

    def with_feature(self, expr: str) -> FeatureSet:
        """Return a copy with the numeric expression ``expr`` appended to the feature vector."""
        rows = materialize(
            self.rows.withColumn("features", vectors.append_feature("features", expr))
        )
        return replace(self, rows=rows, n_features=self.n_features + 1)


def featurize(
    examples: Examples,
    orders: Sequence[int] = MODEL_ORDERS,
    min_rows: int = MIN_ROWS_PER_TERM,
) -> FeatureSet:
    """Fit the vocabulary on all examples, including the holdout set, and vectorize them once."""
    vocabulary = fit_vocabulary(
        repartition_by_row_count(examples.rows, examples.n_rows), orders, min_rows
    )
    rows = materialize(vectorize(examples.rows, vocabulary).drop("id", "body"))
    n_partitions = max(1, math.ceil(examples.n_rows / ROWS_PER_FIT_TASK))
    return FeatureSet(
        examples, vocabulary, rows.coalesce(n_partitions), len(vocabulary.terms)
    )
