"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document i a posterior p(i, d)
over domains. With a sampling rate r(i) >= 0, the expected token count of domain d is

    total(d) = sum over i of r(i) * tokens(i) * p(i, d)

Projected gradient descent fits the rates to minimise the squared error against the target counts.
Each step is one aggregation over a narrow table. Only built-in Spark SQL functions are used.

Text is tokenised on ASCII whitespace. A null or blank text has no tokens, and its posterior equals
the class priors. Rows that share a ``doc_id`` (including null) are treated as one document: their
token counts are summed and they get a single rate. Empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.execution import spread
from threadmood.functions.syntax import double, identifier, literal, literals
from threadmood.llm.corpus import sample_by_hash
from threadmood.llm.saved import ModelStore
from threadmood.operators.grouping import aggregate
from threadmood.sources.scratch import ScratchDirectory, stored

_WORD_BUCKETS = 2**17
_MAX_DOMAINS = 100

# Interpolation weight of the global word distribution when smoothing each domain's distribution.
_SMOOTHING = 0.1

# Checkpoint the rates at this step interval to keep the query plan small.
_STEPS_PER_TABLE = 8


def _hash_tokens(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per hashed token. Texts without tokens keep a row with a null ``bucket``."""
    words = docs.selectExpr(
        *passthrough_cols, r"explode_outer(split(text, '\\s')) AS word"
    )
    bucket = f"if(word != '', xxhash64(word) & {_WORD_BUCKETS - 1}, NULL) AS bucket"
    return words.selectExpr(*passthrough_cols, bucket)


@dataclass(frozen=True)
class DomainPosteriors:
    """Per-document ``n_tokens`` and ``posterior``, an array in the same order as ``domains``."""

    rows: DataFrame
    domains: Sequence[str]


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with domain priors and per-domain log likelihoods of each word bucket."""

    priors: Mapping[str, float]
    likelihoods: DataFrame

    def memberships(self, docs: DataFrame) -> DomainPosteriors:
        """Compute each document's domain posterior from its full text.

        Naive Bayes assumes independent words, so it is overconfident on long texts. Dividing the
        log likelihood by the square root of the token count keeps posteriors soft for mixed texts.
        """
        domain_indices = range(len(self.priors))
        # Safe to broadcast: at most _WORD_BUCKETS rows of _MAX_DOMAINS values.
        words = _hash_tokens(spread(docs), "doc_id").join(
            F.broadcast(self.likelihoods), "bucket", "left"
        )
        sum_exprs = {f"log_{d}": f"coalesce(sum(log_{d}), 0)" for d in domain_indices}
        logits = ", ".join(
            f"{double(math.log(prior))} + log_{d} / sqrt(greatest(n_tokens, 1))"
            for d, prior in enumerate(self.priors.values())
        )
        odds = "transform(logits, x -> exp(x - array_max(logits))) AS odds"
        posterior = "transform(odds, x -> x / aggregate(odds, 0D, (a, b) -> a + b)) AS posterior"
        posteriors = (
            aggregate(words, ["doc_id"], n_tokens="count(bucket)", **sum_exprs)
            .selectExpr("*", f"CAST(array({logits}) AS array<double>) AS logits")
            .selectExpr("*", odds)
            .selectExpr("doc_id", "n_tokens", posterior)
        )
        return DomainPosteriors(stored(posteriors, "memberships"), list(self.priors))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a new folder for reuse on unlabelled corpora."""
        summary = {"priors": dict(self.priors)}
        ModelStore(spark, folder).write(summary, likelihoods=self.likelihoods)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DomainClassifier:
        store = ModelStore(spark, folder)
        return cls(**store.summary(), likelihoods=store.table("likelihoods"))


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DomainClassifier:
    """Train on at most ``max_examples`` distinct (``doc_id``, ``domain``) rows of ``labels``.

    Rows with a null or unknown id or a null domain are dropped. If none remain, the classifier has
    no domains.
    """
    valid = labels.selectExpr("doc_id", "string(domain) AS domain").dropna().distinct()
    valid = valid.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    with ScratchDirectory(docs.sparkSession, "domains") as scratch:
        sample = scratch.table(sample_by_hash(valid, max_examples, "doc_id", "domain"))
        sizes = dict(
            sample.groupBy("domain").count().orderBy("domain").take(_MAX_DOMAINS + 1)
        )
        if len(sizes) > _MAX_DOMAINS:
            raise ValueError(f"the labels name more than {_MAX_DOMAINS} domains")
        examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        aggs = {
            f"n_{d}": f"count_if(domain = {literal(name)})"
            for d, name in enumerate(sizes)
        }
        words = _hash_tokens(spread(examples, docs), "domain").where(
            "bucket IS NOT NULL"
        )
        counts = scratch.table(aggregate(words, ["bucket"], n="count(*)", **aggs))
        n_total, *n_by_domain = (
            total or 1 for total in counts.groupBy().sum("n", *aggs).first()
        )
        smoothing_term = f"n * {double(_SMOOTHING / n_total)}"
        log_exprs = (
            f"ln(n_{d} * {double((1 - _SMOOTHING) / n_tokens)} + {smoothing_term}) AS log_{d}"
            for d, n_tokens in enumerate(n_by_domain)
        )
        likelihoods = stored(counts.selectExpr("bucket", *log_exprs), "likelihoods")
    return DomainClassifier(
        {k: n / sum(sizes.values()) for k, n in sizes.items()}, likelihoods
    )


def _expected_domain_tokens(df: DataFrame, rate: str, n_domains: int) -> list[float]:
    sums = (
        f"coalesce(sum({rate} * n_tokens * posterior[{d}]), 0)"
        for d in range(n_domains)
    )
    return list(df.selectExpr("count(*)", *sums).first())[1:]


def _target_token_counts(
    available: Mapping[str, float], weights: Mapping[str, float], scale: float
) -> list[float]:
    """Split the weighted domains' combined tokens by weight, then scale every domain's count."""
    if scale < 0 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights and scale must be finite and not negative")
    active_weights = {
        name: weights[name] for name in weights if available.get(name, 0) > 0
    }
    per_weight = sum(map(available.get, active_weights)) / (
        sum(active_weights.values()) or 1
    )
    reweighted = {name: weight * per_weight for name, weight in active_weights.items()}
    return [
        scale * reweighted.get(name, n_tokens) for name, n_tokens in available.items()
    ]


def fit_sampling_rates(
    posteriors: DomainPosteriors,
    weights: Mapping[str, float],
    scale: float = 1.0,
    max_rate: float = 10.0,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Add each document's most likely ``domain``, sampling ``rate`` and number of ``copies``.

    The mix targets ``scale`` times the corpus token count. Domains in ``weights`` split their
    combined share in those proportions, other domains keep their share, and domains absent from the
    corpus are ignored. Rates are clipped to [0, ``max_rate``], so an infeasible target is matched
    as closely as those bounds allow.

    The objective is the sum of (total - target)**2 / available over domains, where available is the
    domain's token count before resampling; this scaling allows a step size of 1. The descent starts
    from uniform rates, uses Nesterov momentum, and stops when either all residuals or all updates,
    relative to the available tokens, are below ``tolerance``. ``copies`` is the rate after
    stochastic rounding, made deterministic by hashing the id.
    """
    domains, df = posteriors.domains, posteriors.rows
    available = _expected_domain_tokens(df, "1", len(domains))
    targets = _target_token_counts(dict(zip(domains, available)), weights, scale)
    initial_rate = min(scale, max_rate)
    df = df.selectExpr(
        "*", f"{double(initial_rate)} AS rate", f"{double(initial_rate)} AS before"
    )
    totals = prev_totals = [initial_rate * n_tokens for n_tokens in available]

    def relative_diffs(left: Sequence[float], right: Sequence[float]) -> list[float]:
        return [
            (a - b) / n_tokens if n_tokens else 0.0
            for a, b, n_tokens in zip(left, right, available)
        ]

    with ScratchDirectory(df.sparkSession, "rates") as scratch:
        for step in range(1, max_steps + 1):
            momentum = (step - 1) / (step + 2)
            lookahead = [
                curr + momentum * (curr - prev)
                for curr, prev in zip(totals, prev_totals)
            ]
            gradient_terms = (
                f"posterior[{d}] * {double(diff)}"
                for d, diff in enumerate(relative_diffs(targets, lookahead))
            )
            updated = " + ".join(
                ["rate", f"{double(momentum)} * (rate - before)", *gradient_terms]
            )
            projected = F.expr(f"least(greatest({updated}, 0), {double(max_rate)})")
            df = df.withColumns({"rate": projected, "before": F.col("rate")})
            if step % _STEPS_PER_TABLE == 0:
                df = scratch.table(df)
            prev_totals, totals = totals, _expected_domain_tokens(
                df, "rate", len(domains)
            )
            residuals, deltas = relative_diffs(targets, totals), relative_diffs(
                totals, prev_totals
            ) + relative_diffs(totals, lookahead)
            if (
                min(max(map(abs, values), default=0) for values in (residuals, deltas))
                < tolerance
            ):
                break
        argmax = "int(array_position(posterior, array_max(posterior))) - 1"
        domain = f"string(get(array({literals(domains)}), {argmax})) AS domain"
        uniform = f"shiftrightunsigned(xxhash64(doc_id, 'mix'), 32) / {2**32}"
        copies = f"int(floor(rate + {uniform})) AS copies"
        rates = df.selectExpr("doc_id", "n_tokens", domain, "posterior", "rate", copies)
        return stored(rates, "rates")


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, preserving its columns.

    Adds ``domain``, ``rate`` and a zero-based ``copy_no``, replacing any columns with those names.
    """
    added_cols = "domain", "rate", "copy_no"
    other_cols = [
        identifier(name) for name in docs.columns if name.lower() not in added_cols
    ]
    packed = docs.select(
        F.col("doc_id").alias("own_id"), F.struct(other_cols).alias("row")
    )
    sampled = packed.join(rates.where("copies > 0"), F.expr("own_id <=> doc_id"))
    return sampled.selectExpr(
        "row.*", "domain", "rate", "explode(sequence(0, copies - 1)) AS copy_no"
    )
