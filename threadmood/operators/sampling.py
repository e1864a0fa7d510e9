"""Deterministic sampling for low-cost trial runs and estimates."""

from __future__ import annotations

import math
import zlib

from pyspark.sql import DataFrame

from threadmood.functions.syntax import double
from threadmood.model import SentimentModel
from threadmood.operators.corpus import (
    filter_to_regions,
    pool,
    score_corpus,
    count_flags,
)
from threadmood.operators.examples import SEED
from threadmood.operators.rates import rates
from threadmood.sources.regions import region_dimension

FRACTION = 0.2


def _poisson_cdf(mean: float) -> list[float]:
    """Return the Poisson CDF at 0, 1, 2, ..., truncated once it is 1 to double precision."""
    cdf, cumulative = [], 0.0
    for k in range(math.ceil(mean + 10 * math.sqrt(mean) + 10)):
        cumulative += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        cdf.append(cumulative)
    return cdf


def sample_rows(
    df: DataFrame, fraction: float = FRACTION, replace: bool = True, seed: int = SEED
) -> DataFrame:
    """Sample each row of a Parquet scan ``fraction`` times on average, without a shuffle.

    Sampling hashes the seed with the file name, file size and row index, so the same files give
    the same sample regardless of input splits, directory location or task retries.
    A DataFrame with no input files is sampled by partition ID and row position instead.
    """
    if fraction < 0 or fraction > 1 and not replace:
        raise ValueError(
            "fraction must not be negative, nor above 1 without replacement"
        )
    cdf = _poisson_cdf(fraction) if replace and fraction else [1 - fraction]
    file_row_id = "_metadata.file_name, _metadata.file_size, _metadata.row_index"
    row_id = file_row_id if df.inputFiles() else "monotonically_increasing_id()"
    uniform = (
        f"shiftrightunsigned(xxhash64({seed}L, {row_id}), 11) / {2**53} AS _uniform"
    )
    n_draws = " + ".join(f"int(_uniform >= {double(threshold)})" for threshold in cdf)
    sampled = df.selectExpr("*", uniform).selectExpr(
        "*", f"explode(array_repeat(0, {n_draws})) _draw"
    )
    return sampled.drop("_uniform", "_draw")


def sample_inputs(
    comments: DataFrame,
    submissions: DataFrame,
    fraction: float = FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Sample both tables independently, which scales their join by ``fraction`` squared."""
    # Derive a second seed; a shared one would correlate the draws for rows at the same position.
    submission_seed = zlib.crc32(f"submissions {seed}".encode())
    return (
        sample_rows(comments, fraction, seed=seed),
        sample_rows(submissions, fraction, seed=submission_seed),
    )


def sampled_state_rates(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    fraction: float = FRACTION,
    seed: int = SEED,
    regions: DataFrame | None = None,
) -> DataFrame:
    """Estimate every region's rates from a sample of comments, with sample size ``n_sampled``."""
    sampled = sample_rows(comments, fraction, seed=seed)
    counts = count_flags(
        filter_to_regions(score_corpus(sampled, submissions, model), regions), "state"
    )
    region_names = (
        region_dimension(comments.sparkSession)
        if regions is None
        else regions.select("state")
    )
    region_counts = pool(
        counts.unionByName(region_names, allowMissingColumns=True), "state"
    )
    return rates(region_counts, "state", "n_comments AS n_sampled")
