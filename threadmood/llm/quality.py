"""Document quality classification using positive-unlabelled (PU) learning.

Training needs only trusted documents and the unlabelled corpus, with no negative examples. The
class prior (the fraction of good documents) is estimated over the full corpus, and
``kernels.pu_learning`` then minimises the non-negative risk on two bounded samples.

A score depends only on the document's full text, so identical texts get identical scores. Null text
is treated as empty. If the corpus has no trusted documents, every text scores 0.5 and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.execution import spread
from threadmood.llm.corpus import sample_by_hash, map_texts, text_bytes
from threadmood.llm.kernels import pu_learning
from threadmood.llm.kernels.arrays import RaggedArray
from threadmood.llm.kernels.pu_learning import FeatureEncoding, LinearModel
from threadmood.llm.kernels.text_features import TextFeatures
from threadmood.llm.kernels.words import iter_slices
from threadmood.llm.saved import ModelStore
from threadmood.sources.scratch import ScratchDirectory

THRESHOLD = 0.5

_SCORE_BINS = 1_000


@dataclass(frozen=True)
class QualityClassifier:
    """Linear PU classifier. ``prior`` estimates the training corpus's fraction of good documents."""

    model: LinearModel | None
    prior: float | None

    def _probability(self) -> Column:
        if (model := self.model) is None:
            return F.lit(THRESHOLD)

        def score_texts(texts):
            batches = (
                TextFeatures.of(texts[rows].to_pylist()) for rows in iter_slices(texts)
            )
            return pa.array(np.concatenate([[], *map(model.probabilities, batches)]))

        return F.arrow_udf(score_texts, "double")(text_bytes())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 for good, else 0) per row."""
        scored = spread(docs).select("doc_id", self._probability().alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows predicted to be good, preserving all columns."""
        return docs.where(self._probability() >= THRESHOLD)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a new folder so later crawls can be scored consistently."""
        arrays = (
            vars(self.model.encoding) | {"weights": self.model.weights}
            if self.model
            else {}
        )
        serialized = {name: values.tolist() for name, values in arrays.items()}
        ModelStore(spark, folder).write({"prior": self.prior, "arrays": serialized})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityClassifier:
        summary = ModelStore(spark, folder).summary()
        arrays = {name: np.array(values) for name, values in summary["arrays"].items()}
        weights = arrays.pop("weights", None)
        return cls(
            LinearModel(FeatureEncoding(**arrays), weights) if arrays else None,
            summary["prior"],
        )


def _sample_features(
    docs: DataFrame, ids: DataFrame, limit: int, salt: str
) -> TextFeatures:
    """Sample at most ``limit`` documents with the given ids and collect their features."""

    def extract_features(doc_ids: pa.Array, texts: list[bytes]) -> Iterator[dict]:
        features = TextFeatures.of(texts)
        measures = list(features.measures)
        buckets = features.buckets.to_arrow()
        yield {"doc_id": doc_ids, "measures": measures, "buckets": buckets}

    sampled_ids = sample_by_hash(ids.dropna().distinct(), limit, "doc_id", F.lit(salt))
    texts = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    with ScratchDirectory(docs.sparkSession, "examples") as scratch:
        texts = scratch.table(texts.groupBy("doc_id").agg(F.max("text").alias("text")))
        schema = "doc_id bigint, measures array<double>, buckets array<smallint>"
        rows = map_texts(texts, extract_features, schema).toArrow().sort_by("doc_id")
    measures = RaggedArray.from_arrow(rows["measures"]).values.reshape(
        len(rows), -1 if len(rows) else 0
    )
    return TextFeatures(measures, RaggedArray.from_arrow(rows["buckets"]))


def _score_histogram(ranker: LinearModel, texts: TextFeatures) -> np.ndarray:
    bins = (ranker.probabilities(texts) * _SCORE_BINS).astype(np.int64)
    return np.bincount(bins, minlength=_SCORE_BINS + 1)


def _corpus_histogram(docs: DataFrame, rankers: Sequence[LinearModel]) -> np.ndarray:
    def count_bins(_: pa.Array, texts: list[bytes]) -> Iterator[dict]:
        features = TextFeatures.of(texts)
        counts = sum(_score_histogram(ranker, features) for ranker in rankers)
        yield {"bin": np.flatnonzero(counts), "n": counts[counts > 0]}

    totals = (
        map_texts(docs, count_bins, "bin bigint, n bigint")
        .groupBy("bin")
        .sum("n")
        .collect()
    )
    return np.bincount(*zip(*totals), minlength=_SCORE_BINS + 1)


def _estimate_prior(
    docs: DataFrame, positives: TextFeatures, unlabelled: TextFeatures
) -> float:
    """Estimate the class prior by comparing two-fold held-out positive scores with corpus scores."""
    indices = np.arange(max(len(positives), 2)) % len(positives)
    folds = [positives.take(indices[start::2]) for start in (0, 1)]
    rankers = [pu_learning.fit_ranker(fold, unlabelled) for fold in folds]
    held_out_histogram = sum(map(_score_histogram, rankers, reversed(folds)))
    return pu_learning.estimate_prior(
        held_out_histogram, _corpus_histogram(docs, rankers)
    )


def fit_quality_classifier(
    docs: DataFrame,
    trusted: DataFrame,
    max_examples: int = 5_000,
    prior: float | None = None,
) -> QualityClassifier:
    """Train a classifier using the documents whose ``doc_id`` is in ``trusted`` as positives.

    The weights are fitted on at most ``max_examples`` trusted and ``max_examples`` unlabelled
    documents, each with at most 64 KB of features. ``prior`` is estimated if not provided, which
    requires a representative sample of a few hundred good documents in ``trusted``.

    Ids from both tables are deduplicated, and null or unknown ids are dropped.
    """
    ids = docs.select("doc_id")
    trusted_ids = (
        trusted.select("doc_id").distinct().join(ids.distinct(), "doc_id", "left_semi")
    )
    positives = _sample_features(docs, trusted_ids, max_examples, "trusted")
    if len(positives) == 0:
        return QualityClassifier(None, prior)
    unlabelled = _sample_features(docs, ids, max_examples, "unlabelled")
    if prior is None:
        prior = _estimate_prior(docs, positives, unlabelled)
    return QualityClassifier(
        pu_learning.fit_non_negative_risk(positives, unlabelled, prior), prior
    )
