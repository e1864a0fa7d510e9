"""Predefined queries that take ``(spark, folder)`` and run an operator over a full corpus table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm import (
    decontamination,
    jaccard,
    katz,
    line_dedup,
    mixing,
    url_filter,
    warc,
)
from threadmood.llm.corpus import read_table
from threadmood.llm.neighbours import build_graph_index
from threadmood.llm.quality import QualityClassifier, fit_quality_classifier
from threadmood.llm.url_filter import ALLOW, BLOCK, SiteRule
from threadmood.sources import storage

# Target fraction of tokens per language in the resampled corpus.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)

LANGUAGE_MODEL_ORDER = 2


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}")


def _held_out_from_quality() -> Column:
    return _in_fold(1, 3)


def quality_classifier(
    spark: SparkSession, docs: DataFrame, folder: str
) -> QualityClassifier:
    """Train a quality classifier on the documents labelled good, holding out a third of them."""
    train_labels = read_table(spark, folder, "labels").where(~_held_out_from_quality())
    return fit_quality_classifier(docs, train_labels.where("quality = 1"))


def language_rates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fit sampling rates to ``LANGUAGE_WEIGHTS``, trusting ``lang`` only for labelled documents."""
    labelled_ids = read_table(spark, folder, "labels").select("doc_id")
    labels = docs.selectExpr("doc_id", "lang AS domain").join(
        labelled_ids, "doc_id", "left_semi"
    )
    posteriors = mixing.fit_domain_classifier(docs, labels).memberships(docs)
    return mixing.fit_sampling_rates(posteriors, LANGUAGE_WEIGHTS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    scores = quality_classifier(spark, docs, folder).score(docs)
    held_out = _held_out_from_quality().alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 5-word shingle count and component at Jaccard similarity 0.8."""
    return jaccard.similarity_components(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarise each page's capture."""
    archive_dir = storage.new_workspace(spark, "warc")
    warc.write_warc(read_table(spark, folder, "pages"), archive_dir)
    captures = warc.assemble_captures(
        warc.read_warc(spark, archive_dir).drop("payload")
    )
    return warc.summarize_captures(captures)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    deduped = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product of every 20th embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return build_graph_index(vectors).search(vectors.where("vec_id % 20 = 0"), k=20)


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's language posterior and its sampling rate for the target weights."""
    return language_rates(spark, read_table(spark, folder, "documents"), folder)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL using rules mined from pages labelled low quality or toxic."""
    pages = read_table(spark, folder, "pages")
    labels = read_table(spark, folder, "labels")
    labels = labels.selectExpr(
        "doc_id AS page_id", "quality = 0 OR toxic = 1 AS blocked"
    )
    rules = url_filter.mine_url_rules(pages.join(labels.distinct(), "page_id"))
    return url_filter.classify_urls(pages, rules, SITE_RULES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on 6/7 of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 7)
    model_dir = storage.new_workspace(spark, "language-model")
    model = katz.fit_katz(docs.where(~held_out), model_dir, LANGUAGE_MODEL_ORDER)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.unigrams.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item and which item matches best."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return decontamination.contamination_report(*tables)
