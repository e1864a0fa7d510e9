"""Queries that clean, tokenize and analyze the text of stored comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmood.execution import spread
from threadmood.functions.registry import run_sql_with_views
from threadmood.operators import phrases, text
from threadmood.sources.archive import Archive

_COMMENTS_PER_SALT = 25_000

# Salt the join to avoid skew: a large thread's comments are split across salt values (``lane``) and
# its story is replicated to each. Sanitize after the join, since it roughly triples the body size.
COMMENTS_WITH_STORIES = f"""
    WITH replies AS (SELECT id, three(link_id) AS story_id, body FROM comments),
    busy AS (
        SELECT story_id, ceil(count(*) / {_COMMENTS_PER_SALT}) AS lanes
        FROM replies GROUP BY story_id HAVING count(*) > {_COMMENTS_PER_SALT}
    ),
    c AS (
        SELECT /*+ BROADCAST(busy) */
            id, story_id, body, pmod(xxhash64(id), coalesce(lanes, 1)) AS lane
        FROM replies LEFT JOIN busy USING (story_id)
    ),
    s AS (
        SELECT /*+ BROADCAST(busy) */
            id, title, explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane
        FROM submissions LEFT JOIN busy ON id = story_id
    )
    SELECT c.id, s.id AS submission_id, s.title, sanitize(c.body) AS san
    FROM c JOIN s ON s.id = c.story_id AND s.lane = c.lane
"""

_JOINED_TOKENS = "array_join(tokens, ' ') AS tokens"


def _load_comments(spark: SparkSession, folder: str) -> DataFrame:
    return spread(Archive(spark, folder).comments)


def _unwrapped(spark: SparkSession, folder: str) -> DataFrame:
    return text.unwrap_links(text.normalize_text(_load_comments(spark, folder)))


def _tokens_with_contractions(spark: SparkSession, folder: str) -> DataFrame:
    return text.restore_contractions(text.tokenize(_unwrapped(spark, folder)))


def unwrap_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's lowercased text with Markdown web links unwrapped, and a link count."""
    return _unwrapped(spark, folder).selectExpr("id", "text", "n_links")


def tokenize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's word and punctuation tokens, and the token count."""
    tokens_df = text.tokenize(_unwrapped(spark, folder))
    return tokens_df.selectExpr("id", _JOINED_TOKENS, "array_size(tokens) AS n_tokens")


def restore_contractions(spark: SparkSession, folder: str) -> DataFrame:
    """Restore missing apostrophes in each comment's tokens, so both spellings map to one term."""
    return _tokens_with_contractions(spark, folder).selectExpr(
        "id", _JOINED_TOKENS, "n_restored"
    )


def split_clauses(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per punctuation-delimited clause of each comment."""
    clauses_df = text.explode_clauses(text.clean_tokens(_load_comments(spark, folder)))
    return clauses_df.selectExpr("id", "clause_no", "clause", "n_words")


def sanitize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's parsed text and its within-clause unigrams, bigrams and trigrams."""
    return text.sanitize_table(_load_comments(spark, folder)).selectExpr(
        "id", *text.SANITIZED_COLUMNS
    )


def sql_over_comments(
    spark: SparkSession, folder: str, sql: str = COMMENTS_WITH_STORIES
) -> DataFrame:
    """Run SQL against the ``comments`` and ``submissions`` views.

    The ``three`` and ``sanitize`` SQL functions are available. The default query returns each
    comment's story and cleaned text.
    """
    archive = Archive(spark, folder)
    return run_sql_with_views(
        spark, sql, comments=spread(archive.comments), submissions=archive.submissions
    )


def ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unigrams, bigrams and trigrams that appear in at least five comments."""
    return phrases.ngram_counts(Archive(spark, folder).comments)


def approx_ngram_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct n-grams per month and overall, for vocabulary sizing."""
    return phrases.approx_ngram_cardinality(Archive(spark, folder).comments)


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find terms in roughly 1% or more of comments, and flag those in the model's vocabulary."""
    archive = Archive(spark, folder)
    return phrases.approx_frequent_terms(archive.comments, archive.model)
