"""Detect credentials in text with a high-recall regex and a random forest false-positive filter.

The forest is trained on labelled findings. Its features are a candidate's length, character class
transitions, dictionary coverage, file path and surrounding words. Only Spark SQL and MLlib are
used.

Null or empty text has no findings, and a null path is treated as empty. Exact duplicate rows count
once. Null ids are preserved, other columns are ignored, and empty input produces no findings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.execution import spread
from threadmood.functions.syntax import double, identifier, literal
from threadmood.llm.corpus import sample_by_hash
from threadmood.llm.saved import ModelStore
from threadmood.operators.grouping import aggregate
from threadmood.operators.skew import skew_join
from threadmood.sources.scratch import ScratchDirectory, stored

# A candidate is a long run of characters typical of API keys, or the value in an assignment.
_KEY_CHARACTER = "[A-Za-z0-9_+/-]"
_ASSIGNED_VALUE = r"""(?<=[=:] ?["']?)(?!//)[^\s"',;&=:]{8,}+"""
_CANDIDATE = literal(
    f"(?<!{_KEY_CHARACTER})(?:{_ASSIGNED_VALUE}|{_KEY_CHARACTER}{{16,}}+)={{0,2}}"
)

_CONTEXT_CHARS = 60
_WORD_OR_SYMBOL = literal(r"""\p{L}+|[=:"']""")

# Length of the character n-grams (a-z only) used to measure dictionary coverage.
_NGRAM_SIZE = 4

_FINDING_COLUMNS = "doc_id", "path", "start", "candidate", "before", "after"

_CHARACTER_CLASSES = "[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"


def find_candidates(docs: DataFrame, path_col: str = "path") -> DataFrame:
    """Return one row per ``candidate`` with its ``doc_id``, ``path`` and zero-based ``start``.

    ``before`` and ``after`` hold the surrounding text. ``path_col`` names the input column that
    holds each document's source path.
    """
    texts = docs.selectExpr(
        "doc_id", f"coalesce(string({identifier(path_col)}), '') AS path", "text"
    )
    segments = spread(texts, docs).selectExpr(
        "doc_id",
        "path",
        "xxhash64(text) AS version",
        f"regexp_extract_all(text, {_CANDIDATE}, 0) AS candidate",
        f"split(text, {_CANDIDATE}) AS gap",
    )
    zipped = "posexplode_outer(arrays_zip(gap, candidate)) AS (number, piece)"
    segments = segments.selectExpr("doc_id", "path", "version", zipped).selectExpr(
        "* EXCEPT (piece)",
        "piece.candidate",
        "length(piece.gap) AS gap",
        f"left(piece.gap, {_CONTEXT_CHARS}) AS opening",
        f"right(piece.gap, {_CONTEXT_CHARS}) AS before",
    )
    window = "OVER (PARTITION BY doc_id, path, version ORDER BY number)"
    return (
        segments.where("number > 0 OR candidate IS NOT NULL")
        .distinct()
        .withColumn(
            "start",
            F.expr(f"sum(gap + length(candidate)) {window} - length(candidate)"),
        )
        .withColumn("after", F.expr(f"lead(opening) {window}"))
        .where("candidate IS NOT NULL")
        .select(*_FINDING_COLUMNS)
    )


def common_words(docs: DataFrame, size: int = 50_000) -> DataFrame:
    """Build a dictionary of the ``size`` most frequent alphabetic words, in column ``word``."""
    words = spread(docs.select("text"), docs).selectExpr(
        r"explode(split(text, '\\s')) AS word"
    )
    counts = (
        words.where(f"octet_length(word) BETWEEN {_NGRAM_SIZE} AND 30")
        .groupBy("word")
        .count()
    )
    counts = counts.where(r"if(count > 1, word RLIKE '^\\p{L}+$', false)")
    return counts.orderBy(F.desc("count"), "word").limit(size).select("word")


def _char_ngrams(column: str) -> str:
    return f"regexp_extract_all(lower({column}), '(?=([a-z]{{{_NGRAM_SIZE}}}))', 1)"


def _with_context_tokens(findings: DataFrame) -> DataFrame:
    """Add a ``cues`` column with each finding's path tokens and nearest words and symbols."""

    def prefixed_tokens(column: str, slice_template: str) -> str:
        tokens = (
            f"regexp_extract_all(lower(coalesce({column}, '')), {_WORD_OR_SYMBOL}, 0)"
        )
        return f"transform({slice_template.format(tokens)}, word -> concat('{column}:', word))"

    token_exprs = (
        prefixed_tokens("path", "{}"),
        prefixed_tokens("before", "slice(reverse({}), 1, 5)"),
        prefixed_tokens("after", "slice({}, 1, 2)"),
    )
    return findings.withColumn(
        "cues", F.expr(f"array_distinct(concat({', '.join(token_exprs)}))")
    )


def _with_features(
    findings: DataFrame, ngrams: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    candidates = findings.select("candidate").distinct()
    candidate_ngrams = candidates.selectExpr(
        "xxhash64(candidate) AS key", f"explode({_char_ngrams('candidate')}) gram"
    )
    # Safe to broadcast: there are at most 26 ** _NGRAM_SIZE distinct n-grams.
    coverage = aggregate(
        candidate_ngrams.join(F.broadcast(ngrams), "gram"),
        ["key"],
        n_covered="count(*)",
    )
    keyed = findings.withColumn("key", F.xxhash64("candidate"))
    transitions = (
        f"{a}(?={b})" for a in _CHARACTER_CLASSES for b in _CHARACTER_CLASSES
    )
    features = [
        "length(candidate)",
        f"coalesce(n_covered, 0) / greatest(length(candidate) - {_NGRAM_SIZE - 1}, 1)",
        *(
            f"regexp_count(candidate, '{pattern}') / greatest(length(candidate), 1)"
            for pattern in transitions
        ),
        *(f"int(array_contains(cues, {literal(token)}))" for token in vocabulary),
    ]
    vector = array_to_vector(F.expr(f"array({', '.join(features)})"))
    return _with_context_tokens(skew_join(keyed, coverage, "key", "left")).withColumn(
        "features", vector
    )


@dataclass(frozen=True)
class SecretFilter:
    """Random forest classifier for candidate secrets.

    If the training data lacked either class, ``forest`` is None and every candidate is flagged.
    """

    forest: RandomForestClassificationModel | None
    grams: DataFrame
    cues: Sequence[str]

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Classify each candidate, adding its predicted ``probability`` and ``is_secret`` flag."""
        candidates = stored(candidates.select(*_FINDING_COLUMNS), "candidates")
        if self.forest is None:
            scored = candidates.withColumn("probability", F.lit(1.0))
        else:
            scored = self.forest.transform(
                _with_features(candidates, self.grams, self.cues)
            )
            scored = scored.withColumn("probability", vector_to_array("probability")[1])
        is_secret = f"probability >= {double(threshold)} AS is_secret"
        return scored.selectExpr(*_FINDING_COLUMNS, "probability", is_secret)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the filter to a new folder so later scans do not need the labelled findings."""
        if self.forest is not None:
            self.forest.save(f"{folder}/forest")
        summary = {"has_forest": self.forest is not None, "cues": list(self.cues)}
        ModelStore(spark, folder).write(summary, grams=self.grams)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SecretFilter:
        store = ModelStore(spark, folder)
        summary, forest = store.summary(), None
        if summary["has_forest"]:
            forest = RandomForestClassificationModel.load(f"{folder}/forest")
        return cls(forest, store.table("grams"), summary["cues"])


def train_secret_filter(
    findings: DataFrame,
    dictionary: DataFrame,
    max_examples: int = 10_000,
    max_vocab_size: int = 100,
    n_trees: int = 40,
    max_depth: int = 10,
) -> SecretFilter:
    """Train on at most ``max_examples`` distinct findings labelled with ``is_secret``.

    ``findings`` needs the ``path``, ``candidate``, ``before`` and ``after`` columns from
    ``find_candidates``; rows with a null label or candidate are dropped. ``dictionary`` has one
    ``word`` per row. The ``max_vocab_size`` most frequent path and context tokens become features.
    """
    ngrams = stored(
        dictionary.selectExpr(f"explode({_char_ngrams('word')}) AS gram").distinct(),
        "grams",
    )
    input_cols = "path", "candidate", "before", "after"
    labelled = findings.selectExpr(*input_cols, "double(boolean(is_secret)) AS label")
    labelled = labelled.dropna(subset=["candidate", "label"]).distinct()
    with ScratchDirectory(findings.sparkSession, "findings") as scratch:
        examples = scratch.table(
            sample_by_hash(labelled, max_examples, *labelled.columns)
        )
        if examples.select("label").distinct().count() < 2:
            return SecretFilter(None, ngrams, ())
        counts = (
            _with_context_tokens(examples)
            .selectExpr("explode(cues) AS cue")
            .groupBy("cue")
            .count()
        )
        vocabulary = [
            row.cue
            for row in counts.orderBy(F.desc("count"), "cue").take(max_vocab_size)
        ]
        # Sort the bounded sample in a single partition so that training is deterministic.
        examples = _with_features(examples, ngrams, vocabulary).repartition(1)
        examples = examples.sortWithinPartitions(labelled.columns).select(
            "features", "label"
        )
        forest = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=0)
        return SecretFilter(forest.fit(scratch.table(examples)), ngrams, vocabulary)


def redact(
    docs: DataFrame, predictions: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each detected secret in ``text`` with ``mask``, preserving all rows and columns."""
    longest_first = (
        "sort_array(collect_set(struct(-length(candidate), candidate))).candidate"
    )
    detected = predictions.where("is_secret").selectExpr(
        "doc_id AS holder", "candidate"
    )
    secrets = aggregate(detected, ["holder"], secrets=longest_first)
    packed = docs.select(F.struct("*").alias("row"))
    masked = f"aggregate(secrets, row.text, (text, key) -> replace(text, key, {literal(mask)}))"
    redacted_row = F.col("row").withField(
        "text", F.expr(f"coalesce({masked}, row.text)")
    )
    packed = packed.join(secrets, F.expr("row.doc_id <=> holder"), "left")
    return packed.select(redacted_row.alias("row")).select("row.*")
