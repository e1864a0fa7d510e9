"""The scored corpus and the count aggregations shared by all reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from threadmood.execution import fits_broadcast, spread
from threadmood.functions.lexicon import MODEL_ORDERS
from threadmood.model import SentimentModel
from threadmood.operators.columns import select_comment_facts, count_story_copies
from threadmood.operators.filters import filter_usable_comments
from threadmood.operators.grouping import aggregate
from threadmood.operators.joins import (
    join_regions,
    join_story_copies,
    join_submissions,
    with_story_copies,
)
from threadmood.operators.scoring import score_comments
from threadmood.operators.skew import skew_join
from threadmood.operators.text import feature_terms
from threadmood.sources import schemas

Transform = Callable[[DataFrame], DataFrame]

STORY_COLUMNS = ("title", "story_score")

# A counts table has grouping keys plus these measures: total rows, and rows with each flag set.
COUNT_COLUMNS = ("n_comments", "n_pos", "n_neg")


def prepare_comment_facts(comments: DataFrame, sarcasm: str = "marker") -> DataFrame:
    """Filter and project the usable comments, partitioned for text processing."""
    return spread(
        select_comment_facts(filter_usable_comments(comments, sarcasm)), comments
    )


def enrich_comments(
    comments: DataFrame, submissions: DataFrame, orders: Sequence[int] = MODEL_ORDERS
) -> DataFrame:
    """Build the enriched stage: tokenize usable comments and join them to their submissions."""
    tokenized = feature_terms(prepare_comment_facts(comments), orders=orders)
    return join_submissions(tokenized, submissions, comments).select(
        schemas.ENRICHED_SCHEMA.names
    )


@dataclass(frozen=True)
class ScoredCorpus:
    """A lazily scored corpus: comments, submissions and a ``score`` transform to apply.

    Deferring the work lets each report choose the cheapest plan. State reports filter comments
    before scoring, and most reports pre-aggregate per submission before joining, which reduces
    even a megathread to a few rows. Scoring runs before the join to avoid shuffling comment text.
    """

    comments: DataFrame
    submissions: DataFrame
    score: Transform
    sarcasm: str = "marker"
    filters: tuple[Transform, ...] = ()

    def _unscored(self) -> DataFrame:
        facts = select_comment_facts(
            filter_usable_comments(self.comments, self.sarcasm)
        )
        for filter_fn in self.filters:
            facts = filter_fn(facts)
        return facts

    @cached_property
    def facts(self) -> DataFrame:
        """The usable comments with their scores, before the join to submissions."""
        return self.score(spread(self._unscored(), self.comments))

    def texts(self) -> DataFrame:
        """Return scored comments that match a submission, with its ``copies``, for text analysis."""
        facts = with_story_copies(self._unscored(), self.submissions, self.comments)
        return self.score(spread(facts, self.comments))

    def pairs(self) -> DataFrame:
        """Return one row per (comment, submission) pair, with all columns from both sides."""
        return join_submissions(self.facts, self.submissions, self.comments)

    def rows(self) -> DataFrame:
        """Return the joined rows projected to the scored stage schema."""
        return self.pairs().select(schemas.SCORED_SCHEMA.names)

    def weighted(self, *story_columns: str) -> DataFrame:
        """Join only the given submission columns, collapsing duplicates into a ``copies`` count."""
        return join_story_copies(
            self.facts, self.submissions, self.comments, *story_columns
        )


# Reports accept either a persisted scored stage or a lazily scored corpus.
Scored = DataFrame | ScoredCorpus


def score_corpus(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    sarcasm: str = "marker",
) -> ScoredCorpus:
    """Return a corpus that lazily scores every usable comment with ``model``."""
    return ScoredCorpus(
        comments, submissions, partial(score_comments, model=model), sarcasm
    )


def filter_to_regions(scored: Scored, regions: DataFrame | None = None) -> Scored:
    """Keep comments whose flair matches a name in ``regions`` (US states by default)."""
    region_filter = partial(join_regions, regions=regions)
    if isinstance(scored, ScoredCorpus):
        return replace(scored, filters=(*scored.filters, region_filter))
    return region_filter(scored)


def sum_over_pairs(
    corpus: ScoredCorpus, keys: dict[str, str], **sums: str
) -> DataFrame:
    """Sum comment-side values per key over all (comment, submission) pairs, without join fan-out.

    ``keys`` maps output names to a submission column or a comment-side expression. Values are
    weighted by the submission's ``copies``, and pre-aggregated per submission if the join needs
    a shuffle.
    """
    story_keys = [name for name in keys if name in STORY_COLUMNS]
    comment_keys = {"submission_id": "submission_id"}
    comment_keys |= {name: sql for name, sql in keys.items() if name not in story_keys}
    values = corpus.facts.selectExpr(
        *(f"{v} AS {k}" for k, v in (comment_keys | sums).items())
    )
    story_counts = count_story_copies(corpus.submissions, *story_keys)
    if not fits_broadcast(story_counts):
        values = aggregate(
            values, list(comment_keys), **{name: f"sum({name})" for name in sums}
        )
    joined = values.join(story_counts, "submission_id")
    return aggregate(
        joined, list(keys), **{name: f"sum({name} * copies)" for name in sums}
    )


def count_flags(scored: Scored, *columns: str, **derived: str) -> DataFrame:
    """Count total and flagged rows, grouped by ``columns`` and the ``derived`` expressions."""
    keys = {name: name for name in columns} | derived
    if isinstance(scored, ScoredCorpus):
        return sum_over_pairs(scored, keys, n_comments="1", n_pos="pos", n_neg="neg")
    keyed = scored.selectExpr(
        *(f"{sql} AS {name}" for name, sql in keys.items()), "pos", "neg"
    )
    return aggregate(
        keyed, list(keys), n_comments="count(*)", n_pos="sum(pos)", n_neg="sum(neg)"
    )


def weighted_counts(df: DataFrame, weight_expr: str) -> DataFrame:
    """Convert scored rows to counts weighted by ``weight_expr``. Negative weights retract rows."""
    return df.selectExpr(
        *schemas.JOINED_SCHEMA.names,
        f"{weight_expr} AS n_comments",
        f"{weight_expr} * pos AS n_pos",
        f"{weight_expr} * neg AS n_neg",
    )


def row_level_counts(scored: Scored) -> DataFrame:
    """Return the full scored rows, each with counts for the joined pairs it represents."""
    if isinstance(scored, ScoredCorpus):
        return weighted_counts(scored.weighted(*STORY_COLUMNS), "copies")
    return weighted_counts(scored, "1L")


def pool(counts: DataFrame, *keys: str) -> DataFrame:
    """Roll up counts by ``keys``. Always derive rates from summed counts, not from other rates."""
    return aggregate(
        counts, keys, **{name: f"coalesce(sum({name}), 0)" for name in COUNT_COLUMNS}
    )


def apply_id_join_fanout(counts: DataFrame) -> DataFrame:
    """Scale row counts to match the ``join_predictions`` fan-out without generating k * k rows.

    In that join each row matches every row with the same id, keeping its own keys and ``pos``
    and taking ``neg`` from the matched row.
    """
    id_totals = aggregate(
        counts, ["id"], id_rows="sum(n_comments)", id_neg="sum(n_neg)"
    )
    return skew_join(counts, id_totals, "id", "left").selectExpr(
        *schemas.JOINED_SCHEMA.names,
        "n_comments * id_rows AS n_comments",
        "n_pos * id_rows AS n_pos",
        "n_comments * id_neg AS n_neg",
    )
