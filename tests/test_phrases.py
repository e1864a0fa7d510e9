"""Test that n-grams are counted in batches and that totals do not depend on batch boundaries."""

import pytest

from tests.support import (
    bag,
    create_bodies_df,
    comment,
    configured,
    table,
    create_word_model,
)
from threadmood.functions import lookup
from threadmood.operators import phrases
from threadmood.operators.corpus import score_corpus
from threadmood.sources import schemas


def max_operator_rows(df) -> int:
    """Execute the query and return the largest output row count of any physical plan operator."""

    def max_subtree_rows(node) -> int:
        children = node.children()
        rows_metric = node.metrics().get("numOutputRows")
        node_rows = rows_metric.get().value() if rows_metric.isDefined() else 0
        return max(
            [
                node_rows,
                *(max_subtree_rows(children.apply(i)) for i in range(children.size())),
            ]
        )

    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        return max_subtree_rows(df._jdf.queryExecution().executedPlan())


def test_ngram_counts_does_not_explode_occurrences(spark):
    counts_df = phrases.ngram_counts(create_bodies_df(spark, ["a b c d a b"] * 500))
    assert max_operator_rows(counts_df) <= 500
    assert (2, "a_b", 500, 1_000) in bag(counts_df)


@pytest.mark.parametrize("slice_bytes", [1, 16, 2**20])
def test_ngram_counts_are_independent_of_slice_size(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(lookup, "_SLICE_BYTES", slice_bytes)
    bodies_df = create_bodies_df(
        spark, ["", "a_b c. a b_c", None, "?!", "A b C", "c c"]
    ).coalesce(1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert sorted(phrases.ngram_counts(bodies_df, min_rows=1).collect()) == [
            (1, "a", 2, 2),
            (1, "a_b", 1, 1),
            (1, "b", 1, 1),
            (1, "b_c", 1, 1),
            (1, "c", 3, 4),
            (2, "a_b", 1, 1),
            (2, "a_b_c", 1, 2),
            (2, "b_c", 1, 1),
            (2, "c_c", 1, 1),
            (3, "a_b_c", 1, 1),
        ]


def test_top_phrases_ranks_only_top_k_candidates(spark, monkeypatch):
    peak_row_counts = []
    ranked_row_counts = []
    original_stored = phrases.stored
    original_top_per_group = phrases.top_per_group

    def spy_stored(df, purpose):
        peak_row_counts.append(max_operator_rows(df))
        return original_stored(df, purpose)

    def spy_top_per_group(df, *args):
        ranked_row_counts.append(df.count())
        return original_top_per_group(df, *args)

    monkeypatch.setattr(phrases, "stored", spy_stored)
    monkeypatch.setattr(phrases, "top_per_group", spy_top_per_group)
    rows = [
        comment(str(i), "z good y x" if i % 2 else f"x rare{i}") for i in range(400)
    ]
    input_dfs = table(spark, schemas.COMMENTS_SCHEMA, rows), table(
        spark, schemas.SUBMISSIONS_SCHEMA, [{"id": "s"}]
    )
    top_phrases_df = phrases.top_phrases_by_flag(
        score_corpus(*input_dfs, create_word_model(spark)), [1], k=2
    )
    assert sorted(top_phrases_df.collect()) == [
        ("positive", 1, 1, "good", 200, 0, 1.0),
        ("positive", 1, 2, "y", 200, 0, 1.0),
    ]
    assert max(peak_row_counts) <= 400 and max(ranked_row_counts) <= 4
