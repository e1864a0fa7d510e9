import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from threadmood.llm import neighbours
from threadmood.llm.neighbours import build_graph_index
from threadmood.sources.constants import create_dataframe


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def test_recall_against_brute_force_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_LISTS_PER_MERGE", 2)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4_500, 24)) * rng.uniform(0.5, 2, (4_500, 1))
    points[::3] = points[0] * 3
    vectors = embeddings(spark, enumerate(points.tolist()))
    index = build_graph_index(vectors, shard_rows=1_500)
    assert index.nodes.selectExpr("sum(size(ids))").first()[0] == len(points)
    results = index.search(
        vectors.where("vec_id % 50 = 0"), k=20, beam=48, block_queries=50
    ).collect()
    ground_truth = set()
    for query_id in range(0, len(points), 50):
        ranked_ids = np.argsort(-(points * points[query_id]).sum(axis=1), kind="stable")
        ground_truth |= {
            (query_id, int(vec_id))
            for vec_id in ranked_ids[ranked_ids != query_id][:20]
        }
    assert len(results) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.95 * len(ground_truth)
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for row in results:
        assert row.score == pytest.approx(
            points[row.query_id] @ points[row.vec_id], rel=1e-12
        )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0, -1.0]),
        (2, [-1.0, 0.0]),
        (5, [1.0]),
    ]
    vectors = embeddings(
        spark,
        [*valid_rows, *valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
    )
    results = build_graph_index(vectors).search(
        vectors.where("vec_id NOT IN (2, 3, 4)"), k=20
    )
    assert sorted(results.collect()) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]


def test_empty_tables(spark):
    vectors = embeddings(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = embeddings(spark, [])
    assert build_graph_index(empty_df).search(vectors, k=3).count() == 0
    assert build_graph_index(vectors).search(empty_df, k=3).count() == 0
