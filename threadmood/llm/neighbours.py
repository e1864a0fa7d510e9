"""Approximate nearest neighbour search by inner product, with a robust-pruned graph per shard.

Vectors are hash-partitioned by id, so clustered data cannot skew the shards. Each shard builds its
own graph (``kernels.pruned_graph``), every query searches every shard, and the per-shard results
are merged. Identical vectors within a shard share one graph node.

A vector is dropped if it is null, empty or zero, if it has a null or non-finite component, or if
its id is null. Only vectors of the same dimension are compared. Duplicate rows count once, and
different queries with the same id share one result list. Other columns are ignored, and empty input
produces an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from threadmood.llm.corpus import arrow_schema
from threadmood.llm.kernels import pruned_graph
from threadmood.llm.kernels.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    run_ranks,
)
from threadmood.llm.kernels.pruned_graph import GraphParams
from threadmood.llm.saved import ModelStore
from threadmood.operators.grouping import aggregate
from threadmood.sources.scratch import stored

# Merge fan-in: the maximum number of result lists combined per query in one step.
_LISTS_PER_MERGE = 256

_NODE_SCHEMA = "shard int, dim int, node int, ids array<bigint>, vector array<double>, edges array<int>"
_SHARD_RESULT_SCHEMA = (
    "shard int, query_id bigint, found array<struct<distance: double, vec_id: bigint>>"
)


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .where(f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .selectExpr("*", "size(vector) AS dim")
    )


def _to_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return RaggedArray.from_arrow(rows).values.reshape(len(rows), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def _search_shard(nodes: pa.Table, queries: pa.Table, k: int, beam: int) -> dict:
    """Find each query's top ``k`` in one shard. ``distance`` is the negated exact inner product."""
    nodes = nodes.sort_by("node")
    points = _to_matrix(nodes["vector"])
    ids = RaggedArray.from_arrow(nodes["ids"])
    ids = ids.where(concat_ranges(0, ids.sizes) <= k)
    query_vectors = _to_matrix(queries["vector"])
    query_ids = queries["vec_id"].to_numpy()
    beams = pruned_graph.beam_search(
        points, _to_matrix(nodes["edges"]), query_vectors, beam
    )
    scores = np.array(
        [(points[idx] * query).sum(axis=1) for idx, query in zip(beams, query_vectors)]
    )
    candidates = ids.take(beams[beams >= 0])
    rows = np.nonzero(beams >= 0)[0][candidates.owners]
    scores = scores[beams >= 0][candidates.owners]
    order = np.lexsort((candidates.values, -scores, rows))
    order = order[candidates.values[order] != query_ids[rows[order]]]
    order = order[run_ranks(rows[order]) < k]
    top_k = pa.StructArray.from_arrays(
        [-scores[order], candidates.values[order]], ["distance", "vec_id"]
    )
    offsets = pa.array(
        sizes_to_offsets(np.bincount(rows[order], minlength=len(query_vectors))),
        pa.int32(),
    )
    neighbours = pa.ListArray.from_arrays(offsets, top_k)
    return {"shard": queries["shard"], "query_id": query_ids, "found": neighbours}


@dataclass(frozen=True)
class GraphIndex:
    """Sharded graph index with one row per node: ``shard``, ``vector``, its ``ids`` and ``edges``."""

    nodes: DataFrame
    n_shards: int

    def search(
        self, queries: DataFrame, k: int, beam: int = 128, block_queries: int = 4_096
    ) -> DataFrame:
        """Find the approximate top ``k`` neighbours of each query (``vec_id``, ``embedding``).

        Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the inner product as ``score``.
        Self-matches are excluded and ties go to the smaller id. A wider ``beam`` improves recall.
        Each task searches one shard with about ``block_queries`` queries.
        """
        beam_width = max(beam, k + 1)
        schema = arrow_schema(_SHARD_RESULT_SCHEMA)

        def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            if len(nodes) == 0 or len(query_block) == 0:
                return schema.empty_table()
            return pa.table(
                _search_shard(nodes, query_block, k, beam_width), schema=schema
            )

        queries = _valid_vectors(queries)
        n_blocks = max(1, math.ceil(queries.count() / block_queries))
        keys = ("shard", "block", "dim")
        n_tasks = self.n_shards * n_blocks
        shard_queries = queries.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {n_blocks})) AS block",
            f"explode(sequence(0, {self.n_shards - 1})) AS shard",
        )
        nodes = self.nodes.selectExpr(
            "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
        )
        nodes, shard_queries = (
            df.repartition(n_tasks, *keys).groupBy(*keys)
            for df in (nodes, shard_queries)
        )
        results = nodes.cogroup(shard_queries).applyInArrow(
            search_shard, _SHARD_RESULT_SCHEMA
        )
        n_lists = self.n_shards
        merge_expr = (
            f"slice(array_distinct(sort_array(flatten(collect_list(found)))), 1, {k})"
        )
        while True:
            results = results.selectExpr(
                f"shard div {_LISTS_PER_MERGE} AS shard", "query_id", "found"
            )
            results = aggregate(results, ["query_id", "shard"], found=merge_expr)
            if (n_lists := math.ceil(n_lists / _LISTS_PER_MERGE)) == 1:
                break
        return results.selectExpr(
            "query_id", "posexplode(found) AS (place, near)"
        ).selectExpr(
            "query_id", "place + 1 AS rank", "near.vec_id", "0 - near.distance AS score"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the index to a new folder so later searches can skip building the graphs."""
        ModelStore(spark, folder).write({"n_shards": self.n_shards}, nodes=self.nodes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> GraphIndex:
        store = ModelStore(spark, folder)
        return cls(**store.summary(), nodes=store.table("nodes"))


def build_graph_index(
    vectors: DataFrame, params: GraphParams = GraphParams(), shard_rows: int = 8_192
) -> GraphIndex:
    """Index all valid (``vec_id``, ``embedding``) rows in shards of about ``shard_rows`` rows.

    Search cost grows with the shard count, so make shards as large as task memory and time allow.
    """
    schema = arrow_schema(_NODE_SCHEMA)

    def build_shard(rows: pa.Table) -> pa.Table:
        points, nodes = np.unique(
            _to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        ids = RaggedArray(
            rows["vec_id"].to_numpy()[np.argsort(nodes)],
            sizes_to_offsets(np.bincount(nodes)),
        )
        order = pruned_graph.insertion_order(points)
        columns = {
            "shard": rows["shard"][: len(points)],
            "dim": rows["dim"][: len(points)],
            "node": np.arange(len(points), dtype=np.int32),
            "ids": ids.distinct().take(order).to_arrow(),
            "vector": _to_list_array(points[order]),
            "edges": _to_list_array(
                pruned_graph.build_graph(points[order], params).astype(np.int32)
            ),
        }
        return pa.table(columns, schema=schema)

    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    sharded = _valid_vectors(vectors).selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {n_shards})) AS shard"
    )
    shards = sharded.repartitionById(n_shards, "shard").groupBy("shard", "dim")
    return GraphIndex(
        stored(shards.applyInArrow(build_shard, _NODE_SCHEMA), "graph-index"), n_shards
    )
