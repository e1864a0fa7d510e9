"""A robust-pruned nearest neighbour graph over one shard's vectors (Subramanya et al., 2019).

Search ranks by inner product, so edges lead toward the high-norm vectors that score best for most
queries. Pruning uses the distance between normalized vectors, so a node's edges are diverse in
direction. For unit vectors, both orderings are equivalent to Euclidean distance.

A graph is a matrix with one row of out-neighbours per node, padded with -1. Searches are batched
and run in lockstep, so each step takes only a few vectorized operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from threadmood.llm.kernels.arrays import run_ranks

_SEARCH_BATCH_SIZE = 128
_VISITS_PER_STEP = 4
_ENTRY_POINTS = 16


@dataclass(frozen=True)
class GraphParams:
    """Graph build parameters: ``degree`` edges per node, from a search of width ``build_beam``.

    An edge is pruned if a selected neighbour is ``relaxation`` times closer to its target than the
    node is. Values above 1 retain some long-range edges, which shorten search paths.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute inner products, with -inf for padding. Overflowed values are clamped above -inf."""
    products = (points[nodes] @ queries[:, :, None])[:, :, 0]
    return np.where(nodes >= 0, np.fmax(products, np.finfo(float).min), -np.inf)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]


def _beam_search_batch(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    rows = np.arange(len(queries))[:, None]
    beam = np.full((len(queries), beam_width), -1)
    n_entries = min(_ENTRY_POINTS, beam_width, len(graph))
    beam[:, :n_entries] = np.arange(n_entries)
    scores = _inner_products(points, beam, queries)
    unvisited = beam >= 0
    seen = np.zeros((len(queries), len(graph) + 1), bool)
    seen[:, :n_entries] = seen[:, -1] = True
    while unvisited.any():
        positions = _top_k_indices(
            np.where(unvisited, scores, -np.inf), _VISITS_PER_STEP
        )
        visited = np.where(unvisited[rows, positions], beam[rows, positions], -1)
        unvisited[rows, positions] = False
        discovered = []
        for node in visited.T[:, :, None]:
            neighbours = np.where(node >= 0, graph[node[:, 0]], -1)
            discovered.append(np.where(seen[rows, neighbours], -1, neighbours))
            seen[rows, neighbours] = True
        candidates = _compact_padding(np.hstack(discovered))
        scores = np.hstack([scores, _inner_products(points, candidates, queries)])
        top_k = rows, _top_k_indices(scores, beam_width)
        beam = np.hstack([beam, candidates])[top_k]
        scores = scores[top_k]
        unvisited = np.hstack([unvisited, candidates >= 0])[top_k]
    return beam


def _compact_padding(nodes: np.ndarray) -> np.ndarray:
    """Move padding to the end of each row and drop the columns that contain only padding."""
    return -np.sort(-nodes, axis=1)[:, : (nodes >= 0).sum(axis=1).max()]


def _batches(n_rows: int) -> list[slice]:
    starts = range(0, n_rows, _SEARCH_BATCH_SIZE)
    return [slice(start, start + _SEARCH_BATCH_SIZE) for start in starts]


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found by greedy search for each query, unordered."""
    batches = _batches(len(queries))
    return np.vstack(
        [
            _beam_search_batch(points, graph, queries[batch], beam_width)
            for batch in batches
        ]
    )


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select each node's edges, nearest first, skipping candidates occluded by a selected one."""
    order = np.argsort(-_inner_products(points, candidates, points[nodes]), axis=1)
    candidates = np.take_along_axis(candidates, order, axis=1)
    vectors = points[np.column_stack([nodes, candidates])]
    vectors /= np.sqrt(np.einsum("ncd,ncd->nc", vectors, vectors))[:, :, None]
    cosine_distances = 1 - vectors @ vectors.transpose(0, 2, 1)
    occludes = (
        params.relaxation**2 * cosine_distances[:, 1:, 1:]
        <= cosine_distances[:, :1, 1:]
    )
    eligible = candidates >= 0
    selected = np.zeros(candidates.shape, bool)
    capacity = np.full(len(nodes), params.degree)
    for rank in range(candidates.shape[1]):
        selected[:, rank] = accepted = eligible[:, rank] & (capacity > 0)
        eligible &= ~(occludes[:, rank] & accepted[:, None])
        capacity -= accepted
    return _compact_padding(np.where(selected, candidates, -1))


def _set_edges(graph: np.ndarray, nodes: np.ndarray, edges: np.ndarray) -> None:
    edges = edges[:, : graph.shape[1]]
    graph[nodes] = -1
    graph[nodes, : edges.shape[1]] = edges


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, params: GraphParams
) -> None:
    """Add edges back to new nodes from their neighbours, and prune any rows that overflow."""
    rows, columns = np.nonzero(graph[nodes] >= 0)
    targets, target_rows = np.unique(graph[nodes[rows], columns], return_inverse=True)
    order = np.argsort(target_rows, kind="stable")
    positions = run_ranks(target_rows[order])
    incoming = np.full((len(targets), positions.max() + 1), -1)
    incoming[target_rows[order], positions] = nodes[rows[order]]
    edges = _compact_padding(np.hstack([graph[targets], incoming]))
    _set_edges(graph, targets, edges)
    degrees = (edges >= 0).sum(axis=1)
    overflow_rows = np.flatnonzero(degrees > graph.shape[1])
    overflow_rows = overflow_rows[np.argsort(degrees[overflow_rows])]
    for batch_rows in (overflow_rows[batch] for batch in _batches(len(overflow_rows))):
        pruned = robust_prune(
            points, targets[batch_rows], _compact_padding(edges[batch_rows]), params
        )
        _set_edges(graph, targets[batch_rows], pruned)


def insertion_order(points: np.ndarray) -> np.ndarray:
    """Order by descending norm, so searches start at high-norm vectors. Shuffle similar norms."""
    norm_buckets = np.round(8 * np.log2(np.linalg.norm(points, axis=1)))
    return np.lexsort((np.random.default_rng(0).random(len(points)), -norm_buckets))


def build_graph(points: np.ndarray, params: GraphParams) -> np.ndarray:
    """Insert the points in order, in growing batches. The first few are the search entry points.

    Rows have capacity for 1.5 times the target degree, to avoid pruning on every insertion. A final
    edge from each node to the next makes the graph strongly connected.
    """
    graph = np.full((len(points), params.degree * 3 // 2), -1)
    n_inserted = 1
    while n_inserted < len(points):
        nodes = np.arange(
            n_inserted,
            min(n_inserted + min(n_inserted // 4 + 1, _SEARCH_BATCH_SIZE), len(points)),
        )
        candidates = beam_search(
            points, graph[:n_inserted], points[nodes], params.build_beam
        )
        _set_edges(graph, nodes, robust_prune(points, nodes, candidates, params))
        _add_reverse_edges(points, graph, nodes, params)
        n_inserted += len(nodes)
    return np.column_stack([graph, np.roll(np.arange(len(points)), -1)])
