"""Signature trees over token sets, and a dual-tree traversal for set similarity joins."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from threadmood.llm.kernels.arrays import RaggedArray

_MAX_LEAF_SIZE = 16


@dataclass(frozen=True, eq=False)
class Node:
    """A tree node with its member sets, the OR of their token bitmaps, and their size range."""

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    children: tuple[Node, ...] = ()


class Signatures:
    """Token bitmaps of non-empty sets, for joining at a Jaccard threshold of ``percent``.

    Each token that occurs in at least two sets is assigned its own bit; other tokens get none. The
    popcount of the AND of two bitmaps is therefore the exact overlap for two sets. For two nodes,
    it is an upper bound on the overlap of any pair of sets from their subtrees.
    """

    def __init__(self, sets: RaggedArray, percent: int):
        _, token_ids, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        token_to_bit = np.cumsum(counts > 1) - 1
        shared_bits = RaggedArray(token_to_bit[token_ids], sets.bounds).where(
            counts[token_ids] > 1
        )
        word, bit = np.divmod(shared_bits.values, 64)
        self.bitmaps = np.zeros((len(sets), token_to_bit[-1] // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self.bitmaps,
            (shared_bits.owners, word),
            np.uint64(1) << bit.view(np.uint64),
        )
        self.first_bits = np.full(len(sets), len(counts))
        np.minimum.at(self.first_bits, shared_bits.owners, shared_bits.values)
        self.sizes, self.percent = sets.sizes, percent

    def tree(self, members: np.ndarray) -> Node:
        """Build a balanced tree, sorted by first set bit since similar sets usually share it."""
        return self._node(
            members[np.lexsort((self.sizes[members], self.first_bits[members]))]
        )

    def _node(self, members: np.ndarray) -> Node:
        sizes = self.sizes[members]
        if len(members) <= _MAX_LEAF_SIZE:
            bitmap = np.bitwise_or.reduce(self.bitmaps[members])
            children = ()
        else:
            children = left, right = tuple(map(self._node, np.array_split(members, 2)))
            bitmap = left.bitmap | right.bitmap
        return Node(members, bitmap, int(sizes.min()), int(sizes.max()), children)

    def _links(self, overlap, left_size, right_size):
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def may_link(self, left: Node, right: Node) -> bool:
        """Return whether the upper bound on the nodes' Jaccard similarity meets the threshold."""
        common_bits = int(np.bitwise_count(left.bitmap & right.bitmap).sum())
        max_overlap = min(common_bits, left.largest, right.largest)
        return self._links(
            max_overlap,
            max(left.smallest, max_overlap),
            max(right.smallest, max_overlap),
        )

    def leaf_pairs(self, left: Node, right: Node) -> Iterator[tuple[Node, Node]]:
        """Yield leaf pairs from two trees, or within one, pruning nodes that cannot match."""
        if not self.may_link(left, right):
            return
        if len(left.members) < len(right.members):
            left, right = right, left
        if not left.children:
            yield left, right
        elif left is right:
            first, second = left.children
            for pair in (first, first), (first, second), (second, second):
                yield from self.leaf_pairs(*pair)
        else:
            for child in left.children:
                yield from self.leaf_pairs(child, right)

    def join(self, left: Node, right: Node) -> np.ndarray:
        """Return a (set id, set id, overlap) row per similar pair in two trees or a self-join."""
        results = [np.zeros((0, 3), np.int64)]
        for left_leaf, right_leaf in self.leaf_pairs(left, right):
            left_ids = left_leaf.members
            right_ids = right_leaf.members
            intersections = self.bitmaps[left_ids, None] & self.bitmaps[right_ids]
            overlaps = np.bitwise_count(intersections).sum(axis=2, dtype=np.int64)
            is_similar = self._links(
                overlaps, self.sizes[left_ids, None], self.sizes[right_ids]
            )
            rows, columns = np.nonzero(
                np.triu(is_similar, 1) if left_leaf is right_leaf else is_similar
            )
            results.append(
                np.column_stack(
                    [left_ids[rows], right_ids[columns], overlaps[rows, columns]]
                )
            )
        return np.concatenate(results)


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node 0 .. n - 1 with the smallest node id in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
