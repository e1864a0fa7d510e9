"""A MinHash index for containment search of short items in long texts, partitioned by item size.

A full text and a short item have near-zero Jaccard similarity, even if one contains the other.
Items are therefore partitioned by size, from w to 2w - 1 shingles, and each partition is probed
with the signatures of windows of w shingles (based on Zhu et al., 2016).

Consider an item of q shingles, a fraction t of which appear anywhere in a text. For one hash
function, the item's minimum shingle is in the text with probability t, and is then also the minimum
of its window with probability at least q / (q + w - 1). This converts the containment threshold to
a required number of MinHash collisions (votes), with a false negative rate below 1e-9.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np

from threadmood.llm.kernels.arrays import (
    RaggedArray,
    sizes_to_offsets,
    find,
    mix64,
    concat_ranges,
    run_starts,
)

_N_HASHES = 64
_FALSE_NEGATIVE_RATE = 1e-9
_MAX_FILTER_SLOTS = 2**23
_VOTE_BATCH_SIZE = 2**18
_MULTIPLIERS = mix64(np.arange(1, _N_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1


def required_votes(collision_prob: float) -> int:
    """Return the vote threshold, given the per-hash collision probability of a true match."""
    pmf = (
        math.comb(_N_HASHES, votes)
        * collision_prob**votes
        * (1 - collision_prob) ** (_N_HASHES - votes)
        for votes in range(_N_HASHES)
    )
    return max(1, sum(cdf <= _FALSE_NEGATIVE_RATE for cdf in accumulate(pmf)))


class _SizePartition:
    """MinHash signatures of the items with ``window`` to ``2 * window - 1`` shingles."""

    def __init__(
        self, items: RaggedArray, item_ids: np.ndarray, window: int, threshold: float
    ):
        partition_items = items.take(item_ids)
        hashes = partition_items.values.astype(np.uint32)
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(hashes * multiplier, partition_items.bounds[:-1])
                for multiplier in _MULTIPLIERS
            ]
        )
        order = np.argsort(minhashes)
        self.values = minhashes[order]
        self.items = np.tile(item_ids, _N_HASHES)[order]
        self.occupied = np.zeros(
            min(64 << len(minhashes).bit_length(), _MAX_FILTER_SLOTS), bool
        )
        self.occupied[self.values & (len(self.occupied) - 1)] = True
        self.window = window
        self.votes = required_votes(threshold * window / (2 * window - 1))

    def _probes(self, texts: RaggedArray) -> np.ndarray:
        """Return the window MinHashes that may match an item, as sorted ``text << 32 | hash``."""
        n_windows = -(-texts.sizes // self.window)
        text_ids = np.repeat(np.arange(len(texts)), n_windows)
        starts = texts.bounds[text_ids] + concat_ranges(0, n_windows) * self.window
        positions = np.minimum(
            starts + np.arange(self.window)[:, None], texts.bounds[text_ids + 1] - 1
        )
        windows = texts.values.astype(np.uint32)[positions]
        probes = []
        for multiplier in _MULTIPLIERS:
            minhashes = (windows * multiplier).min(axis=0)
            filter_hits = np.flatnonzero(
                self.occupied.take(minhashes & (len(self.occupied) - 1))
            )
            probes.append(text_ids[filter_hits] << 32 | minhashes[filter_hits])
        return np.unique(np.concatenate(probes))

    def candidates(self, texts: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text id, item ids) for each text with items that reach the vote threshold.

        A phrase shared by many items produces a vote for each of them. Votes are therefore counted
        in small batches of texts, so they never use much more memory than the index itself.
        """
        probes = self._probes(texts)
        text_ids = probes >> 32
        minhashes = probes.astype(np.uint32)
        match_starts = np.searchsorted(self.values, minhashes)
        n_items = np.searchsorted(self.values, minhashes, "right") - match_starts
        text_starts = np.flatnonzero(run_starts(text_ids))
        batch_starts = text_starts[
            run_starts(sizes_to_offsets(n_items)[text_starts] // _VOTE_BATCH_SIZE)
        ]
        for start, end in pairwise([*batch_starts, len(probes)]):
            sizes = n_items[start:end]
            pair_text_ids = np.repeat(text_ids[start:end], sizes)
            pairs = (
                pair_text_ids << 32
                | self.items[concat_ranges(match_starts[start:end], sizes)]
            )
            pairs, votes = np.unique(pairs, return_counts=True)
            pairs = pairs[votes >= self.votes]
            matched_text_ids, group_starts = np.unique(pairs >> 32, return_index=True)
            yield from zip(
                matched_text_ids, np.split(pairs & 0xFFFFFFFF, group_starts[1:])
            )


class ContainmentIndex:
    """Finds items (sorted shingle sets) whose containment in a text is at least ``percent``."""

    def __init__(self, items: RaggedArray, percent: int):
        self.items, self.percent = items, percent
        _, size_classes = np.frexp(items.sizes)
        self.partitions = [
            _SizePartition(
                items, np.flatnonzero(size_classes == c), 2 ** (c - 1), percent / 100
            )
            for c in np.unique(size_classes[items.sizes > 0]).tolist()
        ]

    def matches(self, texts: RaggedArray) -> np.ndarray:
        """Return a (text, item, overlap) row per verified match. Texts are ordered shingles."""
        results = [np.zeros((0, 3), np.int64)]
        for partition in self.partitions:
            for text_id, item_ids in partition.candidates(texts):
                candidates = self.items.take(item_ids)
                overlaps = candidates.sums(
                    find(np.sort(texts[text_id]), candidates.values) >= 0
                )
                rows = np.column_stack(
                    [np.full(len(item_ids), text_id), item_ids, overlaps]
                )
                results.append(rows[100 * overlaps >= self.percent * candidates.sizes])
        return np.concatenate(results)
