"""A minimal perfect hash function using about 3.3 bits per key (Limasset et al., 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is the rank of its bit, i.e. the
number of set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from threadmood.llm.kernels.arrays import sizes_to_offsets, mix64

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] + mix64(keys[:, 1] + np.uint64(level))) % np.uint64(n_bits)
    ).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys, each a pair of unsigned 64-bit integers, one-to-one onto 0 .. n - 1."""

    level_bits: list[int]
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for the given keys, which must be distinct."""
        levels = []
        while len(keys):
            n_bits = -(-len(keys) * _BITS_PER_KEY // 64) * 64
            positions = _bit_positions(keys, len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls([len(level) for level in levels], bits.view(np.uint64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to another key's slot, or to -1."""
        word_ranks = sizes_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_bits in enumerate(self.level_bits):
            word, bit = np.divmod(
                level_offset + _bit_positions(keys[pending], level, n_bits), 64
            )
            prefix_bits = self.words[word] << (63 - bit).view(np.uint64)
            hit = prefix_bits >> 63 == 1
            slots[pending[hit]] = (
                word_ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[hit]
            pending = pending[~hit]
            level_offset = level_offset + n_bits
        return slots
