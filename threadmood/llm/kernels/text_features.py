"""Feature extraction for the quality classifier: text statistics and a hashed bag of words."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from threadmood.llm.kernels.arrays import RaggedArray
from threadmood.llm.kernels.words import split_words_with_lengths, shingles

WORD_BUCKETS = 2**15

# Each character group is counted separately; all other bytes are counted together.
_CHARACTER_GROUPS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    "\t\r\v\f",
    *string.punctuation,
]
_NEWLINE_GROUP = _CHARACTER_GROUPS.index("\n")
_OTHER_GROUP = len(_CHARACTER_GROUPS)
_BYTE_TO_GROUP = bytes(
    next(
        (index for index, group in enumerate(_CHARACTER_GROUPS) if chr(byte) in group),
        _OTHER_GROUP,
    )
    for byte in range(256)
)
_SHORT_WORD, _LONG_WORD = 3, 15


@dataclass(frozen=True)
class TextFeatures:
    """Per-text dense features (``measures``, roughly 0 to 1) and word hash ``buckets``."""

    measures: np.ndarray
    buckets: RaggedArray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TextFeatures:
        words, lengths = split_words_with_lengths(texts)
        group_ids = (
            np.frombuffer(text.translate(_BYTE_TO_GROUP), np.uint8) for text in texts
        )
        char_counts = np.array(
            [np.bincount(ids, minlength=_OTHER_GROUP + 1) for ids in group_ids]
        )
        char_fractions = char_counts / np.maximum(
            char_counts.sum(axis=1, keepdims=True), 1
        )
        n_words = np.maximum(words.sizes, 1)
        vocabulary = words.distinct()
        dense_features = [
            np.sqrt(char_fractions),
            words.sizes == 0,
            np.log(n_words) / 10,
            np.log1p(n_words / (char_counts[:, _NEWLINE_GROUP] + 1)) / 10,
            np.log1p(words.sums(lengths) / n_words) / 2,
            words.sums(lengths <= _SHORT_WORD) / n_words,
            words.sums(lengths >= _LONG_WORD) / n_words,
            np.log1p(vocabulary.sizes) / np.log1p(n_words),
            *(_duplicate_fraction(shingles(words, width)) for width in (2, 5)),
        ]
        buckets = RaggedArray(
            (vocabulary.values % WORD_BUCKETS).astype(np.int16), vocabulary.bounds
        )
        return cls(np.column_stack(dense_features), buckets.distinct())

    def __len__(self) -> int:
        return len(self.measures)

    def take(self, rows: np.ndarray) -> TextFeatures:
        return TextFeatures(self.measures[rows], self.buckets.take(rows))


def _duplicate_fraction(ngrams: RaggedArray) -> np.ndarray:
    return (ngrams.sizes - ngrams.distinct().sizes) / np.maximum(ngrams.sizes, 1)
