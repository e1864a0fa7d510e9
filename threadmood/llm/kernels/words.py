"""Tokenize batches of UTF-8 texts into 64-bit hashes of words and word shingles.

Words and shingles are compared by hash. The collision probability for any given pair of distinct
values is about 1 in 2**64.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadmood.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)

# Hashing uses about 20x the text size in memory, so batches are split into slices of this size.
SLICE_BYTES = 2**20

_SPACE = ord(" ")
_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


WHITESPACE_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)

# Remove invisible format characters, treat other non-ASCII symbols and punctuation as separators,
# and treat each character as a word in scripts that are written without spaces.
_NORMALIZATION_RULES = {
    r"\p{Cf}": "",
    r"[^[:ascii:]\pL\pM\pN]": " ",
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*": r" \0 ",
}


def normalize_texts(texts: Sequence[bytes]) -> list[bytes]:
    """Normalize case, Unicode form and typography so words compare consistently in any script."""
    nfkc_texts = (
        unicodedata.normalize("NFKC", text.decode(errors="replace")) for text in texts
    )
    normalized = pa.array(
        [nfkc_text.casefold() for nfkc_text in nfkc_texts], pa.large_string()
    )
    for pattern, replacement in _NORMALIZATION_RULES.items():
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    return normalized.cast(pa.large_binary()).to_pylist()


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield similarly sized row slices of about ``max_bytes`` each, without splitting any text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    if len(texts):
        n_slices = -(-offsets[-1] // max_bytes)
        split_points = (
            np.flatnonzero(np.diff(offsets[:-1] * n_slices // offsets[-1])) + 1
        )
        yield from (
            slice(*pair) for pair in pairwise([0, *split_points.tolist(), len(texts)])
        )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of a buffer eight bytes at a time. The buffer must end in seven padding bytes."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunk_sizes = np.minimum(
        np.repeat(lengths[long_spans], n_extra_chunks) - offsets, 8
    )
    chunk_hashes = mix64(
        uint64_view[np.repeat(starts[long_spans], n_extra_chunks) + offsets]
        & _BYTE_MASKS[chunk_sizes]
    )
    chunk_hashes = mix64(chunk_hashes + offsets.view(np.uint64))
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


def split_words_with_lengths(
    texts: Sequence[bytes], translation_table: bytes = WHITESPACE_TABLE
) -> tuple[RaggedArray, np.ndarray]:
    """Return the word hashes of each text in order, and the byte length of every word."""
    data = b" ".join([b"", *texts, b" " * 7]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[::2].copy()
    lengths = word_boundaries[1::2] - word_boundaries[::2]
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return RaggedArray(_hash_spans(data, starts, lengths), bounds), lengths


def split_words(
    texts: Sequence[bytes], translation_table: bytes = WHITESPACE_TABLE
) -> RaggedArray:
    """Return the word hashes of each text in order."""
    return split_words_with_lengths(texts, translation_table)[0]


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each ``width``-word shingle in order. Shorter texts give one, and empty texts none."""
    sizes = words.sizes
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
    n_windows = max(len(padded) - width + 1, 0)
    hashes = padded[:n_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + n_windows]
    counts = np.where(sizes > 0, sizes + padding - width + 1, 0)
    return RaggedArray(
        mix64(hashes[concat_ranges(sizes_to_offsets(sizes + padding)[:-1], counts)]),
        sizes_to_offsets(counts),
    )
