"""Vectorized matching against a bounded vocabulary, and n-gram counting, over Arrow batches.

Spark SQL has no hash lookup within a row, so matching with built-ins requires exploding every term,
joining, and shuffling to regroup the rows. These functions match during the scan instead. Each
distinct text chunk and n-gram is processed once per batch; all per-occurrence work is integer
arithmetic.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import wraps
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from threadmood.functions import text
from threadmood.functions.lexicon import EMPTY_TERM, JOINER
from threadmood.functions.pieces import cleaner

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matching uses several times the text size in memory, so large batches are processed in slices.
_SLICE_BYTES = 4 * 2**20

# Sentinel order for an n-gram that occurs once in every row, so its counts are the overall totals.
ALL_ROWS = -1


class TermSource(NamedTuple):
    """Specifies how to extract terms from a row.

    ``expression`` is the SQL expression for the text, ``piece_words`` tokenizes each
    space-delimited chunk (None for clause punctuation), and ``orders`` lists the n-gram orders to
    build from the resulting words.
    """

    expression: str
    piece_words: Callable[[str], list[str | None]]
    orders: Sequence[int]


def body_term_source(body: str, orders: Sequence[int]) -> TermSource:
    """Build a source for a comment body that yields the same terms as ``text.terms``."""
    return TermSource(text.plain_text(body), cleaner().words, orders)


def tokenized_term_source(terms: str, orders: Sequence[int]) -> TermSource:
    """Build a source for precomputed, space-delimited terms of the given orders."""
    return TermSource(
        terms, lambda term: [term] if term or EMPTY_TERM in orders else [], [1]
    )


def _to_int64_array(values: pa.Array) -> np.ndarray:
    return values.fill_null(-1).to_numpy().astype(np.int64, copy=False)


def _pack(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low


def _unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> 32, packed & 0xFFFFFFFF


def _distinct_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort (row, code) pairs, dropping those whose code is -1."""
    pairs = _pack(rows, codes)
    pairs = np.sort(pairs[pairs >= 0])
    return _unpack(pairs[np.diff(pairs, prepend=-1) != 0])


def _words(
    texts: pa.Array, source: TermSource
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row index and code (-1 for clause punctuation), and the dictionary."""
    chunks = pc.split_pattern(texts.cast(pa.string()), " ")
    encoded_chunks = chunks.flatten().dictionary_encode()
    unique_chunks = encoded_chunks.dictionary.to_numpy(zero_copy_only=False)
    chunk_words = pa.array(
        list(map(source.piece_words, unique_chunks)), pa.list_(pa.string())
    )
    words = chunk_words.flatten().dictionary_encode()
    codes = pa.ListArray.from_arrays(chunk_words.offsets, words.indices).take(
        encoded_chunks.indices
    )
    rows = pc.list_parent_indices(chunks).take(pc.list_parent_indices(codes))
    return _to_int64_array(rows), _to_int64_array(codes.flatten()), words.dictionary


def _ngrams_by_length(
    texts: pa.Array, source: TermSource
) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array]]:
    """Yield each order with its n-grams' row indices, codes and dictionary."""
    rows, word_codes, word_dictionary = _words(texts, source)
    has_next_word = np.append((rows[1:] == rows[:-1]) & (word_codes[1:] >= 0), False)
    end_indices = np.flatnonzero(word_codes >= 0)
    codes = word_codes[end_indices]
    dictionary = word_dictionary
    for n in range(1, max(*source.orders, 2 * (EMPTY_TERM in source.orders)) + 1):
        if n > 1:
            can_extend = has_next_word[end_indices]
            end_indices = end_indices[can_extend] + 1
            encoded = pa.array(
                _pack(codes[can_extend], word_codes[end_indices])
            ).dictionary_encode()
            prefix_codes, suffix_codes = _unpack(_to_int64_array(encoded.dictionary))
            codes = _to_int64_array(encoded.indices)
            parts = dictionary.take(prefix_codes), word_dictionary.take(suffix_codes)
            dictionary = pc.binary_join_element_wise(*parts, JOINER)
        if n in source.orders:
            yield n, rows[end_indices], codes, dictionary
        if n == 2 and EMPTY_TERM in source.orders:
            no_bigram_rows = np.setdiff1d(
                np.flatnonzero(np.array(texts.is_valid())), rows[end_indices]
            )
            yield EMPTY_TERM, no_bigram_rows, np.zeros(
                len(no_bigram_rows), np.int64
            ), pa.array([""])


def _extract_ngrams(
    texts: pa.Array, source: TermSource
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row indices, codes and combined dictionary for the n-grams of all orders."""
    ngrams_by_order, code_offset = [], 0
    for _, rows, codes, dictionary in _ngrams_by_length(texts, source):
        ngrams_by_order.append((rows, codes + code_offset, dictionary))
        code_offset += len(dictionary)
    rows, codes, dictionary = zip(*ngrams_by_order)
    return np.concatenate(rows), np.concatenate(codes), pa.concat_arrays(dictionary)


class _TermMatches:
    """Vocabulary matches for a batch of texts, as sorted (row, vocabulary position) pairs."""

    def __init__(self, texts: pa.Array, source: TermSource, vocabulary: pa.Array):
        self.n_texts = len(texts)
        self.ngrams = rows, codes, dictionary = _extract_ngrams(texts, source)
        positions = _to_int64_array(pc.index_in(dictionary, value_set=vocabulary))
        self.rows, self.positions = _distinct_pairs(rows, positions[codes])

    def sums(self, weights: np.ndarray) -> pa.Array:
        """Sum the weights of the matched terms for each text."""
        return pa.array(
            np.bincount(self.rows, weights[self.positions], self.n_texts), pa.float64()
        )

    def lists(self, values: pa.Array) -> pa.ListArray:
        """Group ``values``, one per match, into a list for each text."""
        offsets = np.searchsorted(self.rows, np.arange(self.n_texts + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    def n_terms(self) -> pa.Array:
        """Count the distinct terms in each text, including out-of-vocabulary terms."""
        rows, codes, dictionary = self.ngrams
        rows, _ = _distinct_pairs(
            rows, _to_int64_array(dictionary.dictionary_encode().indices)[codes]
        )
        return pa.array(np.bincount(rows, minlength=self.n_texts), pa.int64())


def _apply_arrow_udf(
    func: Callable, return_type: DataType | str, source: TermSource
) -> Column:
    @wraps(func)
    def apply_in_slices(texts):
        end_offsets = np.cumsum(_to_int64_array(pc.binary_length(texts)) + 1)
        bounds = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1),
            len(texts),
        ]
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in pairwise(bounds)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(F.expr(source.expression))


def term_vector(source: TermSource, vocabulary: pa.Array) -> Column:
    """Return a sparse binary MLlib vector with a 1 for each vocabulary term in the row."""

    def mark_terms(texts):
        matches = _TermMatches(texts, source, vocabulary)
        vector_fields = {
            "type": pa.array(np.zeros(len(texts), np.int8)),
            "size": pa.array(np.full(len(texts), len(vocabulary), np.int32)),
            "indices": matches.lists(pa.array(matches.positions, pa.int32())),
            "values": matches.lists(pa.array(np.ones(len(matches.positions)))),
        }
        return pa.StructArray.from_arrays(vector_fields.values(), list(vector_fields))

    return _apply_arrow_udf(mark_terms, VectorUDT(), source)


def term_list(source: TermSource, vocabulary: pa.Array) -> Column:
    """Return an array of the distinct vocabulary terms in the row, in vocabulary order."""

    def list_terms(texts):
        matches = _TermMatches(texts, source, vocabulary)
        return matches.lists(vocabulary.take(matches.positions))

    return _apply_arrow_udf(list_terms, "array<string>", source)


def weight_sums(
    source: TermSource,
    vocabulary: pa.Array,
    weights: Mapping[str, np.ndarray],
    detailed: bool = False,
) -> Column:
    """Return a struct with the sum of each named weight vector over the row's distinct terms.

    If ``detailed``, also include the distinct term count (``n_terms``) and the terms found in the
    vocabulary (``known_terms``).
    """
    fields = dict.fromkeys(weights, "double")
    if detailed:
        fields |= {"n_terms": "bigint", "known_terms": "array<string>"}

    def weigh_terms(texts):
        matches = _TermMatches(texts, source, vocabulary)
        columns = [matches.sums(vector) for vector in weights.values()]
        if detailed:
            columns += [
                matches.n_terms(),
                matches.lists(vocabulary.take(matches.positions)),
            ]
        return pa.StructArray.from_arrays(columns, list(fields))

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return _apply_arrow_udf(weigh_terms, schema, source)


def _rebatch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split and combine batches into tables with about ``_SLICE_BYTES`` of ``text`` each."""
    buffer, total_bytes = [], 0
    for batch in batches:
        offsets = total_bytes + np.cumsum(
            np.append(0, _to_int64_array(pc.binary_length(batch["text"])) + 2)
        )
        start = 0
        for end in np.flatnonzero(np.diff(offsets // _SLICE_BYTES)) + 1:
            yield pa.Table.from_batches([*buffer, batch[start:end]])
            buffer, start = [], end
        if start < len(batch):
            buffer.append(batch[start:])
        total_bytes = offsets[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def partial_ngram_counts(df: DataFrame, source: TermSource, **counts: str) -> DataFrame:
    """Compute partial aggregates by order ``n`` and ``ngram`` for each slice of rows.

    The output has ``n_occurrences`` and, for each integer expression in ``counts``, its sum over
    the rows that contain the n-gram. The order ``ALL_ROWS`` holds the sums over all rows. Callers
    must sum the partial results to get final counts.
    """
    column_names = ["n", "ngram", "n_occurrences", *counts]

    def count_ngrams(batches):
        for table in _rebatch_by_size(batches):
            texts = table["text"].combine_chunks()
            count_arrays = [table[name].to_numpy() for name in counts]
            all_rows = (
                ALL_ROWS,
                np.arange(len(texts)),
                np.zeros(len(texts), np.int64),
                pa.array([""]),
            )
            for n, rows, codes, dictionary in chain(
                [all_rows], _ngrams_by_length(texts, source)
            ):
                # Deduplicate the dictionary: a word may contain the separator, so different word
                # sequences can produce the same n-gram.
                deduped = dictionary.dictionary_encode()
                codes = _to_int64_array(deduped.indices)[codes]
                n_distinct = len(deduped.dictionary)
                occurrences = np.bincount(codes, minlength=n_distinct)
                rows, codes = _distinct_pairs(rows, codes)
                sums = np.zeros((len(count_arrays), n_distinct), np.int64)
                for total, count_array in zip(sums, count_arrays):
                    np.add.at(total, codes, count_array[rows])
                columns = [
                    np.full(n_distinct, n, np.int32),
                    deduped.dictionary,
                    occurrences,
                    *sums,
                ]
                yield pa.record_batch(columns, column_names)

    count_exprs = (f"bigint({expr}) AS {name}" for name, expr in counts.items())
    schema = "n int, ngram string, " + ", ".join(
        f"{name} bigint" for name in column_names[2:]
    )
    return df.selectExpr(f"{source.expression} AS text", *count_exprs).mapInArrow(
        count_ngrams, schema
    )
