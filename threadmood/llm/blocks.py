"""Tokenize a corpus once and store it in dictionary-encoded blocks for multi-pass jobs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from threadmood.execution import estimate_size_bytes
from threadmood.llm.corpus import map_texts
from threadmood.llm.kernels.arrays import RaggedArray, sizes_to_offsets
from threadmood.llm.kernels.packing import pack, unpack
from threadmood.llm.kernels.words import split_words
from threadmood.llm.shards import bucket_count, shard_count
from threadmood.sources.scratch import ScratchDirectory

_BYTES_PER_WORD = 7

_SCHEMA = (
    "part bigint, doc_ids array<bigint>, sizes binary, codes binary, lexicon binary, "
    "n_docs bigint, n_words bigint, n_lexicon bigint"
)
_TOTAL_COLUMNS = "n_docs", "n_words", "n_lexicon"


@dataclass(frozen=True)
class WordBlocks:
    """One row per block of whole documents, with total document, word and lexicon entry counts.

    A block's ``lexicon`` holds the hashes of its distinct words by descending frequency. ``codes``
    encodes its documents as indices into that lexicon, and ``sizes`` gives their lengths in words.
    """

    rows: DataFrame
    n_buckets: int
    n_docs: int
    n_words: int
    n_lexicon: int


def build_word_blocks(
    docs: DataFrame, scratch: ScratchDirectory, words_per_block: int
) -> WordBlocks:
    """Split documents on ASCII whitespace, lowercase A-Z, and store the words in encoded blocks."""
    block_counter = 0

    def encode_block(doc_ids: pa.Array, texts: list[bytes]) -> Iterator[dict]:
        nonlocal block_counter
        block_counter += 1
        words = split_words(texts)
        encoded = pa.array(words.values).dictionary_encode()
        codes = encoded.indices.to_numpy()
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        yield {
            "part": [TaskContext.get().partitionId() << 32 | block_counter],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "sizes": pack(words.sizes),
            "codes": pack(np.argsort(frequency_order)[codes]),
            "lexicon": pack(encoded.dictionary.to_numpy()[frequency_order]),
            "n_docs": [len(texts)],
            "n_words": [len(codes)],
            "n_lexicon": [len(frequency_order)],
        }

    spark, block_bytes = docs.sparkSession, words_per_block * _BYTES_PER_WORD
    n_buckets = bucket_count(
        spark, shard_count(spark, estimate_size_bytes(docs), block_bytes)
    )
    blocks = scratch.bucketed(
        map_texts(docs, encode_block, _SCHEMA, block_bytes), "part", n_buckets
    )
    totals = blocks.groupBy().sum(*_TOTAL_COLUMNS).first()
    return WordBlocks(
        blocks.drop(*_TOTAL_COLUMNS), n_buckets, *(n or 0 for n in totals)
    )


def doc_ids(block: pa.Table) -> pa.Array:
    return block["doc_ids"][0].values


def lexicon(block: pa.Table) -> np.ndarray:
    return unpack(block["lexicon"], np.uint64)


def decode_block(block: pa.Table, lookup_table: np.ndarray) -> RaggedArray:
    """Decode a block's documents by mapping each word's lexicon index through ``lookup_table``."""
    sizes = unpack(block["sizes"], np.int64)
    return RaggedArray(
        lookup_table[unpack(block["codes"], np.int64)], sizes_to_offsets(sizes)
    )
