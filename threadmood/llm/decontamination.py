"""Detect benchmark contamination in training documents.

``kernels.containment`` generates candidate items with size-partitioned MinHash and verifies each by
its exact shingle containment. The benchmark is sent to the corpus tasks in size-bounded blocks, so
document text is not shuffled.

Text is case-folded, NFKC-normalized and stripped of punctuation, so reformatted items still match.
In scripts without spaces, such as Chinese, each character is a word. A text shorter than the
shingle width is a single shingle, so such an item only matches a document of exactly those words.
Items and documents that are null or have no words match nothing. Duplicate rows count once, null
ids are preserved, other columns are ignored, and empty input produces no matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.corpus import map_texts, text_bytes, exclude_doc_ids
from threadmood.llm.kernels.arrays import RaggedArray
from threadmood.llm.kernels.containment import ContainmentIndex
from threadmood.llm.kernels.words import (
    PUNCTUATION_TABLE,
    normalize_texts,
    shingles,
    split_words,
)
from threadmood.operators.grouping import aggregate
from threadmood.sources.scratch import stored

_MATCHES_SCHEMA = "doc_id bigint, item_id bigint, n_found bigint, n_shingles bigint"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the contamination search.

    A document matches an item if it contains at least ``percent`` percent of the item's
    ``width``-word shingles. The corpus is scanned once per ``block_bytes`` of benchmark text.
    """

    percent: int = 80
    width: int = 5
    block_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if not 55 <= self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 55 to 100, and width at least 1")

    def shingles_of(self, texts: list[bytes]) -> RaggedArray:
        return shingles(
            split_words(normalize_texts(texts), PUNCTUATION_TABLE), self.width
        )


def add_long_line_items(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Add each line of at least ``min_words`` words as an extra item with the same ``item_id``.

    Line-level deduplication can remove the middle of a frequently quoted item. Matching individual
    lines detects the remaining fragments.
    """
    is_long_line = rf"line -> regexp_count(line, '\\S+') >= {min_words}"
    texts_expr = (
        rf"array_union(array(text), filter(split(text, '\\n'), {is_long_line}))"
    )
    return benchmark.selectExpr("item_id", f"explode({texts_expr}) AS text")


def _search_block(
    docs: DataFrame, items: pa.Table, settings: SearchSettings
) -> DataFrame:
    item_ids = items["item_id"].combine_chunks()
    shingle_sets = settings.shingles_of(items["text"].to_pylist()).distinct()
    index = ContainmentIndex(shingle_sets, settings.percent)

    def find_matches(doc_ids: pa.Array, texts: list[bytes]) -> Iterator[dict]:
        doc_indices, item_indices, overlaps = index.matches(
            settings.shingles_of(texts)
        ).T
        yield {
            "doc_id": doc_ids.take(doc_indices),
            "item_id": item_ids.take(item_indices),
            "n_found": np.ascontiguousarray(overlaps),
            "n_shingles": shingle_sets.sizes[item_indices],
        }

    return stored(map_texts(docs, find_matches, _MATCHES_SCHEMA), "matches")


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` pair with its ``containment`` (0 to 1)."""
    items = benchmark.select(F.col("item_id").cast("bigint"), text_bytes()).distinct()
    n_bytes = items.selectExpr("sum(octet_length(text) + 64)").first()[0] or 1
    n_blocks = math.ceil(n_bytes / settings.block_bytes)
    block_expr = f"pmod(xxhash64(item_id, text), {n_blocks})"
    block_matches = (
        _search_block(docs, items.where(f"{block_expr} = {block}").toArrow(), settings)
        for block in range(n_blocks)
    )
    matches = reduce(DataFrame.unionByName, block_matches)
    return aggregate(
        matches, ["doc_id", "item_id"], containment="max(n_found / n_shingles)"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the ``contaminated`` flag, ``n_items`` and best match for each ``doc_id``.

    ``best_item`` is the item with the highest ``containment``, with ties broken by smallest id.
    For a clean document, ``best_item`` is null and ``containment`` is 0.
    """
    matches = find_benchmark_items(docs, benchmark, settings)
    return aggregate(
        docs.select("doc_id").unionByName(matches, allowMissingColumns=True),
        ["doc_id"],
        contaminated="count(containment) > 0",
        n_items="count(containment)",
        best_item="min(if(containment > 0, struct(-containment, item_id), NULL)).item_id",
        containment="coalesce(max(containment), 0)",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop rows whose ``doc_id`` matches any benchmark item, preserving all columns."""
    return exclude_doc_ids(docs, find_benchmark_items(docs, benchmark, settings))
