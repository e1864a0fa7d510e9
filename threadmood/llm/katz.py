"""N-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987).

    P(w | h) = d(c) * c / total(h)      if the n-gram h w was seen c > 0 times
             = alpha(h) * P(w | h')     otherwise, where h' is h without its first token

The backoff weight ``alpha(h)`` redistributes exactly the discounted mass to tokens never seen after
h, so every P(. | h) sums to 1. For unigrams, that mass goes to a single out-of-vocabulary class.
All n-grams in the corpus are stored in sharded tables that are never broadcast or collected.

A text is tokenized into words (A-Z lower-cased, split on ASCII whitespace) plus an end token.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadmood.llm.blocks import (
    WordBlocks,
    doc_ids,
    lexicon,
    decode_block,
    build_word_blocks,
)
from threadmood.llm.kernels.arrays import RaggedArray, sizes_to_offsets, run_ranks
from threadmood.llm.kernels.packing import pack, unpack
from threadmood.llm.saved import ModelStore
from threadmood.llm.shards import (
    SHARD_ENTRIES,
    Columns,
    KeyExtractor,
    ShardLayout,
    ShardedTable,
    merge_partial_sums,
    bucket_count,
    lookup_keys,
    flat_map_parts,
    shard_count,
    build_shard_row,
    sum_by_key,
)
from threadmood.sources import storage
from threadmood.sources.buckets import scan_bucketed
from threadmood.sources.scratch import ScratchDirectory, stored

# Token ids: 0 is reserved for out-of-vocabulary words. The boundary is both the end token and the
# padding before a text. Word ids follow in descending order of frequency.
_BOUNDARY, _FIRST_WORD = 1, 2

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class Discounts:
    """Fraction of each count 0, 1, ... to retain; the last ratio applies to all larger counts."""

    ratios: Sequence[float]

    @classmethod
    def good_turing(
        cls, counts_of_counts: dict[int, int], discount_cutoff: int
    ) -> Discounts:
        """Estimate Good-Turing discount ratios.

        Counts above ``discount_cutoff``, or whose ratio is outside (0, 1), are not discounted.
        """
        n = [counts_of_counts.get(count, 0) for count in range(discount_cutoff + 2)]
        ratios = [1.0] * len(n)
        tail = (discount_cutoff + 1) * n[-1] / n[1] if n[1] else 1
        for count in range(1, discount_cutoff + 1):
            if n[count] and tail < 1:
                ratio = ((count + 1) * n[count + 1] / (count * n[count]) - tail) / (
                    1 - tail
                )
                ratios[count] = ratio if 0 < ratio < 1 else 1.0
        return cls(ratios)

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.ratios, counts, mode="clip")


def _reserve_unseen_mass(totals, unseen_mass):
    """Add an unseen-token pseudocount where nothing was discounted, to avoid zero probabilities."""
    return totals + (unseen_mass == 0), np.where(unseen_mass == 0, 1.0, unseen_mass)


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded token counts: ids in the run at ``first_ids[i]`` have count ``counts[i]``.

    N tokens have fewer than sqrt(2 N) distinct counts, so this is small enough to send to every task.
    """

    first_ids: Sequence[int]
    counts: Sequence[int]
    discounts: Discounts

    @property
    def n_tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts)

    @property
    def n_distinct(self) -> int:
        return int(np.diff(self.first_ids) @ np.greater(self.counts, 0))

    def _runs(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, "right") - 1

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        return np.take(self.counts, self._runs(ids))

    def probability_of(self, ids: np.ndarray) -> np.ndarray:
        counts = np.array(self.counts)
        discounted = self.discounts.kept(counts)
        total, unseen_mass = _reserve_unseen_mass(
            self.n_tokens, np.diff(self.first_ids) @ (counts - discounted)
        )
        return (np.where(counts > 0, discounted, unseen_mass) / total)[self._runs(ids)]


@dataclass(frozen=True)
class NgramLevel:
    """N-gram counts and per-history statistics for one n-gram order.

    Each history stores three sums: its total count, the count mass removed by discounting, and the
    probability that the next lower order assigns to the tokens seen after it.
    """

    grams: ShardedTable
    histories: ShardedTable
    discounts: Discounts


def _vocabulary_layout(n_shards: int) -> ShardLayout:
    return ShardLayout([np.uint64], [np.int64], n_shards)


def _level_layouts(
    length: int, n_gram_shards: int, n_history_shards: int
) -> tuple[ShardLayout, ShardLayout]:
    return (
        ShardLayout([np.int64] * length, [np.int64], n_gram_shards),
        ShardLayout(
            [np.int64] * (length - 1),
            [np.int64, np.float64, np.float64],
            n_history_shards,
        ),
    )


def _block_tokens(
    block: pa.Table, lexicon_values: np.ndarray, end_value: float
) -> RaggedArray:
    words = decode_block(block, lexicon_values)
    return RaggedArray(
        np.insert(words.values, words.bounds[1:], end_value),
        sizes_to_offsets(words.sizes + 1),
    )


def _ngram_windows(block: pa.Table, length: int) -> Columns:
    """Return the n-gram ending at each token of a block as id columns, earliest position first."""
    columns = [_block_tokens(block, unpack(block["ids"], np.int64), _BOUNDARY).values]
    while len(columns) < length:
        previous_ids = np.roll(columns[0], 1)
        if len(columns) > 1:
            previous_ids[columns[0] == _BOUNDARY] = _BOUNDARY
        columns.insert(0, previous_ids)
    return columns


def _backoff_probabilities(
    ids: np.ndarray,
    unigrams: Unigrams,
    discounts: Sequence[Discounts],
    lookup_results: Sequence[Columns],
) -> np.ndarray:
    """Compute each token's probability from the n-gram and history lookups at every order."""
    if not discounts:
        return unigrams.probability_of(ids)
    lower_order_probs = _backoff_probabilities(
        ids, unigrams, discounts[:-1], lookup_results[:-2]
    )
    (counts,), (totals, unseen_mass, lower_order_mass) = lookup_results[-2:]
    totals, unseen_mass = _reserve_unseen_mass(totals, unseen_mass)
    alpha = unseen_mass / totals / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
    return np.where(
        counts > 0, discounts[-1].kept(counts) / totals, alpha * lower_order_probs
    )


def _with_token_ids(
    corpus: WordBlocks, vocabulary: ShardedTable, scratch: ScratchDirectory
) -> DataFrame:
    """Replace each block's ``lexicon`` column with the model's token ``ids``."""

    def pack_ids(block: pa.Table, lookup_results: list[Columns]) -> pa.Table:
        return pa.table({"part": block["part"], "ids": pack(lookup_results[0][0])})

    probe = vocabulary, lambda block: [lexicon(block)]
    lexicons = corpus.rows.select("part", "lexicon")
    ids = lookup_keys(lexicons, [probe], pack_ids, "part bigint, ids binary")
    ids = scratch.bucketed(ids, "part", corpus.n_buckets)
    return corpus.rows.drop("lexicon").join(ids.hint("merge"), "part")


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model; ``levels`` holds the bigrams, trigrams, and so on."""

    vocabulary: ShardedTable
    unigrams: Unigrams
    levels: tuple[NgramLevel, ...] = ()

    def evaluate(
        self,
        parts: DataFrame,
        get_windows: KeyExtractor,
        finalize: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``finalize(part, probabilities)`` with each window's last-token probability."""
        unigrams = self.unigrams
        discounts = [level.discounts for level in self.levels]
        probes = []
        for n, level in enumerate(self.levels, 2):
            probes.append((level.grams, lambda part, n=n: get_windows(part)[-n:]))
            probes.append((level.histories, lambda part, n=n: get_windows(part)[-n:-1]))

        def evaluate_part(part: pa.Table, lookup_results: list[Columns]) -> pa.Table:
            return finalize(
                part,
                _backoff_probabilities(
                    get_windows(part)[-1], unigrams, discounts, lookup_results
                ),
            )

        return lookup_keys(parts, probes, evaluate_part, schema)

    def _serving(self, corpus: WordBlocks, block_words: int) -> KatzModel:
        """Size the lookup lanes for ``corpus``, which may be far larger than the training data."""

        def scale_lanes(table: ShardedTable) -> ShardedTable:
            is_keyed_by_word = len(table.layout.key_types) == 1
            n_lookups = (
                corpus.n_lexicon if is_keyed_by_word else corpus.n_words + corpus.n_docs
            )
            return table.in_lanes(n_lookups, block_words)

        levels = (
            NgramLevel(
                scale_lanes(level.grams), scale_lanes(level.histories), level.discounts
            )
            for level in self.levels
        )
        return KatzModel(scale_lanes(self.vocabulary), self.unigrams, tuple(levels))

    def score(self, docs: DataFrame, block_words: int = SHARD_ENTRIES) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under a
        unigram model with add-one smoothing. All out-of-vocabulary words share one probability, so
        interpret ``score`` together with ``n_known``.

        A null or empty text consists of the end token only. Duplicate rows and null ids are scored
        normally, other columns are ignored, and empty input produces an empty result.
        """
        unigrams = self.unigrams
        order = len(self.levels) + 1
        add_one_total = unigrams.n_tokens + unigrams.n_distinct + 1

        def score_documents(block: pa.Table, probabilities: np.ndarray) -> pa.Table:
            lexicon_counts = unigrams.count_of(unpack(block["ids"], np.int64))
            counts = _block_tokens(block, lexicon_counts, unigrams.counts[_BOUNDARY])
            columns = {
                "doc_id": doc_ids(block),
                "n_tokens": counts.sizes,
                "n_known": counts.sums(counts.values > 0),
                "base_score": counts.sums(
                    np.log10((counts.values + 1) / add_one_total)
                ),
                "score": counts.sums(np.log10(probabilities)),
            }
            return pa.table(columns)

        with ScratchDirectory(docs.sparkSession, "scoring") as scratch:
            corpus = build_word_blocks(docs, scratch, block_words)
            model = self._serving(corpus, block_words)
            parts = _with_token_ids(corpus, model.vocabulary, scratch)
            scores = model.evaluate(
                parts,
                lambda block: _ngram_windows(block, order),
                score_documents,
                _SCORES_SCHEMA,
            )
            return stored(scores, "scores")


def _counts_of_counts(table: ShardedTable) -> DataFrame:
    """Return the number of keys, ``n``, that have each ``count`` in each shard."""
    layout = table.layout

    def build_histogram(shard: pa.Table) -> pa.Table:
        counts, n = np.unique(layout.values(shard)[0], return_counts=True)
        return pa.table(
            {"part": pa.repeat(shard["part"][0], len(n)), "count": counts, "n": n}
        )

    counts = table.rows.select("part", "value_0")
    return flat_map_parts(
        counts, build_histogram, "part bigint, count bigint, n bigint"
    )


def _assign_token_ids(
    word_counts: ShardedTable, histogram: DataFrame, unigrams: Unigrams
) -> ShardedTable:
    """Replace each word's count with a token id, numbering words of equal count in shard order."""
    layout = word_counts.layout
    negated_counts = -np.array(unigrams.counts[_FIRST_WORD:], np.int64)
    first_ids = np.array(unigrams.first_ids[_FIRST_WORD:])

    def assign_shard_ids(shard: pa.Table, offsets: pa.Table) -> pa.Table:
        (counts,), offsets = layout.values(shard), offsets.sort_by("count")
        ids = first_ids[np.searchsorted(negated_counts, -counts)]
        ids += offsets["before"].to_numpy()[
            np.searchsorted(offsets["count"].to_numpy(), counts)
        ]
        order = np.argsort(counts, kind="stable")
        ids[order] += run_ranks(counts[order])
        return build_shard_row(shard, layout.keys(shard), [ids])

    offset_expr = "sum(n) OVER (PARTITION BY count ORDER BY part) - n AS before"
    shard_offsets = histogram.selectExpr("part", "count", offset_expr).groupBy("part")
    rows = (
        word_counts.rows.groupBy("part")
        .cogroup(shard_offsets)
        .applyInArrow(assign_shard_ids, layout.schema)
    )
    return ShardedTable(rows, layout)


def _fit_unigrams(
    corpus: WordBlocks, n_shards: int, discount_cutoff: int, scratch: ScratchDirectory
) -> KatzModel:
    def count_words(block: pa.Table) -> tuple[Columns, Columns]:
        return [lexicon(block)], [np.bincount(unpack(block["codes"], np.int64))]

    word_counts = sum_by_key(corpus.rows, count_words, _vocabulary_layout(n_shards))
    n_buckets = bucket_count(corpus.rows.sparkSession, n_shards)
    word_counts = replace(
        word_counts, rows=scratch.bucketed(word_counts.rows, "part", n_buckets)
    )
    histogram = scratch.table(_counts_of_counts(word_counts))
    counts_of_counts = dict(
        sorted(histogram.groupBy("count").sum("n").collect(), reverse=True)
    )
    unigrams = Unigrams(
        sizes_to_offsets([1, 1, *counts_of_counts.values()]).tolist(),
        [0, corpus.n_docs, *counts_of_counts],
        Discounts.good_turing(counts_of_counts, discount_cutoff),
    )
    return KatzModel(_assign_token_ids(word_counts, histogram, unigrams), unigrams)


def _count_ngrams(parts: DataFrame, layout: ShardLayout) -> ShardedTable:
    def extract_ngrams(block: pa.Table) -> tuple[Columns, Columns]:
        windows = _ngram_windows(block, len(layout.key_types))
        return windows, [np.ones_like(windows[0])]

    return sum_by_key(parts, extract_ngrams, layout)


def _aggregate_histories(
    lower_order_model: KatzModel,
    ngrams: ShardedTable,
    discounts: Discounts,
    layout: ShardLayout,
) -> ShardedTable:
    ngram_layout = ngrams.layout

    def compute_partial_sums(
        shard: pa.Table, lower_order_probs: np.ndarray
    ) -> pa.Table:
        (counts,) = ngram_layout.values(shard)
        values = [counts, counts - discounts.kept(counts), lower_order_probs]
        return layout.summands(shard, ngram_layout.keys(shard)[:-1], values)

    partial_sums = lower_order_model.evaluate(
        ngrams.rows, ngram_layout.keys, compute_partial_sums, layout.summand_schema
    )
    return merge_partial_sums(partial_sums, layout)


def fit_katz(
    docs: DataFrame,
    model_dir: str,
    order: int,
    discount_cutoff: int = 5,
    block_words: int = SHARD_ENTRIES,
) -> KatzModel:
    """Fit an n-gram model of the given ``order`` and save it to ``model_dir``, which must not exist.

    Counts up to ``discount_cutoff`` are discounted. ``block_words`` bounds task memory by limiting
    the words per block and the entries per shard.

    A null or empty text consists of the end token only, duplicate rows are counted each time, and
    ids and other columns are ignored. A model fitted on empty input has an empty vocabulary and
    assigns probability 1 to every token.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark, table_sizes = docs.sparkSession, {}
    storage.require_absent(spark, model_dir)

    def get_shard_count(n_entries: int) -> int:
        return shard_count(spark, n_entries, block_words)

    def save_table(table: ShardedTable, name: str) -> ShardedTable:
        n_shards = table.layout.n_shards
        table_sizes[name] = n_shards, bucket_count(spark, n_shards)
        return table.write(f"{model_dir}/{name}", table_sizes[name][1])

    with ScratchDirectory(spark, "counting") as scratch:
        corpus = build_word_blocks(docs, scratch, block_words)
        n_word_shards = get_shard_count(corpus.n_lexicon)
        n_gram_shards = get_shard_count(corpus.n_words + corpus.n_docs)
        model = _fit_unigrams(corpus, n_word_shards, discount_cutoff, scratch)
        model = replace(model, vocabulary=save_table(model.vocabulary, "vocabulary"))
        parts = _with_token_ids(corpus, model.vocabulary, scratch)
        for n in range(2, order + 1):
            ngram_layout, history_layout = _level_layouts(
                n, n_gram_shards, n_gram_shards if n > 2 else n_word_shards
            )
            ngrams = save_table(_count_ngrams(parts, ngram_layout), f"grams_{n}")
            low_counts = (
                _counts_of_counts(ngrams)
                .where(f"count <= {discount_cutoff + 1}")
                .groupBy("count")
            )
            discounts = Discounts.good_turing(
                dict(low_counts.sum("n").collect()), discount_cutoff
            )
            histories = _aggregate_histories(model, ngrams, discounts, history_layout)
            level = NgramLevel(
                ngrams, save_table(histories, f"histories_{n}"), discounts
            )
            model = replace(model, levels=(*model.levels, level))
    summary = {
        "tables": table_sizes,
        "first_ids": model.unigrams.first_ids,
        "counts": model.unigrams.counts,
        "discounts": [
            level.discounts.ratios for level in (model.unigrams, *model.levels)
        ],
    }
    ModelStore(spark, model_dir).write(summary)
    return model


def load_katz(spark: SparkSession, model_dir: str) -> KatzModel:
    """Load a model saved by ``fit_katz``."""
    summary = ModelStore(spark, model_dir).summary()
    table_sizes, (unigram_discounts, *level_discounts) = summary["tables"], map(
        Discounts, summary["discounts"]
    )

    def load_table(name: str, layout: ShardLayout) -> ShardedTable:
        schema = StructType.fromDDL(layout.schema)
        rows = scan_bucketed(
            spark, f"{model_dir}/{name}", schema, "part", table_sizes[name][1]
        )
        return ShardedTable(rows, layout)

    def load_level(n: int, discounts: Discounts) -> NgramLevel:
        names = f"grams_{n}", f"histories_{n}"
        layouts = _level_layouts(n, *(table_sizes[name][0] for name in names))
        return NgramLevel(*map(load_table, names, layouts), discounts)

    return KatzModel(
        load_table("vocabulary", _vocabulary_layout(table_sizes["vocabulary"][0])),
        Unigrams(summary["first_ids"], summary["counts"], unigram_discounts),
        tuple(
            load_level(n, discounts) for n, discounts in enumerate(level_discounts, 2)
        ),
    )
