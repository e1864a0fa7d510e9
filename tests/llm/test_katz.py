import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_sample_corpus,
    documents,
    generate_text,
    tokenize,
)
from tests.support import assert_same_rows, bag, get_data_dir
from threadmood.llm import katz, queries, shards, sql
from threadmood.sources.scratch import stored

START, END = "start", "end"


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.following = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.following[ngram[start:-1]][ngram[-1]] += 1
        self.n_with = Counter(
            (len(history), count)
            for history, token_counts in self.following.items()
            for token, count in token_counts.items()
            if history or token != END
        )
        self.seen, self.alpha = cache(self.seen), cache(self.alpha)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *tokenize(text), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def discounted(self, history_length: int, count: int) -> float:
        n = [self.n_with[history_length, c] for c in range(7)]
        if count > 5 or not n[count] or 6 * n[6] >= n[1]:
            return count
        cutoff_ratio = 6 * n[6] / n[1]
        adjusted_count = (
            (count + 1) * n[count + 1] / n[count] - count * cutoff_ratio
        ) / (1 - cutoff_ratio)
        return adjusted_count if 0 < adjusted_count < count else count

    def seen(self, history: tuple) -> dict:
        counts = self.following.get(history, {})
        discounted_counts = {
            token: self.discounted(len(history), n) for token, n in counts.items()
        }
        total = sum(counts.values()) + (discounted_counts == counts)
        return {token: count / total for token, count in discounted_counts.items()}

    def alpha(self, history: tuple) -> float:
        lower_order_mass = sum(
            self.probability(history[1:], token) for token in self.seen(history)
        )
        return (1 - sum(self.seen(history).values())) / (1 - lower_order_mass)

    def probability(self, history: tuple, token: object) -> float:
        if token in self.seen(history):
            return self.seen(history)[token]
        if not history:
            return 1 - sum(self.seen(()).values())
        return self.alpha(history) * self.probability(history[1:], token)

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


@pytest.mark.parametrize("order", [1, 3])
def test_saved_model_scores_match_reference(spark, tmp_path, order):
    train_texts = [
        *(generate_text(seed, 60, 2_000) for seed in range(80)),
        *["Again and again"] * 9,
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *train_texts[::7],
        *EDGE_CASE_TEXTS,
        generate_text("new", 4_000, 3_000),
        "again and never seen",
    ]
    model_dir = str(tmp_path / "model")
    katz.fit_katz(
        documents(spark, [(1, text) for text in train_texts]),
        model_dir,
        order,
        block_words=900,
    )
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    scores = (
        katz.load_katz(spark, model_dir)
        .score(documents(spark, rows), block_words=900)
        .collect()
    )
    reference = ReferenceKatzModel(train_texts, order)
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        text = texts[row.doc_id or 0]
        assert row.n_tokens == len(tokenize(text)) + 1
        assert row.score == pytest.approx(reference.score(text), rel=1e-9)


def test_small_model_uses_multiple_lanes_to_score_large_corpus(
    spark, tmp_path, monkeypatch
):
    train_texts = [generate_text(seed, 40, 300) for seed in range(10)]
    texts = [generate_text(seed, 100, 400) for seed in range(200)]
    model_dir = str(tmp_path / "model")
    model = katz.fit_katz(documents(spark, enumerate(train_texts)), model_dir, order=2)
    original_lanes = shards.ShardedTable.lanes
    lane_counts = []

    def lanes_spy(table):
        lane_counts.append(table.layout.n_lanes)
        return original_lanes(table)

    monkeypatch.setattr(shards.ShardedTable, "lanes", lanes_spy)
    scores = model.score(documents(spark, enumerate(texts)), block_words=300).orderBy(
        "doc_id"
    )
    expected = list(map(ReferenceKatzModel(train_texts, 2).score, texts))
    assert [row.score for row in scores.collect()] == pytest.approx(expected, rel=1e-9)
    assert len(lane_counts) == 3 and min(lane_counts) > 1


def test_probabilities_sum_to_one_for_every_history(spark, tmp_path):
    train_texts = [*(generate_text(seed, 12, 25) for seed in range(30)), *["a b"] * 9]
    model = katz.fit_katz(
        documents(spark, enumerate(train_texts)), str(tmp_path / "model"), order=3
    )
    n_ids = model.unigrams.first_ids[-1]

    def enumerate_trigrams(_):
        return list(np.indices([n_ids] * 3).reshape(3, -1))

    def sum_by_history(_, probabilities):
        return pa.table({"total": probabilities.reshape(-1, n_ids).sum(axis=1)})

    partition_df = stored(spark.range(1).toDF("part"), "test")
    totals = model.evaluate(
        partition_df, enumerate_trigrams, sum_by_history, "total double"
    ).toArrow()["total"]
    assert totals.to_pylist() == pytest.approx([1] * n_ids**2, abs=1e-12)


def test_empty_tables(spark, tmp_path):
    model = katz.fit_katz(documents(spark, []), str(tmp_path / "model"), order=2)
    assert bag(model.score(documents(spark, [(1, "a b")]))) == {(1, 3, 0, 0.0, 0.0): 1}
    assert model.score(documents(spark, [])).count() == 0


def test_baseline_matches_sql_and_model_beats_it_on_held_out_texts(spark):
    result = queries.language_model_scores(spark, get_data_dir("sf0.001")).toArrow()
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in result["doc_id"].to_pylist()
    ]
    assert result["held_out"].to_pylist() == held_out_mask
    held_out = result.filter(result["held_out"])
    expected = query_sample_corpus(
        sql.ADD_ONE_SCORES, held_out=held_out.select(["doc_id"])
    )
    assert_same_rows(result.drop_columns(["held_out", "score"]), expected)
    assert sum(held_out["score"].to_pylist()) > sum(held_out["base_score"].to_pylist())
