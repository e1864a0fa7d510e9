import math
from dataclasses import replace

import pytest
from hypothesis import given

from tests import brute_force
from tests.odd_rows import BODIES
from tests.strategies import batches, batch_settings
from tests.support import (
    bag,
    create_bodies_df,
    comment,
    get_physical_plan,
    table,
    create_word_model,
)
from threadmood.functions.lexicon import EMPTY_TERM
from threadmood.model import NEGATIVE, POSITIVE, SentimentModel
from threadmood.operators import charts, rates
from threadmood.operators.corpus import enrich_comments, score_corpus
from threadmood.operators.scoring import add_margins, score_comments
from threadmood.operators.text import feature_terms
from threadmood.plans import analysis, reports, scoring
from threadmood.sources import schemas
from threadmood.sources.archive import Archive
from threadmood.sources.regions import region_dimension


def build_partial_vocabulary_model(spark, bodies, orders):
    """Return a model covering two thirds of the terms in the bodies, along with its weights.

    The weights are multiples of 1/64, so their floating-point sums are exact.
    """
    terms = sorted(
        {term for body in bodies for term in brute_force.ngrams(body, [1, 2, 3])}
    )
    weights = {term: i / 64 for i, term in enumerate(terms) if i % 3}
    rows = [{"term": t, "pos_weight": w, "neg_weight": -w} for t, w in weights.items()]
    return (
        SentimentModel(table(spark, schemas.MODEL_TERMS_SCHEMA, rows), orders=orders),
        weights,
    )


def assert_margins(rows, weights, orders):
    for row in rows:
        terms = set(brute_force.ngrams(row.body, orders))
        known_terms = sorted(terms & weights.keys())
        assert (row.n_terms, row.known_terms) == (len(terms), known_terms)
        weight_sum = sum(weights[term] for term in known_terms)
        assert (row.pos_margin, row.neg_margin) == (-2 + weight_sum, -2 - weight_sum)


@batch_settings
@given(bodies=batches)
def test_lookup_scoring_matches_brute_force(spark, bodies):
    model, weights = build_partial_vocabulary_model(spark, bodies, (1, 2))
    df = create_bodies_df(spark, bodies)
    assert_margins(add_margins(df, model, detailed=True).collect(), weights, (1, 2))


@pytest.mark.parametrize("orders", [(1,), (2,), (1, 2, 3)])
@pytest.mark.parametrize("max_lookup_terms", [1, 1_000], ids=["join", "lookup"])
def test_join_and_lookup_scoring_match_brute_force(spark, orders, max_lookup_terms):
    model, weights = build_partial_vocabulary_model(spark, BODIES, orders)
    model = replace(model, max_lookup_terms=max_lookup_terms)
    scored_df = add_margins(create_bodies_df(spark, BODIES * 2), model, detailed=True)
    assert ("Python" in get_physical_plan(scored_df)) == (
        max_lookup_terms > len(weights)
    )
    rows = scored_df.collect()
    assert len(rows) == 2 * len(BODIES)
    assert_margins(rows, weights, orders)


@pytest.mark.parametrize("max_lookup_terms", [1, 10_000], ids=["join", "lookup"])
def test_precomputed_terms_and_raw_body_give_same_margins(
    spark, archive, max_lookup_terms
):
    tables = Archive(spark, archive)
    model = replace(tables.model, max_lookup_terms=max_lookup_terms)
    columns = ["id", "pos_margin", "neg_margin"]
    from_terms_df = add_margins(feature_terms(tables.comments).drop("body"), model)
    from_body_df = add_margins(tables.comments, tables.model)
    assert bag(from_terms_df.select(columns)) == bag(from_body_df.select(columns))


def test_empty_vocabulary_model_returns_intercept(spark):
    model = SentimentModel(table(spark, schemas.MODEL_TERMS_SCHEMA, []))
    assert_margins(
        add_margins(create_bodies_df(spark, BODIES), model, True).collect(), {}, (1, 2)
    )


def test_long_texts_are_scored_without_truncation(spark):
    bodies = ["so " * 500_000 + word for word in ("good", "bad", "so")] * 3
    df = create_bodies_df(spark, bodies).coalesce(1)
    flags = score_comments(df, create_word_model(spark)).select("pos", "neg").collect()
    assert flags == [(1, 0), (0, 1), (0, 0)] * 3


def test_thresholds_are_strict_and_flags_independent(spark):
    df = create_bodies_df(spark, ["good", "bad bad", "good, bad", "so"])
    rows = score_comments(df, create_word_model(spark)).collect()
    assert [(row.pos, row.neg) for row in rows] == [(1, 0), (0, 1), (1, 1), (0, 0)]
    assert rows[1].p_neg == pytest.approx(1 / (1 + math.exp(-1)))

    boundary_model = replace(
        create_word_model(spark),
        intercepts={POSITIVE: 0.0, NEGATIVE: 0.0},
        thresholds={POSITIVE: 0.5, NEGATIVE: 0.49},
    )
    assert score_comments(df, boundary_model).select("pos", "neg").collect()[3] == (
        0,
        1,
    )


@pytest.mark.parametrize(
    "query",
    [reports.rate_by_day, analysis.factor_association, scoring.vocabulary_coverage],
)
def test_text_is_scored_once_and_never_shuffled(spark, archive, shuffled_joins, query):
    plan = (
        query(spark, archive)
        ._jdf.queryExecution()
        .explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
                "formatted"
            )
        )
    )
    nodes = plan.split("\n\n")[1:]
    assert sum("ArrowEvalPython" in node for node in nodes) == 1
    assert not any("Exchange" in node and "body" in node for node in nodes)


def test_state_report_filters_by_state_before_scoring(spark, archive):
    plan = get_physical_plan(reports.rate_by_state(spark, archive))
    assert plan.index("ArrowEvalPython") < plan.index("LeftSemi")


def test_reports_prune_unused_columns(spark, archive):
    plan = get_physical_plan(reports.rate_by_gilded(spark, archive))
    assert "ReadSchema: struct<body:string,link_id:string,gilded:bigint>" in plan
    assert "ReadSchema: struct<id:string>" in plan


@pytest.mark.parametrize("saved", [False, True], ids=["corpus", "stage"])
def test_rates_match_hand_computed_example(spark, saved):
    rows = [
        comment(
            "a", "good", created_utc=1_704_067_200, author_flair_text="Texas", gilded=0
        ),
        comment(
            "b",
            "good bad",
            created_utc=1_704_153_599,
            author_flair_text="Texas",
            gilded=0,
        ),
        comment(
            "c", "so", created_utc=1_704_153_600, author_flair_text="texas", gilded=1
        ),
        comment("d", "bad", created_utc=1_704_326_400, gilded=2),
    ]
    stories_df = table(spark, schemas.SUBMISSIONS_SCHEMA, [{"id": "s"}])
    corpus = score_corpus(
        table(spark, schemas.COMMENTS_SCHEMA, rows),
        stories_df,
        create_word_model(spark),
    )
    scored = corpus.rows() if saved else corpus

    series = sorted(charts.daily_series(rates.rate_by_day(scored)).collect())
    assert [row[1:] for row in series] == [(100, 50), (0, 0), (None, None), (0, 100)]
    assert rates.rate_by_state(scored).collect() == [("Texas", 100, 50)]
    custom_regions_df = region_dimension(spark, ["texas", "texas", "Narnia"])
    assert rates.rate_by_state(scored, custom_regions_df).collect() == [("texas", 0, 0)]
    matrix = sorted(charts.gilded_matrix(scored).collect())
    assert matrix == [("Negative", 50, 50), ("Positive", 100, 0)]


@pytest.mark.parametrize("max_lookup_terms", [1, 1_000], ids=["join", "lookup"])
def test_enriched_stage_includes_all_model_ngram_orders(spark, max_lookup_terms):
    weights = {"": 1.0, "a": 2.0, "a_b_c": 4.0}
    rows = [{"term": t, "pos_weight": w, "neg_weight": 0.0} for t, w in weights.items()]
    model = SentimentModel(
        table(spark, schemas.MODEL_TERMS_SCHEMA, rows),
        orders=(1, 2, 3, EMPTY_TERM),
        max_lookup_terms=max_lookup_terms,
    )
    expected_sums = {"": 1, "a": 3, "a, b": 3, "a b": 2, "a b c": 6}
    comments_df = table(
        spark, schemas.COMMENTS_SCHEMA, [comment(body, body) for body in expected_sums]
    )
    stories_df = table(spark, schemas.SUBMISSIONS_SCHEMA, [{"id": "s"}])
    scored_df = add_margins(
        enrich_comments(comments_df, stories_df, model.orders), model
    )
    assert dict(scored_df.selectExpr("id", "pos_margin + 2").collect()) == expected_sums
