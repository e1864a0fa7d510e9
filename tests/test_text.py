import random
import time

import pytest
from hypothesis import given

from tests import brute_force
from tests.strategies import FRAGMENTS, batches, batch_settings
from tests.support import create_bodies_df, get_physical_plan, table
from threadmood.functions.registry import run_sql_with_views
from threadmood.operators import filters, text
from threadmood.operators.columns import epoch_to_date, label_targets
from threadmood.sources import schemas
from threadmood.sources.archive import Archive

# Each case is (body, parsed_text, bigrams, trigrams).
CASES = [
    (
        "Hi, You! This is fine.",
        "hi , you ! this is fine .",
        "this_is is_fine",
        "this_is_fine",
    ),
    ("I dont\tknow\n", "i don't know", "i_don't don't_know", "i_don't_know"),
    (
        "See [docs](https://a.test/x) now",
        "see docs now",
        "see_docs docs_now",
        "see_docs_now",
    ),
    ("[a](http://x.test) keep (this) end", "a end", "a_end", ""),
    ("[a](http://x.test) and [b](http://y.test)", "a and b", "a_and and_b", "a_and_b"),
    ("go https://x.test/a now", "go now", "go_now", ""),
    ("at www.x.test. wwwwwww ok", "at . ok", "", ""),
    (
        "$5.00 (50%) u.s.a. a,b",
        "5.00 50 u.s.a . a,b",
        "5.00_50 50_u.s.a",
        "5.00_50_u.s.a",
    ),
    ("wait... what?!", "wait . . . what ? !", "", ""),
    ("Café naïve", "caf é naïve", "caf_é é_naïve", "caf_é_naïve"),
    ("_hi_ - there", "_ hi _ there", "__hi hi__ __there", "__hi__ hi___there"),
    ("&gt; quoted /s", "gt ; quoted s", "quoted_s", ""),
    ("", "", "", ""),
    ("[deleted]", "deleted", "", ""),
    ("'tis ol' well", "'tis 'ol we'll", "'tis_'ol 'ol_we'll", "'tis_'ol_we'll"),
    ("[sub](/r/foo)", "sub](/r/foo", "", ""),
    ("a\r\nb c\rd", "a b c\rd", "a_b b_c\rd", "a_b_c\rd"),
    ("http://localhost x", "http://localhost x", "http://localhost_x", ""),
    (None, None, None, None),
]


def test_known_cases(spark):
    rows = text.sanitize_table(
        create_bodies_df(spark, [case[0] for case in CASES])
    ).collect()
    assert [(r.body, r.parsed_text, r.bigrams, r.trigrams) for r in rows] == CASES


@batch_settings
@given(bodies=batches)
def test_cleaning_matches_brute_force(spark, bodies):
    for row in text.feature_terms(
        text.sanitize_table(create_bodies_df(spark, bodies))
    ).collect():
        assert row.terms == " ".join(brute_force.ngrams(row.body, [1, 2]))
        if row.body is not None:
            assert row.parsed_text == " ".join(brute_force.tokens(row.body))
            expected = [" ".join(brute_force.ngrams(row.body, [n])) for n in (1, 2, 3)]
            assert [row.unigrams, row.bigrams, row.trigrams] == expected


def test_nested_and_spliced_links_unwrap_one_at_a_time(spark):
    rng = random.Random(0)
    parts = [
        "[",
        "[",
        "[",
        "]",
        "(",
        ")",
        "](http://a.b)",
        "(http://c.d)",
        "](http://e",
        ".f",
        "x",
    ]
    bodies = ["".join(rng.choices(parts, k=rng.randint(1, 24))) for _ in range(5_000)]
    rows = text.unwrap_links(create_bodies_df(spark, bodies), "body").collect()
    assert [(row.text, row.n_links) for row in rows] == list(
        map(brute_force.unwrap, bodies)
    )
    assert max(row.n_links for row in rows) > 3


def test_chained_steps_match_full_cleaning_pipeline(spark):
    rng = random.Random(1)
    bodies = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    df = create_bodies_df(spark, bodies)
    for step in (
        text.normalize_text,
        text.unwrap_links,
        text.tokenize,
        text.restore_contractions,
    ):
        df = step(df)
    df = text.drop_urls(df)
    for row in text.trigrams(text.bigrams(text.unigrams(df))).collect():
        assert row.tokens == brute_force.tokens(row.body)
        assert row.unigrams + row.bigrams + row.trigrams == brute_force.ngrams(
            row.body, [1, 2, 3]
        )


@pytest.mark.parametrize(
    ("body", "n_words"),
    [
        ("[a](http://x.test) " * 200_000, 200_000),
        ("[a](http://x " * 20_000, 20_000),
        ("[" * 50_000 + "a](http://x.y" * 5_000 + " end", 1),
        ("http://x" * 30_000, 1),
        ("word " * 100_000, 100_000),
    ],
    ids=["link list", "unclosed links", "brackets", "schemes", "words"],
)
def test_pathological_input_is_cleaned_in_linear_time_without_truncation(
    spark, body, n_words
):
    start = time.monotonic()
    (row,) = (
        text.sanitize_table(create_bodies_df(spark, [body]))
        .select("unigrams")
        .collect()
    )
    assert len(row.unigrams.split(" ")) == n_words
    # Each case takes about a second; a quadratic implementation would take many minutes.
    assert time.monotonic() - start < 90


def test_explode_clauses_skips_empty_clauses_and_keeps_inner_punctuation(spark):
    df = text.clean_tokens(
        create_bodies_df(spark, ["... It costs 5.00\nnow?! Yes", "?", None])
    )
    rows = text.explode_clauses(df).select("clause_no", "clause", "n_words").collect()
    assert rows == [(0, "it costs 5.00 now", 4), (1, "yes", 1)]


@pytest.mark.parametrize(
    ("mapping", "expected"),
    [({"u": "you"}, (["you", "dont"], 1)), ({}, (["u", "dont"], 0))],
)
def test_restore_contractions_accepts_custom_mapping(spark, mapping, expected):
    tokens = text.tokenize(create_bodies_df(spark, ["u dont"]), "body")
    restored = text.restore_contractions(tokens, mapping=mapping)
    assert restored.select("tokens", "n_restored").first() == expected


def test_legacy_feature_terms_keep_empty_term(spark):
    df = text.feature_terms(
        create_bodies_df(spark, ["go now", "[deleted]", ""]), keep_empty=True
    )
    terms = [row.terms.split(" ") for row in df.collect()]
    assert terms == [["go", "now", "go_now"], ["deleted", ""], ["", ""]]


def test_cleaning_runs_in_the_jvm_and_tokenizes_once(spark, archive):
    plan = get_physical_plan(text.sanitize_table(Archive(spark, archive).comments))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("lower(") == 1


def test_sql_functions(spark):
    query = "SELECT three(body), sanitize(body) FROM texts"
    texts = create_bodies_df(spark, ["t3_Go now", "a", "", None])
    rows = run_sql_with_views(spark, query, texts=texts).collect()
    assert rows == [
        ("Go now", "t3_go now t3_go_now"),
        ("", "a "),
        ("", " "),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("mode", "kept"),
    [
        ("marker", ["ok &gt; quote", "yes", "YES", "try /r/science", "km/s", "a /S"]),
        ("literal", ["ok &gt; quote", "YES", "a /S"]),
    ],
)
def test_body_filters(spark, mode, kept):
    unusable_bodies = ["&gt; quote", "great /s", "\\s", "(so\n/s) true", None]
    usable_bodies = ["ok &gt; quote", "yes", "YES", "try /r/science", "km/s", "a /S"]
    df = create_bodies_df(spark, unusable_bodies + usable_bodies)
    assert [
        row.body for row in filters.filter_usable_comments(df, mode).collect()
    ] == kept


def test_unknown_sarcasm_mode_raises(spark):
    with pytest.raises(ValueError, match="sarcasm mode"):
        filters.drop_sarcasm(create_bodies_df(spark, []), mode="guess")


def test_labels_are_parsed_as_decimals(spark):
    expected = dict.fromkeys(["1", "+1", "1.0", " 01. ", "1\n"], (1, 0))
    expected |= dict.fromkeys(["-1", "\t-1.00"], (0, 1))
    expected |= dict.fromkeys(
        [None, "", "0", "-99", "x", "1,-1", "1d", f"1.{1:020}"], (0, 0)
    )
    rows = label_targets(create_bodies_df(spark, list(expected)), "body").collect()
    assert {row.body: (row.positive, row.negative) for row in rows} == expected


@pytest.mark.parametrize(
    ("tz", "dates"),
    [
        ("UTC", [None, "0001-01-01", "1969-12-31", "1970-01-01", "9999-12-31", None]),
        (
            "America/New_York",
            [None, None, "1969-12-31", "1969-12-31", "9999-12-31", None],
        ),
    ],
)
def test_epoch_to_date_handles_boundary_values(spark, tz, dates):
    timestamps = [-62_135_596_801, -62_135_596_800, -1, 0, 253_402_300_799, 2**63 - 1]
    df = table(
        spark, schemas.COMMENTS_SCHEMA, [{"created_utc": ts} for ts in timestamps]
    )
    rows = epoch_to_date(df, "created_utc", tz).selectExpr("string(date)").collect()
    assert [row[0] for row in rows] == dates
