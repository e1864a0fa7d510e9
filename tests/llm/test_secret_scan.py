"""All credentials in this file are synthetic test data."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import bag, get_physical_plan
from threadmood.llm import secret_scan
from threadmood.sources.constants import create_dataframe

WORDS = (
    "about house garden winter yellow market silver change example insert your".split()
)


def files(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id bigint, path string, text string")
    )


def generate_files(doc_ids: range) -> list[tuple]:
    """Generate file rows in which every fourth file contains a secret.

    The others differ from it only in path, variable name or the form of the value.
    """
    rows = []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        key = "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(20, 30)))
        path, name, value = [
            ("deploy/live.env", "token", key),
            ("tests/sample.env", "token", key),
            ("deploy/live.env", "checksum", key),
            ("deploy/live.env", "token", "".join(rng.sample(WORDS, 4))),
        ][doc_id % 4]
        rows.append(
            (doc_id, path, f'{" ".join(rng.sample(WORDS, 3))} {name} = "{value}" done')
        )
    return rows


def test_random_forest_removes_false_positives_on_holdout_set(spark):
    train_df = files(spark, generate_files(range(400)))
    holdout_rows = generate_files(range(400, 600))
    labeled_df = secret_scan.find_candidates(train_df).withColumn(
        "is_secret", F.expr("doc_id % 4 = 0")
    )
    dictionary_df = secret_scan.common_words(train_df)
    assert {row.word for row in dictionary_df.collect()} == {
        *WORDS,
        "token",
        "checksum",
        "done",
    }
    model = secret_scan.train_secret_filter(labeled_df, dictionary_df, n_trees=20)
    docs_df = files(
        spark, [*holdout_rows, *((None, None, text) for text in EDGE_CASE_TEXTS)]
    )
    predictions_df = model.judge(secret_scan.find_candidates(docs_df))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(predictions_df))
    rows = predictions_df.collect()
    assert len(rows) == 201 and all(0 <= row.probability <= 1 for row in rows)
    assert (
        sum(row.is_secret == (row.doc_id % 4 == 0) for row in rows if row.doc_id) >= 195
    )
    assert model.judge(secret_scan.find_candidates(files(spark, []))).count() == 0


def test_candidates_have_exact_spans_and_context(spark):
    key = "A1b2C3d4E5f6G7h8i9=="
    text = f"{key} é\U0001f600 password: 'p#ssw0rd!' see http://example.org short = abc {key}"
    long_text = " ".join(f"{i:020d}" for i in range(5_000))
    rows = [(1, "a", text), (1, "a", text), (None, None, long_text), (3, "b", None)]
    candidates_df = secret_scan.find_candidates(files(spark, rows))
    span_exprs = "start", "candidate", "right(before, 4)", "left(after, 2)"
    assert bag(candidates_df.where("doc_id = 1").selectExpr(*span_exprs)) == {
        (0, key, "", " é"): 1,
        (text.index("p#"), "p#ssw0rd!", "d: '", "' "): 1,
        (text.rindex(key), key, "abc ", ""): 1,
    }
    assert (
        candidates_df.where(
            "path = '' AND start = 21 * try_cast(candidate AS int)"
        ).count()
        == 5_000
    )


def test_redacts_all_candidates_without_labels(spark):
    key = "0123456789abcdef"
    docs_df = documents(
        spark, [(1, f"{key} and {key}{key}"), (None, f"a {key}"), (2, None), (3, "x")]
    )
    candidates_df = secret_scan.find_candidates(docs_df)
    unlabeled_df = candidates_df.withColumn("is_secret", F.lit(None))
    model = secret_scan.train_secret_filter(
        unlabeled_df, secret_scan.common_words(docs_df.limit(0))
    )
    redacted_df = secret_scan.redact(docs_df, model.judge(candidates_df), mask="*")
    assert redacted_df.columns == docs_df.columns
    texts = dict(redacted_df.select("doc_id", "text").collect())
    assert texts == {1: "* and *", None: "a *", 2: None, 3: "x"}
