import zlib

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import bag, get_data_dir
from threadmood.llm import queries
from threadmood.llm.corpus import read_table
from threadmood.llm.quality import fit_quality_classifier


def corrupt_text(text: str, mode: int) -> str:
    """Return synthetic low-quality text: uppercase with exclamation marks, or one word repeated."""
    return text.upper().replace(" ", "!!! ") if mode else f"{text.split()[0]} " * 80


def test_learns_from_positive_labels_only_and_estimates_class_prior(spark):
    good_rows = [
        (doc_id, generate_text(doc_id, 40 + doc_id % 90)) for doc_id in range(700)
    ]
    bad_rows = [
        (doc_id, corrupt_text(generate_text(doc_id, 80), doc_id % 2))
        for doc_id in range(700, 1_000)
    ]
    docs = documents(spark, [*good_rows, *bad_rows, good_rows[0], (None, None)])
    trusted_df = documents(
        spark, [*good_rows[::3], good_rows[0], (None, None), (5_000, None)]
    )
    classifier = fit_quality_classifier(docs, trusted_df, max_examples=600)
    assert classifier.prior == pytest.approx(0.7, abs=0.05)
    filtered_df = classifier.keep_good(docs)
    ids = {row.doc_id for row in filtered_df.collect()}
    assert filtered_df.columns == docs.columns
    assert len(ids & set(range(700))) >= 690 and len(ids & set(range(700, 1_000))) <= 5

    texts = [
        *EDGE_CASE_TEXTS,
        f"{good_rows[1][1]} {corrupt_text(generate_text(0, 50_000), 1)}",
        good_rows[1][1],
    ]
    scores = classifier.score(
        documents(spark, [*enumerate(texts), (None, good_rows[1][1])])
    ).collect()
    scores_by_id = {row.doc_id: row.score for row in scores}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert (
        scores_by_id[0] == scores_by_id[1]
        and scores_by_id[6] < 0.5 < scores_by_id[7] == scores_by_id[None]
    )
    assert classifier.score(documents(spark, [])).count() == 0


def test_keeps_all_documents_when_trusted_set_is_empty(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    empty_df = documents(spark, [])
    for train_df in docs, empty_df:
        classifier = fit_quality_classifier(train_df, empty_df)
        assert bag(classifier.score(docs)).keys() == {(1, 0.5, 1), (2, 0.5, 1)}


def test_fits_with_single_trusted_document(spark):
    docs = documents(spark, [(1, None)])
    assert fit_quality_classifier(docs, docs).keep_good(docs).count() == 1


def test_held_out_accuracy(spark):
    sf_dir = get_data_dir("sf0.01")
    scores = queries.quality_scores(spark, sf_dir)
    rows = scores.join(read_table(spark, sf_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for quality in 0, 1:
        is_correct = [
            row.predicted == quality
            for row in rows
            if row.held_out and row.quality == quality
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
