"""Test that models produce the same results after a save/load round trip."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, generate_text
from tests.support import bag
from threadmood.llm import line_dedup, mixing, neighbours, quality, secret_scan


@pytest.fixture
def reloaded(spark, tmp_path_factory):
    def save_and_load(model):
        model_dir = str(tmp_path_factory.mktemp("saved") / "model")
        model.save(spark, model_dir)
        return type(model).load(spark, model_dir)

    return save_and_load


@pytest.fixture
def docs(spark):
    # These tokens are synthetic, not real credentials.
    texts = (
        f"{'token' if n % 2 else 'commit'} = {n:020d}\n{generate_text(n % 7, 20)}"
        for n in range(40)
    )
    return documents(spark, enumerate(texts))


def test_quality_classifier_round_trip(docs, reloaded):
    fitted = quality.fit_quality_classifier(
        docs, docs.where("doc_id % 2 = 0"), prior=0.5
    )
    loaded = reloaded(fitted)
    assert loaded.prior == 0.5 and bag(loaded.score(docs)) == bag(fitted.score(docs))
    untrained = quality.QualityClassifier(None, None)
    assert reloaded(untrained) == untrained


def test_reloaded_line_index_deduplicates_corpus_subset(docs, reloaded):
    index = reloaded(line_dedup.build_line_index(docs))
    deduped_df = line_dedup.drop_repeated_lines(docs.where("doc_id IN (6, 7)"), index)
    assert dict(deduped_df.select("doc_id", "n_dropped").collect()) == {6: 0, 7: 1}


def test_domain_classifier_round_trip(docs, reloaded):
    fitted = mixing.fit_domain_classifier(
        docs, docs.selectExpr("doc_id", "doc_id % 3 AS domain")
    )
    before, after = (model.memberships(docs) for model in (fitted, reloaded(fitted)))
    assert after.domains == before.domains == ["0", "1", "2"]
    assert sorted(after.rows.collect()) == sorted(before.rows.collect())


def test_secret_filter_round_trip(docs, reloaded):
    candidates = secret_scan.find_candidates(docs)
    findings = candidates.withColumn("is_secret", F.expr("doc_id % 2 = 1"))
    fitted = secret_scan.train_secret_filter(
        findings, secret_scan.common_words(docs), n_trees=3
    )
    assert fitted.forest is not None
    assert bag(reloaded(fitted).judge(candidates)) == bag(fitted.judge(candidates))


def test_graph_index_round_trip(spark, reloaded):
    vectors = spark.range(60).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id)) AS embedding"
    )
    index = neighbours.build_graph_index(vectors, shard_rows=30)
    assert bag(reloaded(index).search(vectors, k=3)) == bag(index.search(vectors, k=3))


def test_loading_partially_written_model_raises(spark, tmp_path):
    (tmp_path / "nodes").mkdir()
    with pytest.raises(FileNotFoundError, match="no complete model"):
        neighbours.GraphIndex.load(spark, str(tmp_path))
