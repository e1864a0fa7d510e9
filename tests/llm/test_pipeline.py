import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edited,
    generate_text,
    with_conflicting_columns,
)
from threadmood.llm.corpus import TABLES
from threadmood.sources.constants import create_dataframe


def write_corpus(spark, corpus_dir, **tables) -> str:
    for name in "documents", "labels", "benchmark":
        df = create_dataframe(spark, tables.get(name, []), TABLES[name])
        with_conflicting_columns(df).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    def generate_article(doc_id: int) -> str:
        text = f"{generate_text(doc_id, 60 + doc_id % 40)}\n{generate_text(-doc_id - 1, 70)}"
        return text if doc_id % 5 else text.replace("w", "d")

    item = generate_text("item", 25)
    texts = {doc_id: generate_article(doc_id) for doc_id in range(400)}
    # Synthetic low-quality documents.
    texts |= {
        doc_id: generate_article(doc_id).upper().replace(" ", "$$$ ")
        for doc_id in range(400, 480)
    }
    texts[500] = f"{generate_text(500, 90)}\n{texts[1].splitlines()[0]}"
    texts[501] = texts[2]
    texts[502] = "\n".join(edited(line, 0, 1) for line in texts[39].splitlines())
    texts[503] = f"{generate_text(503, 60)}\n{generate_text(504, 50)} {item}"
    rows = [
        (i, text, "en" if i % 5 else "de", "web", len(text))
        for i, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 400), None) for doc_id in range(480)]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, item)]
    )
    edge_cases = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 900)
    ]
    edge_cases = create_dataframe(
        spark, [*edge_cases, edge_cases[3], (None,) * 5], TABLES["documents"]
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        edge_cases.columns
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == edge_cases.schema
        input_df = with_conflicting_columns(
            docs.where("doc_id < 900").union(edge_cases)
        )
        stage(spark, input_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows_by_stage[name] = docs.where("doc_id < 900").collect()

    ids = {name: {row.doc_id for row in rows} for name, rows in rows_by_stage.items()}
    assert ids["quality"] == {*range(400), 500, 501, 502, 503}
    assert ids["quality"] - ids["line_dedup"] == {501}
    assert ids["line_dedup"] - ids["near_duplicates"] == {502}
    assert ids["near_duplicates"] - ids["decontamination"] == {503}
    changed_rows = [
        row for row in rows_by_stage["decontamination"] if row.text != texts[row.doc_id]
    ]
    assert changed_rows == [
        (500, generate_text(500, 90), "de", "web", len(generate_text(500, 90)))
    ]
    german_tokens, english_tokens = (
        sum(row.text.count(prefix) for row in rows_by_stage["mixing"])
        for prefix in "dw"
    )
    assert english_tokens / german_tokens == pytest.approx(2, rel=0.15)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0
