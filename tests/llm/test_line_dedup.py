import math
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_sample_corpus,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, bag, get_data_dir
from threadmood.llm import queries, sql
from threadmood.llm.line_dedup import build_line_index, drop_repeated_lines

RESULT_COLUMNS = "doc_id", "text", "n_lines", "n_dropped"


def brute_force_dedup(rows: list[tuple]) -> Counter:
    first_doc_ids, result = {}, Counter()
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        keep_mask = [
            len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        deduped_text = "\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        result[doc_id, deduped_text, len(lines), keep_mask.count(False)] += 1
    return result


def test_removes_lines_seen_in_earlier_documents(spark):
    rows = [
        (2, " SHARED line\r\nshort one\nÉÉÉÉÉÉÉÉÉÉ\nshared line\n"),
        (1, "shared line\nshort one\nshared line\néééééééééé"),
        (3, "\x0b\téééééééééé"),
    ]
    assert bag(
        drop_repeated_lines(documents(spark, rows)).select(*RESULT_COLUMNS, "row")
    ) == {
        (1, rows[1][1], 4, 0, "extra"): 1,
        (2, "short one\nÉÉÉÉÉÉÉÉÉÉ\n", 5, 2, "extra"): 1,
        (3, "", 1, 1, "extra"): 1,
    }


def test_splits_skewed_shard_and_matches_brute_force_on_edge_cases(
    spark, shuffled_joins
):
    texts = [
        f"a footer on every page\n{generate_text(seed % 150, 6)}\n\n{seed}"
        for seed in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(generate_text(seed, 6) for seed in range(500)),
    ]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (None, texts[0]),
        (None, "nobody else has this"),
    ]
    docs = documents(spark, rows)
    index = build_line_index(docs, shard_lines=50)
    assert index.shards.where("n_lanes > 2").count() == 1
    assert bag(
        drop_repeated_lines(docs, index).select(*RESULT_COLUMNS)
    ) == brute_force_dedup(rows)
    unindexed_rows = [(seed, generate_text(f"other {seed}", 6)) for seed in range(300)]
    assert index.probe(documents(spark, unindexed_rows)).count() == 0


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark):
    result = queries.deduplicated_lines(spark, get_data_dir("sf0.001")).toArrow()
    assert_same_rows(result, query_sample_corpus(sql.DEDUPLICATED_LINES))
