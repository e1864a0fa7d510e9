import random
from collections import Counter
from itertools import combinations, pairwise

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_sample_corpus,
    documents,
    edited,
    generate_text,
    shingles_of,
    tokenize,
)
from tests.support import assert_same_rows, bag, get_data_dir
from threadmood.llm import jaccard, queries, sql
from threadmood.llm.components import connected_components
from threadmood.sources.constants import create_dataframe
from threadmood.sources.scratch import ScratchDirectory

SMALL_TASK_SETTINGS = jaccard.JoinSettings(block_words=3_000, tile_sets=8)


def corpus() -> list[tuple]:
    """Build a corpus with dense and sparse clusters of near duplicates, a chain of successive
    edits, shared boilerplate, pairs exactly at the threshold and edge-case texts."""
    boundary_tokens = [f"t{i}" for i in range(14)]
    chain = [generate_text("chain", 120)]
    for step in range(12):
        chain.append(edited(chain[-1], step, 2))
    texts = [
        *(edited(generate_text("crowd", 150), seed, 1) for seed in range(60)),
        *(edited(generate_text("loose", 100), seed, 2) for seed in range(60)),
        *(
            f"{generate_text('footer', 80)} {generate_text(seed, 4 + seed)}"
            for seed in range(15)
        ),
        *[generate_text("copy", 30)] * 20,
        *chain,
        *(" ".join(boundary_tokens[:size]) for size in (14, 12, 9)),
        *EDGE_CASE_TEXTS * 2,
        "Two  WORDS",
        "two\twords\n",
        generate_text("long", 30_000),
        edited(generate_text("long", 30_000), 0, 100),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -5))


def brute_force_links(shingle_sets: dict) -> list[tuple]:
    pairs = combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    overlaps = (
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for a, b, n in overlaps
    )
    return [link for link in overlaps if 100 * link[2] >= 80 * link[3]]


def test_components_match_brute_force(spark):
    rows = corpus()
    shingle_sets = {doc_id: shingles_of(tokenize(text)) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, *_ in brute_force_links(shingle_sets):
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    rows += [rows[0], (None, generate_text("copy", 30))]
    expected = Counter(
        (i, len(shingle_sets[i]), min(components[i])) for i, _ in rows[:-1]
    )
    expected[None, 26, None] = 1
    assert (
        bag(jaccard.similarity_components(documents(spark, rows), SMALL_TASK_SETTINGS))
        == expected
    )


def test_finds_each_similar_pair_of_distinct_sets_once(spark, shuffled_joins):
    rows, first_id_by_set = corpus(), {}
    canonical_ids = {
        i: first_id_by_set.setdefault(frozenset(shingles_of(tokenize(t))), i)
        for i, t in rows
    }
    links, duplicates = jaccard.find_similar_pairs(
        documents(spark, rows), SMALL_TASK_SETTINGS
    )
    assert bag(links) == Counter(
        brute_force_links(
            {doc_id: shingles for shingles, doc_id in first_id_by_set.items()}
        )
    )
    empty_doc_id = first_id_by_set[frozenset()]
    assert bag(duplicates) == Counter(
        pair for pair in canonical_ids.items() if pair[1] not in (pair[0], empty_doc_id)
    )


def test_empty_table_stays_empty(spark):
    docs = documents(spark, [])
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and deduped_df.count() == 0


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges = create_dataframe(
        spark, [(max(p), min(p)) for p in pairwise(nodes)], "node long, parent long"
    )
    with ScratchDirectory(spark, "test") as scratch:
        assert bag(connected_components(edges, scratch)) == Counter(
            (n, 0) for n in range(1, 100)
        )


def test_query_matches_reference_sql(spark):
    result = queries.near_duplicate_components(spark, get_data_dir("sf0.001")).toArrow()
    assert_same_rows(result, query_sample_corpus(sql.NEAR_DUPLICATE_COMPONENTS))
