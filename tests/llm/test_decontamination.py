import string
import tracemalloc
import unicodedata

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    shingles_of,
    with_conflicting_columns,
    tokenize,
)
from tests.support import bag
from threadmood.llm import decontamination
from threadmood.llm.kernels.containment import ContainmentIndex
from threadmood.sources.constants import create_dataframe


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "item_id bigint, text string")
    )


def shingle_set(text: str | None) -> set:
    return shingles_of(
        tokenize("".join(" " if c in string.punctuation else c for c in text or ""))
    )


def test_matches_equal_brute_force_regardless_of_block_size(spark):
    items = [
        *(generate_text(f"item {size}", size) for size in range(5, 200, 7)),
        *EDGE_CASE_TEXTS[:5],
    ]
    texts = [
        *(
            f"{generate_text(n, 300)} {edited(item, n, n % 4)} {generate_text(-n, 9)}"
            for n, item in enumerate(items[:28])
        ),
        f"{generate_text('long', 50_000)} {items[1].upper().replace(' ', ', ')}! {items[0]}",
        *EDGE_CASE_TEXTS,
        generate_text("clean", 500),
    ]
    doc_rows = [*enumerate(texts), (0, texts[0]), (None, texts[4])]
    item_rows = [*enumerate(items)] * 2
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in doc_rows]
    item_shingles = [(item_id, shingle_set(text)) for item_id, text in item_rows]
    expected = {
        (doc_id, item_id, len(doc_set & item_set) / len(item_set)): 1
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
        if item_set and 100 * len(doc_set & item_set) >= 80 * len(item_set)
    }
    assert len(expected) > 20
    for settings in decontamination.SearchSettings(), decontamination.SearchSettings(
        block_bytes=6_000
    ):
        matches = decontamination.find_benchmark_items(
            documents(spark, doc_rows), benchmark(spark, item_rows), settings
        )
        assert bag(matches) == expected


def test_reports_and_drops_contaminated_documents(spark):
    item = generate_text("item", 20)
    docs = documents(
        spark, [(1, f"see {item}"), (2, generate_text(2, 50)), (None, item), (3, None)]
    )
    items = benchmark(spark, [(8, item), (5, item), (6, "see")])
    assert bag(decontamination.contamination_report(docs, items)).keys() == {
        (1, True, 2, 5, 1.0),
        (None, True, 2, 5, 1.0),
        (2, False, 0, None, 0.0),
        (3, False, 0, None, 0.0),
    }
    assert bag(decontamination.drop_contaminated(docs, items)) == bag(
        docs.where("doc_id > 1")
    )


def test_long_item_lines_can_be_matched_individually(spark):
    first = generate_text(1, 8)
    middle = generate_text(2, 30)
    last = generate_text(3, 7)
    items = benchmark(spark, [(1, f"{first}\n{middle}\n{last}"), (2, None)])
    docs = documents(
        spark,
        [(1, f"{generate_text(4, 50)} {first}"), (2, f"{last} {generate_text(5, 50)}")],
    )
    assert decontamination.find_benchmark_items(docs, items).count() == 0
    matches = decontamination.find_benchmark_items(
        docs, decontamination.add_long_line_items(items)
    )
    assert matches.collect() == [(1, 1, 1.0)]


def test_matching_ignores_case_and_typography_across_scripts(spark):
    items = [
        "Où l'élève a-t-il été après l'école?",
        "Wie groß ist die größte Straße?",
        "哪一条河是最长的",
    ]
    variants = [
        (0, items[0].upper()),
        (0, unicodedata.normalize("NFD", items[0])),
        (0, "«Où l’élève a‑t‑il été après l’éco­le ?»"),
        (1, items[1].upper()),
        (2, f"请问{items[2]}河流？"),
    ]
    texts = [
        *(text for _, text in variants),
        "Où l'élève a-t-il dormi?",
        "哪一座山是最高的",
    ]
    docs = documents(
        spark,
        [(n, f"{generate_text(n, 40)} {text} end") for n, text in enumerate(texts)],
    )
    matches = decontamination.find_benchmark_items(
        docs, benchmark(spark, enumerate(items))
    )
    assert sorted(matches.collect()) == [
        (n, item_id, 1.0) for n, (item_id, _) in enumerate(variants)
    ]


def test_memory_is_bounded_when_items_and_texts_share_a_phrase():
    phrase = "which of the following statements is true"
    settings = decontamination.SearchSettings()
    items = [
        f"{phrase} {generate_text(f'item {n}', 25)}".encode() for n in range(3_000)
    ]
    texts = [f"{generate_text(n, 20)} {phrase}".encode() for n in range(600)]
    texts[0], texts[300], texts[599] = items[7], items[8], items[9]
    index = ContainmentIndex(settings.shingles_of(items).distinct(), settings.percent)
    tracemalloc.start()
    try:
        matches = index.matches(settings.shingles_of(texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches[:, :2].tolist() == [[0, 7], [300, 8], [599, 9]]
    assert peak_bytes < 32 * 2**20


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b c d e")])
    items = benchmark(spark, [(1, "a b c d e")])
    assert decontamination.drop_contaminated(docs, benchmark(spark, [])).count() == 1
    assert (
        decontamination.contamination_report(documents(spark, []), items).count() == 0
    )
