"""The array code that runs inside tasks, against plain Python."""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import shingles_of
from threadmood.llm.kernels import pruned_graph, warc_format
from threadmood.llm.kernels.arrays import RaggedArray, sizes_to_offsets
from threadmood.llm.kernels.containment import ContainmentIndex
from threadmood.llm.kernels.packing import pack, unpack
from threadmood.llm.kernels.perfect_hash import PerfectHash
from threadmood.llm.kernels.signature_tree import Signatures, label_components
from threadmood.llm.kernels.words import shingles, iter_slices, split_words

BYTE_FRAGMENTS = [
    b"a",
    b"A",
    b"b",
    b" ",
    b"\n",
    b"\x0b",
    b"\0",
    "É".encode(),
    b"12345678",
    b"abcdefghi",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join), max_size=6
)
no_deadline = settings(deadline=None)


def to_ragged_array(lists: list, dtype: type = np.int64) -> RaggedArray:
    values = np.array([value for own in lists for value in own], dtype)
    return RaggedArray(values, sizes_to_offsets([len(own) for own in lists]))


@no_deadline
@given(TEXTS)
def test_words_have_equal_hashes_exactly_when_they_are_equal(texts):
    hashed = split_words(texts)
    expected = [text.lower().split() for text in texts]
    assert hashed.sizes.tolist() == list(map(len, expected))
    pairs = set(
        zip((word for words in expected for word in words), hashed.values.tolist())
    )
    assert len(pairs) == len(dict(pairs)) == len({code for _, code in pairs})


@no_deadline
@given(TEXTS, st.integers(1, 5))
def test_shingle_sets_overlap_as_those_of_the_words_do(texts, width):
    hashed = shingles(split_words(texts), width).distinct()
    expected = [shingles_of(text.lower().split(), width) for text in texts]
    assert hashed.sizes.tolist() == list(map(len, expected))
    for a, b in combinations(range(len(texts)), 2):
        assert len(np.intersect1d(hashed[a], hashed[b])) == len(
            expected[a] & expected[b]
        )


def test_slices_cover_a_batch_and_cut_no_text():
    texts = pa.array([b"x" * size for size in (0, 10, 500, 3, 0, 40, 40, 40)])
    parts = list(iter_slices(texts, 64))
    assert [row for part in parts for row in range(8)[part]] == list(range(8))
    assert len(parts) > 2 and not list(iter_slices(texts[:0]))


@no_deadline
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=9),
        max_size=5,
    )
)
def test_packed_integers_come_back(lists):
    whole = to_ragged_array(lists)
    packed = pack(whole.values, whole.bounds)
    assert [
        unpack(packed[i : i + 1], np.int64).tolist() for i in range(len(lists))
    ] == lists
    assert unpack(packed, np.int64).tolist() == whole.values.tolist()


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_small(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[::2, 0] = 7
    function = PerfectHash.of(keys)
    assert sorted(function.slots(keys)) == list(range(n_keys))
    assert 64 * len(function.words) <= 3.5 * n_keys + 256


@no_deadline
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=70),
    st.integers(1, 100),
)
def test_tree_join_finds_each_similar_pair_once(sets, percent):
    signatures = Signatures(to_ragged_array(sets), percent)
    rows = np.arange(len(sets))
    whole, even, odd = (
        signatures.tree(members) for members in (rows, rows[::2], rows[1::2])
    )
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(rows.tolist(), 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]

    def joined(left, right):
        return sorted(
            (*sorted([a, b]), n) for a, b, n in signatures.join(left, right).tolist()
        )

    assert joined(whole, whole) == expected
    assert joined(even, odd) == [(a, b, n) for a, b, n in expected if (a + b) % 2]


def test_traversal_skips_most_leaves_of_unrelated_families():
    sets = [
        [*range(100 * (row % 32), 100 * (row % 32) + 40), 10_000] for row in range(512)
    ]
    signatures = Signatures(to_ragged_array(sets), 80)
    tree = signatures.tree(np.arange(512))
    assert len(list(signatures.leaf_pairs(tree, tree))) == 32


def test_lowest_linked_follows_a_shuffled_chain():
    chain = np.random.default_rng(0).permutation(np.arange(1, 500))
    left, right = np.array(list(pairwise(chain))).T
    assert label_components(500, left, right).tolist() == [0] + [1] * 499


def test_items_scattered_through_a_long_text_are_found_at_the_threshold():
    draw = np.random.default_rng(0)
    sizes = [5, 10, 15, 20, 30, 65, 500] * 30
    items = [np.sort(draw.integers(0, 2**64, size, np.uint64)) for size in sizes]
    held = [
        item[: len(item) * 4 // 5 - number % 2] for number, item in enumerate(items)
    ]
    text = draw.permutation(
        np.concatenate([*held, draw.integers(0, 2**64, 10**5, np.uint64)])
    )
    index = ContainmentIndex(to_ragged_array(items, np.uint64), 80)
    assert sorted(index.matches(to_ragged_array([text], np.uint64))[:, 1]) == list(
        range(0, len(items), 2)
    )


@pytest.mark.parametrize("length_spread", [0, 0.7])
def test_graph_search_finds_the_largest_inner_products(length_spread):
    draw = np.random.default_rng(0)
    points = draw.normal(size=(1_500, 32)) * draw.lognormal(
        0, length_spread, (1_500, 1)
    )
    points = points[pruned_graph.insertion_order(points)]
    queries = draw.normal(size=(50, 32))
    graph = pruned_graph.build_graph(
        points, pruned_graph.GraphParams(degree=16, build_beam=40)
    )
    found = pruned_graph.beam_search(points, graph, queries, 64)
    truth = np.argsort(-queries @ points.T, axis=1)[:, :10]
    assert np.mean([np.isin(best, beam) for best, beam in zip(truth, found)]) > 0.93


def test_pruning_drops_covered_edges_and_relaxation_keeps_more():
    angles = np.radians([0, 10, 12, 80, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])

    def edges(relaxation):
        shape = pruned_graph.GraphParams(relaxation=relaxation)
        return set(
            pruned_graph.robust_prune(
                points, np.array([0]), np.array([[1, 2, 3, 4]]), shape
            )[0]
        )

    assert edges(1.0) == {1, 4} and edges(1.2) == {1, 3, 4}


@no_deadline
@given(
    st.lists(st.sampled_from([b"", b"\r\n\r\n", b"WARC/1.1\r\n\xff"]), max_size=5),
    st.integers(1, 50),
)
def test_records_survive_any_chunking(blocks, size):
    data = b"".join(
        warc_format.format_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    chunks = (data[start : start + size] for start in range(0, len(data), size))
    assert [block for _, block in warc_format.split_records(chunks)] == blocks
