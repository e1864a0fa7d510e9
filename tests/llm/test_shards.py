from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.support import bag
from threadmood.llm import shards
from threadmood.sources.constants import create_dataframe
from threadmood.sources.scratch import stored

N_SHARDS = 10
LOOKUP_RESULT_SCHEMA = "part bigint, place bigint, n bigint"

# Skewed input: a third of all keys are 0, and the first partition is empty.
KEYS = [[n * part % 97 if n % 3 else 0 for n in range(5 * part)] for part in range(25)]


@pytest.fixture(params=["direct", "relayed"])
def parts(request, spark, monkeypatch):
    if request.param == "relayed":
        monkeypatch.setattr(shards, "DIRECT_SHARDS", 1)
    return stored(
        create_dataframe(spark, enumerate(KEYS), "part bigint, keys array<bigint>"),
        "test",
    )


def expected_frequencies() -> Counter:
    key_counts = Counter(key for keys in KEYS for key in keys)
    indexed_keys = (
        (part, *pair) for part, keys in enumerate(KEYS) for pair in enumerate(keys)
    )
    return Counter(
        (part, position, key_counts[key]) for part, position, key in indexed_keys
    )


def make_partition_functions():
    """Return nested functions, which are pickled by value so executors need not import this module."""

    def get_keys(part):
        return part["keys"][0].values.to_numpy()

    def build_result(part, counts):
        part_ids = pa.repeat(part["part"][0], len(counts))
        return pa.table(
            {"part": part_ids, "place": np.arange(len(counts)), "n": counts}
        )

    return get_keys, build_result


def test_returns_frequency_for_every_key(parts):
    get_keys, build_result = make_partition_functions()
    assert (
        bag(
            shards.with_frequencies(
                parts, get_keys, N_SHARDS, build_result, LOOKUP_RESULT_SCHEMA
            )
        )
        == expected_frequencies()
    )


@pytest.mark.parametrize("n_lanes", [1, 3])
def test_lookup_returns_key_counts_for_any_lane_count(parts, n_lanes):
    get_keys, build_result = make_partition_functions()
    layout = shards.ShardLayout([np.int64], [np.int64], N_SHARDS)
    table = shards.sum_by_key(
        parts, lambda p: ([get_keys(p)], [np.ones_like(get_keys(p))]), layout
    )
    probe = table.in_lanes(n_lanes * N_SHARDS * 100, 100), lambda part: [get_keys(part)]
    result_df = shards.lookup_keys(
        parts,
        [probe],
        lambda part, values: build_result(part, values[0][0]),
        LOOKUP_RESULT_SCHEMA,
    )
    assert bag(result_df) == expected_frequencies()


def test_shuffle_rows_stay_batched_with_millions_of_shards():
    layout = shards.ShardLayout([np.int64], [], 16_000_000)
    shuffle_rows = layout.summands(
        pa.table({"part": [7]}), [np.arange(shards.SHARD_ENTRIES)], []
    )
    assert len(shuffle_rows) == 4_000 and min(shuffle_rows["size"].to_pylist()) > 150


@pytest.mark.parametrize("n_shards, n_lanes", [(1_000_000, 1), (8, 1_000)])
def test_hot_key_is_spread_across_tasks(n_shards, n_lanes):
    layout = shards.ShardLayout([np.int64], [], n_shards, n_lanes)
    source_parts = (pa.table({"part": [task_id << 32 | 1]}) for task_id in range(2_000))
    target_counts = Counter(
        layout.summands(part, [np.array([0])], [])["part"][0] for part in source_parts
    )
    assert max(target_counts.values()) < 15
