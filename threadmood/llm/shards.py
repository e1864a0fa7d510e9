"""Distributed aggregation and lookup of one key per corpus word, using packed arrays, not rows.

One row per word would make the shuffle ten times the size of the corpus. Instead, each row is a
*part*: a block of documents or a shard of a table, identified by its ``part`` column. A part
deduplicates its keys and emits one packed message row per shard, which Spark routes by grouping.
A hot key that makes up a third of the corpus therefore costs its shard only one entry per part.

Two optimizations keep messages large and groups small on a large corpus. Neither affects results.

- With many shards, a part would have very few keys per shard. It then sends the keys for a range
  of shards to a *relay*, which merges messages from many parts and forwards them as a new part.
  With n shards, fan-in and fan-out are about sqrt(n).
- A table that receives far more lookups than it has entries is replicated into *lanes*, and the
  senders are distributed across these replicas.

Keys consist of one or more numeric columns and are compared by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from threadmood.execution import get_shuffle_partitions
from threadmood.llm.kernels.arrays import GOLDEN_GAMMA, find, mix64, run_starts
from threadmood.llm.kernels.packing import pack, unpack
from threadmood.sources.buckets import write_bucketed
from threadmood.sources.scratch import releasing_shuffles

# A task needs about 150 bytes of memory per entry in the shard it processes.
SHARD_ENTRIES = 1_000_000

# Up to this many shards, a part has roughly 50 or more keys per shard, so no relay is needed.
DIRECT_SHARDS = 20_000

Columns = Sequence[np.ndarray]
KeyExtractor = Callable[[pa.Table], Columns]


def _hash_keys(keys: Columns) -> np.ndarray:
    return reduce(lambda acc, key: mix64(acc + key.view(np.uint64)), keys, GOLDEN_GAMMA)


def _column_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(count)]


def _pack_columns(
    prefix: str, columns: Columns, offsets: np.ndarray | None
) -> dict[str, pa.Array]:
    return dict(
        zip(
            _column_names(prefix, len(columns)),
            (pack(column, offsets) for column in columns),
        )
    )


def _unpack_columns(prefix: str, rows: pa.Table, dtypes: Sequence[type]) -> Columns:
    return [
        unpack(rows[name], dtype)
        for name, dtype in zip(_column_names(prefix, len(dtypes)), dtypes)
    ]


def _build_ddl(bigint_cols: Sequence[str], n_keys: int, n_values: int) -> str:
    packed_cols = _column_names("key", n_keys) + _column_names("value", n_values)
    return ", ".join(
        [*(f"{c} bigint" for c in bigint_cols), *(f"{c} binary" for c in packed_cols)]
    )


def _message_ddl(n_keys: int, n_values: int) -> str:
    return _build_ddl(["part", "sender", "size"], n_keys, n_values)


def shard_count(
    spark: SparkSession, n_entries: int, shard_entries: int = SHARD_ENTRIES
) -> int:
    """Return the number of shards needed for ``n_entries``, with at least one per core."""
    return max(
        math.ceil(n_entries / shard_entries), spark.sparkContext.defaultParallelism
    )


@dataclass(frozen=True)
class ShardLayout:
    """A table's key and value NumPy dtypes, shard count, and lanes (replicas) per shard."""

    key_types: Sequence[type]
    value_types: Sequence[type]
    n_shards: int
    n_lanes: int = 1

    @property
    def span(self) -> int:
        """The number of shards per relay, or 1 if parts send directly to the shards."""
        return 1 if self.n_shards <= DIRECT_SHARDS else math.isqrt(self.n_shards)

    def receivers(self, sender: int, codes: np.ndarray, span: int) -> np.ndarray:
        """Return the destination part of each key hash, using one part per ``span`` shards.

        Each shard range has one receiver per shard and lane, and the sender's hash selects one of
        them. Receiver ids are therefore non-decreasing in the key hash.
        """
        shard_ids = ((codes >> 32) * np.uint64(self.n_shards) >> 32).view(np.int64)
        per_range = span * self.n_lanes
        return (
            shard_ids // span * per_range
            + int(mix64(np.array([sender], np.uint64))[0]) % per_range
        )

    @property
    def schema(self) -> str:
        return _build_ddl(["part"], len(self.key_types), len(self.value_types))

    @property
    def summand_schema(self) -> str:
        return _message_ddl(len(self.key_types), len(self.value_types))

    def summands(self, part: pa.Table, keys: Columns, values: Columns) -> pa.Table:
        """Sum a part's values by key and pack them into messages for ``merge_partial_sums``."""
        router = _KeyRouter(keys)
        return router.parcels(part, self, self.span, router.sums(values))

    def keys(self, rows: pa.Table) -> Columns:
        return _unpack_columns("key", rows, self.key_types)

    def values(self, rows: pa.Table) -> Columns:
        return _unpack_columns("value", rows, self.value_types)


def build_shard_row(part: pa.Table, keys: Columns, values: Columns) -> pa.Table:
    """Pack the keys and values into a single row with the id of ``part``."""
    packed = _pack_columns("key", keys, None) | _pack_columns("value", values, None)
    return pa.table({"part": part["part"][:1], **packed})


@dataclass(frozen=True)
class ShardedTable:
    """A key-value table with one row per shard and entries sorted by key hash."""

    rows: DataFrame
    layout: ShardLayout

    def write(self, path: str, n_buckets: int) -> ShardedTable:
        """Write the table bucketed by shard, so that lookups do not shuffle it."""
        with releasing_shuffles(self.rows.sparkSession):
            rows = write_bucketed(
                self.rows, path, "part", n_buckets, compression="zstd"
            )
        return ShardedTable(rows, self.layout)

    def in_lanes(self, n_lookups: int, shard_entries: int) -> ShardedTable:
        """Return the table with enough lanes that each serves about ``shard_entries`` lookups."""
        n_lanes = max(1, round(n_lookups / (self.layout.n_shards * shard_entries)))
        return replace(self, layout=replace(self.layout, n_lanes=n_lanes))

    def lanes(self) -> DataFrame:
        """Return one row per shard and lane, with ``part`` set to the id its requests go to."""
        if (n_lanes := self.layout.n_lanes) == 1:
            return self.rows
        lane_ids = f"sequence(part * {n_lanes}, (part + 1) * {n_lanes} - 1)"
        return self.rows.selectExpr(f"explode({lane_ids}) AS part", "* EXCEPT (part)")


def bucket_count(spark: SparkSession, n_parts: int) -> int:
    """Return the task count. Parts are small but slow to process, so Spark must not coalesce them."""
    return max(1, min(n_parts, get_shuffle_partitions(spark)))


class _KeyRouter:
    """Deduplicates keys and sorts them by hash, which also sorts them by shard."""

    def __init__(self, keys: Columns):
        codes = _hash_keys(keys)
        self._order = np.argsort(codes)
        self._firsts = np.flatnonzero(run_starts(codes[self._order]))
        self._all_keys, self._all_codes = keys, codes

    def keys(self) -> Columns:
        indices = self._order[self._firsts]
        return [column[indices] for column in self._all_keys]

    def counts(self) -> np.ndarray:
        return np.diff(self._firsts, append=len(self._order))

    def sums(self, values: Columns) -> Columns:
        return [np.add.reduceat(column[self._order], self._firsts) for column in values]

    def spread(self, per_key_values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct key to one value per input key, in input order."""
        values = np.empty(len(self._order), per_key_values.dtype)
        values[self._order] = np.repeat(per_key_values, self.counts())
        return values

    def parcels(
        self, part: pa.Table, layout: ShardLayout, span: int, values: Columns
    ) -> pa.Table:
        sender = part["part"][0].as_py()
        receivers = layout.receivers(
            sender, self._all_codes[self._order[self._firsts]], span
        )
        offsets = np.append(np.flatnonzero(run_starts(receivers)), len(receivers))
        header = {
            "part": receivers[offsets[:-1]],
            "sender": np.full(len(offsets) - 1, sender),
            "size": np.diff(offsets),
        }
        packed = _pack_columns("key", self.keys(), offsets) | _pack_columns(
            "value", values, offsets
        )
        return pa.table(header | packed)


def _build_responses(requests: pa.Table, values: Columns) -> pa.Table:
    offsets = np.append(0, np.cumsum(requests["size"].to_numpy()))
    header = {
        "part": requests["sender"],
        "sender": requests["part"],
        "size": requests["size"],
    }
    return pa.table(header | _pack_columns("value", values, offsets))


def _unpack_responses(
    keys: Columns, responses: pa.Table, dtypes: Sequence[type]
) -> Columns:
    router = _KeyRouter(keys)
    return list(
        map(
            router.spread, _unpack_columns("value", responses.sort_by("sender"), dtypes)
        )
    )


def flat_map_parts(
    parts: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each part (a single-row table), producing zero or more rows."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from func(pa.table(batch.slice(i, 1))).to_batches()

    return parts.mapInArrow(map_batches, schema)


def _group_by_shard(messages_df: DataFrame, layout: ShardLayout) -> GroupedData:
    n_tasks = bucket_count(messages_df.sparkSession, layout.n_shards * layout.n_lanes)
    return messages_df.repartition(n_tasks, "part").groupBy("part")


def _relay_requests(requests_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Merge requests at the relays and forward them to the shards. No-op without relays."""

    def forward_requests(requests: pa.Table) -> pa.Table:
        requests = requests.sort_by("sender")
        router = _KeyRouter(layout.keys(requests))
        return router.parcels(requests, layout, 1, router.sums(layout.values(requests)))

    if layout.span == 1:
        return requests_df
    return _group_by_shard(requests_df, layout).applyInArrow(
        forward_requests, layout.summand_schema
    )


def _relay_responses(
    responses_df: DataFrame,
    dtypes: Sequence[type],
    requests_df: DataFrame,
    layout: ShardLayout,
) -> DataFrame:
    """Route the shards' responses to ``_relay_requests`` output back to the original senders."""

    def forward_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            requests, _unpack_responses(layout.keys(requests), responses, dtypes)
        )

    if layout.span == 1:
        return responses_df
    cogrouped = _group_by_shard(requests_df, layout).cogroup(
        _group_by_shard(responses_df, layout)
    )
    return cogrouped.applyInArrow(forward_responses, _message_ddl(0, len(dtypes)))


def merge_partial_sums(partial_sums: DataFrame, layout: ShardLayout) -> ShardedTable:
    """Merge the per-part sums from ``ShardLayout.summands`` into totals by key."""

    def merge(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("sender")
        router = _KeyRouter(layout.keys(messages))
        return build_shard_row(
            messages, router.keys(), router.sums(layout.values(messages))
        )

    rows = _group_by_shard(_relay_requests(partial_sums, layout), layout).applyInArrow(
        merge, layout.schema
    )
    return ShardedTable(rows, layout)


def sum_by_key(
    parts: DataFrame,
    get_entries: Callable[[pa.Table], tuple[Columns, Columns]],
    layout: ShardLayout,
) -> ShardedTable:
    """Sum values by key over the (keys, values) that ``get_entries`` extracts from each part."""

    def pre_aggregate(part: pa.Table) -> pa.Table:
        return layout.summands(part, *get_entries(part))

    return merge_partial_sums(
        flat_map_parts(parts, pre_aggregate, layout.summand_schema), layout
    )


def _fetch_values(
    parts: DataFrame, table: ShardedTable, get_keys: KeyExtractor
) -> DataFrame:
    layout = table.layout
    key_layout = replace(table.layout, value_types=())

    def build_requests(part: pa.Table) -> pa.Table:
        return key_layout.summands(part, get_keys(part), [])

    def handle_requests(shard: pa.Table, requests: pa.Table) -> pa.Table:
        indices = find(
            _hash_keys(layout.keys(shard)), _hash_keys(layout.keys(requests))
        )
        return _build_responses(
            requests, [np.append(column, 0)[indices] for column in layout.values(shard)]
        )

    requests_df = flat_map_parts(parts, build_requests, key_layout.summand_schema)
    cogrouped = (
        table.lanes()
        .groupBy("part")
        .cogroup(_relay_requests(requests_df, key_layout).groupBy("part"))
    )
    responses_df = cogrouped.applyInArrow(
        handle_requests, _message_ddl(0, len(layout.value_types))
    )
    return _relay_responses(responses_df, layout.value_types, requests_df, key_layout)


def lookup_keys(
    parts: DataFrame,
    probes: Sequence[tuple[ShardedTable, KeyExtractor]],
    finalize: Callable[[pa.Table, list[Columns]], pa.Table],
    schema: str,
) -> DataFrame:
    """Look up each part's keys in every probed table and call ``finalize(part, results)``.

    Missing keys get the value 0. ``parts`` is read more than once, so it must be a stored table.
    """
    if not probes:
        return flat_map_parts(parts, lambda part: finalize(part, []), schema)
    probe_specs = [(get_keys, table.layout.value_types) for table, get_keys in probes]

    def handle_responses(part: pa.Table, responses: pa.Table) -> pa.Table:
        results = [
            _unpack_responses(
                get_keys(part),
                responses.filter(pc.equal(responses["probe"], i)),
                dtypes,
            )
            for i, (get_keys, dtypes) in enumerate(probe_specs)
        ]
        return finalize(part, results)

    probe_dfs = (
        _fetch_values(parts, *probe).withColumn("probe", F.lit(i))
        for i, probe in enumerate(probes)
    )
    responses_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), probe_dfs
    )
    return (
        parts.groupBy("part")
        .cogroup(responses_df.groupBy("part"))
        .applyInArrow(handle_responses, schema)
    )


def with_frequencies(
    parts: DataFrame,
    get_keys: Callable[[pa.Table], np.ndarray],
    n_shards: int,
    finalize: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``finalize(part, frequencies)`` with the global count of each of the part's integer keys.

    Combines ``sum_by_key`` and ``lookup_keys`` in one round trip, with no intermediate table.
    """
    layout = ShardLayout([np.int64], [np.int64], n_shards)

    def build_requests(part: pa.Table) -> pa.Table:
        router = _KeyRouter([get_keys(part)])
        return router.parcels(part, layout, layout.span, [router.counts()])

    def handle_requests(requests: pa.Table) -> pa.Table:
        router = _KeyRouter(layout.keys(requests))
        return _build_responses(
            requests, list(map(router.spread, router.sums(layout.values(requests))))
        )

    def handle_responses(part: pa.Table, responses: pa.Table) -> pa.Table:
        return finalize(
            part, *_unpack_responses([get_keys(part)], responses, layout.value_types)
        )

    requests_df = flat_map_parts(parts, build_requests, layout.summand_schema)
    responses_df = _group_by_shard(
        _relay_requests(requests_df, layout), layout
    ).applyInArrow(handle_requests, _message_ddl(0, 1))
    responses_df = _relay_responses(
        responses_df, layout.value_types, requests_df, layout
    )
    return (
        parts.groupBy("part")
        .cogroup(responses_df.groupBy("part"))
        .applyInArrow(handle_responses, schema)
    )
