"""Deduplicate lines across documents using a sharded minimal perfect hash.

The index stores neither lines nor full hashes. In each shard, a perfect hash function maps the
128-bit hash of a distinct line to a slot in three arrays: a 32-bit fingerprint, the number of
documents containing the line, and the smallest of their ids. Documents probe these arrays with
their line hashes, which avoids joining or shuffling individual lines and reassembling the texts.

Texts are split on line feeds; a null or empty text is one empty line. Lines are compared after
stripping ASCII whitespace from both ends and lowercasing A-Z. Rows with the same ``doc_id`` count
as one document. All rows with a null ``doc_id`` also count as one document, which sorts last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.execution import get_shuffle_partitions
from threadmood.functions.syntax import identifier
from threadmood.llm.corpus import arrow_schema, map_texts, text_bytes
from threadmood.llm.kernels.perfect_hash import PerfectHash
from threadmood.llm.saved import ModelStore
from threadmood.operators.grouping import aggregate
from threadmood.operators.skew import skew_join
from threadmood.sources.scratch import ScratchDirectory, stored

_NULL_ID_SENTINEL = 2**63 - 1

_SHARD_SCHEMA = (
    "shard bigint, n_lanes bigint, level_bits array<bigint>, bits binary, "
    "fingerprints binary, counts binary, owners binary"
)


def _line_hash(line: bytes, min_chars: int) -> bytes | None:
    key = line.strip().lower()
    long_enough = (
        len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars
    )
    return xxhash.xxh3_128_digest(key) if long_enough else None


def _doc_id_or_sentinel() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias(
        "doc_id"
    )


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc_id`` and a ``line`` hash per distinct line of ``min_chars`` or more per text."""

    def hash_lines(doc_ids: pa.Array, texts: list[bytes]) -> Iterator[dict]:
        hashes = [
            {_line_hash(line, min_chars) for line in text.split(b"\n")} - {None}
            for text in texts
        ]
        rows = np.repeat(np.arange(len(texts)), list(map(len, hashes)))
        yield {
            "doc_id": doc_ids.take(rows),
            "line": [h for doc_hashes in hashes for h in doc_hashes],
        }

    return map_texts(docs, hash_lines, "doc_id bigint, line binary").select(
        _doc_id_or_sentinel(), "line"
    )


def _with_shard(lines: DataFrame, n_shards: int) -> DataFrame:
    return lines.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(n_shards)))


def _keys_and_fingerprints(lines: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the line hashes as pairs of uint64 values, along with their 32-bit fingerprints."""
    keys = np.frombuffer(b"".join(lines["line"].to_numpy()), np.uint64).reshape(-1, 2)
    return keys, keys[:, 1].astype(np.uint32)


@dataclass(frozen=True)
class LineIndex:
    """One row of arrays per shard, using about 16.4 bytes per distinct line of ``min_chars`` or more.

    Lookups are exact for the corpus the index was built from. For other lines, the false positive
    rate is 1 in 2**32.
    """

    shards: DataFrame
    n_shards: int
    min_chars: int

    def probe(self, docs: DataFrame) -> DataFrame:
        """Return, per document, the hashes of duplicate ``lines`` owned by another document.

        To handle skew, a shard with a very common line is replicated and its probes are salted
        across the replicas (the ``lane`` column).
        """

        def probe_shard(shard: pa.Table, probes: pa.Table) -> pa.Table:
            if len(shard) == 0:
                return probes.select(["doc_id", "line"]).slice(0, 0)
            (shard_row,), (keys, fingerprints) = (
                shard.to_pylist(),
                _keys_and_fingerprints(probes),
            )
            perfect_hash = PerfectHash(
                shard_row["level_bits"], np.frombuffer(shard_row["bits"], np.uint64)
            )
            slots = perfect_hash.slots(keys)
            is_indexed = (
                np.frombuffer(shard_row["fingerprints"], np.uint32)[slots]
                == fingerprints
            )
            is_repeated = np.frombuffer(shard_row["counts"], np.uint32)[slots] > 1
            owners = np.frombuffer(shard_row["owners"], np.int64)[slots]
            should_drop = (
                (slots >= 0)
                & is_indexed
                & is_repeated
                & (owners != probes["doc_id"].to_numpy())
            )
            return probes.select(["doc_id", "line"]).filter(pa.array(should_drop))

        # Materialize so that the broadcast decision is based on the actual size.
        skewed_shards = stored(
            self.shards.select("shard", "n_lanes").where("n_lanes > 1"), "lanes"
        )
        probes = _with_shard(_line_hashes(docs, self.min_chars), self.n_shards)
        probes = skew_join(probes, skewed_shards, "shard", "left").selectExpr(
            "shard",
            "pmod(xxhash64(doc_id), coalesce(n_lanes, 1)) AS lane",
            "doc_id",
            "line",
        )
        replicas = self.shards.selectExpr(
            "*", "explode(sequence(0, n_lanes - 1)) AS lane"
        )
        cogrouped = replicas.groupBy("shard", "lane").cogroup(
            probes.groupBy("shard", "lane")
        )
        duplicates = cogrouped.applyInArrow(probe_shard, "doc_id bigint, line binary")
        return aggregate(duplicates, ["doc_id"], lines="collect_set(line)")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the index to a new directory, so its corpus can be deduplicated in several runs."""
        summary = {"n_shards": self.n_shards, "min_chars": self.min_chars}
        ModelStore(spark, path).write(summary, shards=self.shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        store = ModelStore(spark, path)
        return cls(**store.summary(), shards=store.table("shards"))


def build_line_index(
    docs: DataFrame, min_chars: int = 10, shard_lines: int = 500_000
) -> LineIndex:
    """Index the distinct lines of all texts, with at most about ``shard_lines`` lines per shard."""
    spark = docs.sparkSession
    schema = arrow_schema(_SHARD_SCHEMA)

    def build_shard(lines: pa.Table) -> pa.Table:
        keys, fingerprints = _keys_and_fingerprints(lines)
        perfect_hash = PerfectHash.of(keys)
        counts = lines["n_docs"].to_numpy()
        slot_order = np.argsort(perfect_hash.slots(keys))
        shard_row = {
            "shard": lines["shard"][0].as_py(),
            "n_lanes": math.ceil(counts.sum() / probes_per_replica),
            "level_bits": perfect_hash.level_bits,
            "bits": perfect_hash.words.tobytes(),
            "fingerprints": fingerprints[slot_order].tobytes(),
            "counts": np.minimum(counts, 2**32 - 1)
            .astype(np.uint32)[slot_order]
            .tobytes(),
            "owners": np.where(counts > 1, lines["owner"].to_numpy(), 0)[
                slot_order
            ].tobytes(),
        }
        return pa.Table.from_pylist([shard_row], schema)

    n_docs_expr = "if(min(doc_id) = max(doc_id), 1, count(*))"
    lines = aggregate(
        _line_hashes(docs, min_chars), ["line"], owner="min(doc_id)", n_docs=n_docs_expr
    )
    with ScratchDirectory(spark, "lines") as scratch:
        lines = scratch.table(lines)
        n_probes = lines.groupBy().sum("n_docs").first()[0] or 1
        n_shards = max(
            math.ceil(n_probes / shard_lines), 4 * get_shuffle_partitions(spark)
        )
        probes_per_replica = math.ceil(2 * n_probes / n_shards)
        shards = (
            _with_shard(lines, n_shards)
            .groupBy("shard")
            .applyInArrow(build_shard, _SHARD_SCHEMA)
        )
        return LineIndex(stored(shards, "line-index"), n_shards, min_chars)


def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the smallest id.

    All rows and columns are preserved. ``text`` is replaced by the remaining lines (empty if it was
    null). ``n_lines`` (the original line count) and ``n_dropped`` are added, replacing any existing
    columns with those names. Empty input gives an empty result. ``index`` defaults to an index
    built from ``docs``.
    """
    index = index or build_line_index(docs)
    min_chars = index.min_chars
    result_schema = "text binary, n_lines bigint, n_dropped bigint"
    result_type = pa.struct(arrow_schema(result_schema))

    def drop_lines(text: bytes, drop_hashes: set[bytes]) -> tuple[bytes, int, int]:
        lines = text.split(b"\n")
        kept_lines = [
            line
            for line in lines
            if not drop_hashes or _line_hash(line, min_chars) not in drop_hashes
        ]
        return b"\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)

    def drop_lines_batch(texts, drop_hash_lists):
        pairs = zip(texts, drop_hash_lists.to_pylist())
        return pa.array(
            [drop_lines(text.as_py(), set(hashes or ())) for text, hashes in pairs],
            result_type,
        )

    output_exprs = {
        "text": "string(cut.text)",
        "n_lines": "cut.n_lines",
        "n_dropped": "cut.n_dropped",
    }
    passthrough_cols = [
        identifier(name) for name in docs.columns if name.lower() not in output_exprs
    ]
    df = docs.select(
        _doc_id_or_sentinel(), text_bytes(), F.struct(passthrough_cols).alias("row")
    )
    df = skew_join(df, stored(index.probe(docs), "lost-lines"), "doc_id", "left")
    df = df.select(
        "row",
        F.arrow_udf(drop_lines_batch, result_schema)("text", "lines").alias("cut"),
    )
    return df.selectExpr(
        "row.*", *(f"{expr} AS {name}" for name, expr in output_exprs.items())
    )
