"""Exact Jaccard self-join on word shingles, using dual traversal of signature trees.

A single tree over the whole corpus would have every bit set a few levels above its leaves.
Documents are therefore partitioned into neighbourhoods, such that every similar pair shares at
least one, and trees are built per neighbourhood:

1. Prefix filtering (Chaudhuri et al., 2006): shingles are ordered by corpus frequency, and two
   similar sets must share a shingle among the rarest few of each, their *prefixes*. Identical sets
   are deduplicated.
2. For each prefix shingle, one of the sets containing it is chosen as the *anchor*. A set belongs
   to the neighbourhood of every anchor of its prefix; near-duplicates share the same few anchors.
3. Large neighbourhoods are split into size-bounded tiles, which ``kernels.signature_tree`` joins.

A document's set is its distinct shingles of ``width`` words (A-Z lower-cased, split on ASCII
whitespace). A shorter text has one shingle. A text that is null or has no words has no shingles and
matches nothing. Rows that share a ``doc_id`` are one graph node, and a row with a null id matches
nothing. Other columns are ignored, and empty input produces empty results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.execution import get_shuffle_partitions
from threadmood.llm.blocks import doc_ids, lexicon, decode_block, build_word_blocks
from threadmood.llm.components import connected_components
from threadmood.llm.corpus import exclude_doc_ids
from threadmood.llm.kernels.arrays import RaggedArray, concat_ranges
from threadmood.llm.kernels.signature_tree import Signatures, label_components
from threadmood.llm.kernels.words import shingles
from threadmood.llm.shards import SHARD_ENTRIES, shard_count, with_frequencies
from threadmood.operators.grouping import aggregate
from threadmood.operators.skew import skew_join
from threadmood.sources.scratch import ScratchDirectory, stored

# Number of hash buckets per corpus shingle used to count frequencies. A collision can only
# overestimate a shingle's frequency, so it never causes a missed pair.
_BUCKETS_PER_SHINGLE = 128

_PROFILES_SCHEMA = "doc_id bigint, n_shingles bigint, digest string, shingles array<bigint>, prefix array<bigint>"


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Two sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent``
    percent. The other settings bound task memory and never change the result: they limit the words
    per document block, and the sets and shingles per tile side.
    """

    percent: int = 80
    width: int = 5
    block_words: int = SHARD_ENTRIES
    tile_sets: int = 512
    tile_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1")


def _build_profiles(
    docs: DataFrame, settings: JoinSettings, scratch: ScratchDirectory
) -> tuple[DataFrame, int]:
    """Return one profile row per document and a bucket count sized for the corpus.

    The digest, shingle set and prefix are only populated for candidates: documents that share
    enough shingles with the rest of the corpus to reach the threshold.
    """
    spark = docs.sparkSession
    percent = settings.percent

    def build_shingle_sets(block: pa.Table) -> RaggedArray:
        return shingles(decode_block(block, lexicon(block)), settings.width).distinct()

    def get_hash_buckets(block: pa.Table) -> np.ndarray:
        return (build_shingle_sets(block).values >> unused_bits).view(np.int64)

    def profile_block(block: pa.Table, frequencies: np.ndarray) -> pa.Table:
        sets = build_shingle_sets(block)
        ids = doc_ids(block)
        min_overlap = np.maximum(-(-percent * sets.sizes // 100), 1)
        is_candidate = (sets.sums(frequencies > 1) >= min_overlap) & np.array(
            ids.is_valid()
        )
        candidate_mask = np.repeat(is_candidate, sets.sizes)
        candidate_sets = RaggedArray(sets.values.view(np.int64), sets.bounds).where(
            candidate_mask
        )
        frequencies = frequencies[candidate_mask]
        set_indices = candidate_sets.owners
        frequency_rank = np.empty(len(set_indices), np.int64)
        frequency_rank[np.lexsort((frequencies, set_indices))] = concat_ranges(
            0, candidate_sets.sizes
        )
        in_prefix = (frequency_rank <= (sets.sizes - min_overlap)[set_indices]) & (
            frequencies > 1
        )
        digests = [
            xxhash.xxh3_128_hexdigest(candidate_sets[row]) for row in range(len(sets))
        ]
        columns = {
            "doc_id": ids,
            "n_shingles": sets.sizes,
            "digest": pa.array(digests, pa.string(), mask=~is_candidate),
            "shingles": candidate_sets.to_arrow(),
            "prefix": candidate_sets.where(in_prefix).to_arrow(),
        }
        return pa.table(columns)

    with ScratchDirectory(spark, "words") as words_scratch:
        corpus = build_word_blocks(docs, words_scratch, settings.block_words)
        unused_bits = max(
            64 - (_BUCKETS_PER_SHINGLE * (corpus.n_words + 1)).bit_length(), 1
        )
        n_shards = shard_count(spark, corpus.n_words, settings.block_words)
        profiles = with_frequencies(
            corpus.rows, get_hash_buckets, n_shards, profile_block, _PROFILES_SCHEMA
        )
        return scratch.table(profiles), corpus.n_buckets


def _find_tile_links(tile: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's similar pairs (within its only side or across both) and its set sizes."""
    signatures = Signatures(RaggedArray.from_arrow(tile["shingles"]), percent)
    sides = tile["side"].to_numpy()
    trees = [
        signatures.tree(np.flatnonzero(sides == side)) for side in np.unique(sides)
    ]
    if len(trees) == 1 and tile["low"][0] != tile["high"][0]:
        return np.zeros((0, 3), np.int64), signatures.sizes
    return signatures.join(trees[0], trees[-1]), signatures.sizes


class _SimilarityJoin:
    """Intermediate tables and stages of the similarity join.

    ``sets`` has one row per distinct candidate set, keyed by ``digest``, with its smallest
    ``doc_id`` as ``node``. It is bucketed by digest, so shingle sets are only shuffled into their
    tiles. ``members`` lists the sets of each ``anchor``; ``is_home`` marks a set's smallest anchor.
    """

    def __init__(
        self, docs: DataFrame, settings: JoinSettings, scratch: ScratchDirectory
    ):
        self.settings, self.scratch = settings, scratch
        self.profiles, n_buckets = _build_profiles(docs, settings, scratch)
        self.candidates = self.profiles.where("digest IS NOT NULL")
        first_aggs = {
            name: f"first({name})" for name in ("n_shingles", "shingles", "prefix")
        }
        sets = aggregate(self.candidates, ["digest"], node="min(doc_id)", **first_aggs)
        self.sets = scratch.bucketed(sets, "digest", n_buckets)
        self.members = scratch.table(self._neighbourhoods())

    def repeats(self) -> DataFrame:
        """Return each ``doc_id`` with a duplicate set, and that set's smallest id as ``node``."""
        doc_digests = self.candidates.select("doc_id", "digest")
        canonical_ids = self.sets.select("digest", "node")
        return skew_join(
            doc_digests, canonical_ids, "digest", right_is_even=True
        ).where("doc_id != node")

    def _neighbourhoods(self) -> DataFrame:
        set_id_expr = "xxhash64(digest) AS holder"
        postings = self.sets.selectExpr(set_id_expr, "explode(prefix) AS shingle")
        anchors = aggregate(
            postings, ["shingle"], anchor="min(holder)", holders="count(*)"
        )
        anchors = anchors.where("holders > 1")
        anchored_postings = skew_join(postings, anchors, "shingle", right_is_even=True)
        set_columns = "digest", "node", "n_shingles"
        return (
            aggregate(
                anchored_postings, ["holder"], anchors="sort_array(collect_set(anchor))"
            )
            .join(self.sets.selectExpr(set_id_expr, *set_columns), "holder")
            .selectExpr(*set_columns, "posexplode(anchors) AS (place, anchor)")
            .selectExpr(*set_columns, "anchor", "place = 0 AS is_home")
        )

    def _sides(self, condition: str) -> str:
        """Return a SQL aggregate for how many tile sides the members meeting ``condition`` need."""
        by_sets = f"count_if({condition}) / {self.settings.tile_sets}"
        by_shingles = (
            f"sum(if({condition}, n_shingles, 0)) / {self.settings.tile_shingles}"
        )
        return f"least(ceil(greatest({by_sets}, {by_shingles})), count_if({condition}))"

    def _with_totals(self, members: DataFrame, **aggs: str) -> DataFrame:
        anchor_totals = self.scratch.table(aggregate(members, ["anchor"], **aggs))
        return skew_join(members, anchor_totals, "anchor", right_is_even=True)

    def home_tiles(self) -> DataFrame:
        """Build one tile per home anchor, splitting large groups with two independent hashes."""
        aggs = {"n_sets": "count(*)", "n_sides": self._sides("true")}
        salt_expr = "explode(if(n_sides = 1, array(0), array(0, 1))) AS cut"
        side_expr = (
            "cut * n_sides + pmod(xxhash64(anchor, digest, cut), n_sides) AS side"
        )
        return (
            self._with_totals(self.members.where("is_home"), **aggs)
            .where("n_sets > 1")
            .selectExpr("*", salt_expr)
            .selectExpr("anchor", "digest", side_expr)
            .selectExpr("*", "side AS low", "side AS high")
        )

    def unsettled(self, roots: DataFrame) -> DataFrame:
        """Return the members of neighbourhoods that may still contain a cross-component edge.

        ``is_open`` marks members outside the most common component of their neighbourhood.
        """
        labelled = skew_join(self.members, roots, "node", "left")
        labelled = self.scratch.table(
            labelled.withColumn("parent", F.coalesce("parent", "node"))
        )
        sizes = labelled.groupBy("anchor", "parent").count()
        majority_expr = "max(struct(count, parent)).parent"
        multi_component = aggregate(
            sizes, ["anchor"], majority=majority_expr, n="count(*)"
        ).where("n > 1")
        is_single_tile = f"bool_and(is_home) AND {self._sides('true')} = 1"
        completed = aggregate(labelled, ["anchor"], done=is_single_tile).where("done")
        pending = self.scratch.table(
            multi_component.join(completed, "anchor", "left_anti")
        )
        pending_members = skew_join(labelled, pending, "anchor", right_is_even=True)
        return pending_members.selectExpr(
            "anchor", "digest", "n_shingles", "parent != majority AS is_open"
        )

    def all_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that cover each pair in a neighbourhood once if either member ``is_open``."""
        aggs = {
            "n_open": self._sides("is_open"),
            "n_settled": self._sides("NOT is_open"),
        }
        hash_expr = "xxhash64(anchor, digest)"
        side_expr = f"if(is_open, pmod({hash_expr}, n_open), n_open + pmod({hash_expr}, n_settled)) AS side"
        other_side_expr = (
            "explode(sequence(0, n_open + if(is_open, n_settled, 0) - 1)) AS facing"
        )
        return (
            self._with_totals(members, **aggs)
            .where("n_open > 0")
            .selectExpr("anchor", "digest", side_expr, other_side_expr)
            .selectExpr(
                "*", "least(side, facing) AS low", "greatest(side, facing) AS high"
            )
        )

    def per_tile(
        self,
        tiles: DataFrame,
        sets: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        keys = "anchor", "low", "high"
        tile_rows = (
            tiles.select(*keys, "side", "digest").join(sets, "digest").drop("digest")
        )
        partitioned = tile_rows.repartition(
            get_shuffle_partitions(tiles.sparkSession), *keys
        )
        return partitioned.groupBy(*keys).applyInArrow(func, schema)

    def spanning_edges(self, tiles: DataFrame) -> DataFrame:
        """Return a spanning forest of each tile's components: at most one edge per set and tile."""
        percent = self.settings.percent

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            pairs, _ = _find_tile_links(tile, percent)
            nodes, node_indices = np.unique(
                tile["node"].to_numpy(), return_inverse=True
            )
            roots = nodes[
                label_components(
                    len(nodes), node_indices[pairs[:, 0]], node_indices[pairs[:, 1]]
                )
            ]
            return pa.table(
                {"node": nodes[roots != nodes], "parent": roots[roots != nodes]}
            )

        sets = self.sets.select("digest", "node", "shingles")
        return self.per_tile(
            tiles, sets, build_spanning_forest, "node bigint, parent bigint"
        )


def similarity_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the document's connected component.

    Large near-duplicate clusters avoid an all-pairs comparison. A first pass, with each set in at
    most two tiles, connects most of a cluster. Only the remaining sets are then compared with all
    their neighbours, so no edge that could change a component is missed.
    """
    with ScratchDirectory(docs.sparkSession, "jaccard") as scratch:
        join = _SimilarityJoin(docs, settings, scratch)
        duplicate_edges = join.repeats().selectExpr("doc_id AS node", "node AS parent")
        edges = duplicate_edges.unionByName(join.spanning_edges(join.home_tiles()))
        roots = connected_components(edges, scratch)
        pending_members = scratch.table(join.unsettled(roots))
        if pending_members.count():
            edges = roots.unionByName(
                join.spanning_edges(join.all_tiles(pending_members))
            )
            roots = connected_components(edges, scratch)
        sizes = join.profiles.select("doc_id", "n_shingles")
        labelled = skew_join(
            sizes, roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        component_expr = "coalesce(parent, doc_id) AS component_id"
        return stored(
            labelled.selectExpr("doc_id", "n_shingles", component_expr), "components"
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    return exclude_doc_ids(
        docs, similarity_components(docs, settings).where("doc_id != component_id")
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents with duplicate sets.

    Each set is represented by its smallest document id. Pairs have ``left_id`` <= ``right_id`` and
    the shingle counts ``n_common`` and ``n_union``. Duplicates have ``doc_id`` and the
    representative id, ``same_as``.
    """
    percent = settings.percent

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        pairs, sizes = _find_tile_links(tile, percent)
        anchor = tile["anchor"][0].as_py()
        lower_anchors = [
            {a for a in anchors if a < anchor}
            for anchors in tile["anchors"].to_pylist()
        ]
        is_first_shared_anchor = [
            lower_anchors[left].isdisjoint(lower_anchors[right])
            for left, right, _ in pairs
        ]
        left, right, n_common = pairs[np.array(is_first_shared_anchor, bool)].T
        nodes = tile["node"].to_numpy()
        columns = {
            "left_id": np.minimum(nodes[left], nodes[right]),
            "right_id": np.maximum(nodes[left], nodes[right]),
            "n_common": n_common,
            "n_union": sizes[left] + sizes[right] - n_common,
        }
        return pa.table(columns)

    with ScratchDirectory(docs.sparkSession, "jaccard") as scratch:
        join = _SimilarityJoin(docs, settings, scratch)
        anchors = aggregate(join.members, ["digest"], anchors="collect_list(anchor)")
        sets = join.sets.select("digest", "node", "shingles").join(anchors, "digest")
        tiles = join.all_tiles(join.members.withColumn("is_open", F.lit(True)))
        schema = "left_id bigint, right_id bigint, n_common bigint, n_union bigint"
        pairs = join.per_tile(tiles, sets, find_tile_pairs, schema)
        duplicates = join.repeats().selectExpr("doc_id", "node AS same_as")
        return stored(pairs, "links"), stored(duplicates, "repeats")
