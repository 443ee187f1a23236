"""Exact Jaccard similarity self-join on word shingles, and connected components of the resulting links.

1. Identical texts are deduplicated into one *node*, and every shingle is counted (:mod:`obsflow.llm.shingles`).
2. Signatures are generated from each node's extended prefix (:mod:`obsflow.llm.prefixes`).
3. The most representative node for each signature is its *pivot*. A pivot's neighbourhood is every node
   with a signature assigned to that pivot, so every similar pair falls within some neighbourhood.
4. Neighbourhoods are partitioned into size-bounded blocks, with the pivot replicated to each. Within a
   block, nodes that share a signature are verified by comparing their shingles.
5. Multi-block neighbourhoods need a second pass for cross-block pairs. It skips pairs where both nodes
   are already connected to the pivot or whose sizes rule out a link, and pairs up all remaining blocks.

A near-duplicate cluster of any size therefore costs about one comparison per member. Candidate pairs
are materialized only inside tasks, and buckets and candidate lists are never truncated.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.documents import (
    null_to_empty,
    pack_columns,
    text_digest,
    unpack_columns,
)
from obsflow.llm.prefixes import CLASS_LIMITS, PrefixScheme
from obsflow.llm.shingles import map_counted_shingles
from obsflow.llm.staging import staged
from obsflow.operators.components import with_connected_component

_NODE_SCHEMA = "size int, oddness double, shared array<long>, signatures array<long>, limits array<int>"
# Fixed overhead added to each node's shingle count when sizing blocks.
_NODE_WEIGHT = 100
_BANDS_PER_DOUBLING = 14
_LINKS_PER_BATCH = 100_000


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking texts whose ``width``-word shingle sets have a similarity of at least ``threshold``.

    The other settings affect performance only. ``group_bytes`` is the amount of text a task counts at a
    time and needs about 15x that in memory; for terabyte-scale input, set it as high as memory allows.
    """

    width: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = CLASS_LIMITS
    block_shingles: int = 250_000
    group_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def scheme(self) -> PrefixScheme:
        return PrefixScheme(
            Fraction(self.threshold).limit_denominator(1_000_000), self.class_limits
        )


def group_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Each connected component is identified by its smallest ``doc_id``, with nulls ordered last. A text
    shorter than the shingle width forms a single shingle. Null, empty or blank texts have no shingles
    and are never linked. Texts are compared without truncation, and the threshold is inclusive.
    Duplicate rows are linked like any other identical texts; a shared id alone does not create a link.
    Empty input gives empty output, and other columns are ignored.
    """
    return _assign_components(docs, config).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one full row per :func:`group_near_duplicates` component, choosing the smallest ``doc_id``."""
    duplicates = (
        _assign_components(docs, config)
        .select(_doc_sort_key(F.col("digest")).alias("rank"), "first")
        .where("rank != first")
    )
    distinct_docs = pack_columns(
        docs, rank=_doc_sort_key(text_digest("text"))
    ).dropDuplicates(["rank"])
    return unpack_columns(
        distinct_docs.join(staged(duplicates.select("rank")), "rank", "left_anti")
    )


def find_similar_pairs(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id``-to-``node`` mapping, and all links between nodes as pairs ``a < b``.

    The link count is quadratic in cluster size. Prefer :func:`group_near_duplicates` unless you need every pair.
    """
    doc_digests, nodes = _build_nodes(docs, config)
    links = _find_links(nodes, config, spanning=False).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return doc_digests.join(nodes, "digest").select("doc_id", "node"), links.distinct()


def _doc_sort_key(digest: Column) -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", digest.alias("digest")
    )


def _assign_components(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    doc_digests, nodes = _build_nodes(docs, config)
    components = with_connected_component(
        nodes.select("node", "digest", "size"),
        _find_links(nodes, config, spanning=True),
    )
    doc_components = staged(
        doc_digests.select("doc_id", "digest").join(components, "digest")
    )
    sort_key = _doc_sort_key(F.col("digest"))
    has_shingles = F.col("size") > 0
    component_stats = staged(
        doc_components.groupBy("component").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    return doc_components.join(component_stats, "component").select(
        "doc_id",
        "digest",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(has_shingles, F.col("first")).otherwise(sort_key).alias("first"),
        F.when(has_shingles, F.col("rows")).otherwise(1).alias("component_size"),
    )


def _build_nodes(
    docs: DataFrame, config: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    doc_digests = staged(
        docs.select(
            "doc_id",
            text_digest("text").alias("digest"),
            F.octet_length(null_to_empty("text")).alias("bytes"),
        )
    )
    scheme = config.scheme

    def build_node_record(shingles: np.ndarray, counts: np.ndarray) -> dict:
        tokens = shingles.view(np.int64)
        limits = scheme.signatures(tokens, counts)
        if not limits:
            return {"size": len(tokens)}
        # Long texts with common shingles score low. The last term breaks ties consistently across signatures.
        rarity_score = (np.sum(1 / counts) + 1) / len(tokens) + float(
            shingles.sum()
        ) * 1e-30
        shared_tokens = np.sort(tokens[counts > 1])
        return dict(
            size=len(tokens),
            oddness=rarity_score,
            shared=shared_tokens,
            signatures=[*limits],
            limits=[*limits.values()],
        )

    n_bytes = doc_digests.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
    n_groups = max(
        math.ceil(n_bytes / config.group_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return doc_digests, staged(
        map_counted_shingles(
            docs, n_groups, config.width, build_node_record, _NODE_SCHEMA
        )
    )


def _find_links(
    nodes: DataFrame, config: JaccardJoinConfig, spanning: bool
) -> DataFrame:
    """Find all links ``a, b`` or, if ``spanning``, only enough to produce the same connected components."""
    neighbourhoods = _build_pivot_neighbourhoods(nodes)
    shingle_sets = nodes.where("shared IS NOT NULL").select("node", "shared")
    skewed_pivots = staged(
        neighbourhoods.groupBy("pivot")
        .agg(_required_block_count(config))
        .where("blocks > 1")
    )

    is_pivot = F.col("node") == F.col("pivot")
    tile_ids = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_node_block_id())
    )
    tile_assignments = (
        neighbourhoods.join(skewed_pivots, "pivot", "left")
        .fillna({"blocks": 1})
        .withColumn("tile", F.explode(tile_ids))
    )
    links = _verify_candidates(
        tile_assignments.withColumn("settled", is_pivot),
        shingle_sets,
        config.scheme,
        spanning,
    )
    if skewed_pivots.isEmpty():
        return links

    pivot_links = links.where(F.lit(spanning) & (F.col("b") == F.col("pivot")))
    connected_nodes = pivot_links.selectExpr("pivot", "a AS node", "true AS settled")
    cross_block_nodes = neighbourhoods.join(skewed_pivots, "pivot", "left_semi").join(
        connected_nodes, ["pivot", "node"], "left"
    )
    return links.union(
        _verify_candidates(
            _assign_cross_block_tiles(
                cross_block_nodes.fillna({"settled": False}), config
            ),
            shingle_sets,
            config.scheme,
            spanning,
        )
    )


def _required_block_count(config: JaccardJoinConfig) -> Column:
    return F.least(
        F.ceil(F.sum(F.col("size") + _NODE_WEIGHT) / config.block_shingles),
        F.count("*"),
    ).alias("blocks")


def _node_block_id() -> Column:
    return F.pmod(F.xxhash64("node"), "blocks")


def _assign_cross_block_tiles(
    neighbourhoods: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Assign nodes to a ``tile`` for each pair of blocks that could contain an undiscovered link.

    Blocks are rebuilt per bucket (``kind``) of nodes with similar ``size`` and ``reach`` and equal ``settled``
    and ``findable`` flags. A ``findable`` node can be the smaller of a pair. Each pivot has few buckets.
    """
    bands = [F.floor(_BANDS_PER_DOUBLING * F.log2(name)) for name in ("size", "reach")]
    can_be_smaller = (F.col("reach") >= F.col("size")).alias("findable")
    neighbourhoods = neighbourhoods.withColumn(
        "kind", F.struct("pivot", "settled", can_be_smaller, *bands)
    )
    size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    buckets = staged(
        neighbourhoods.groupBy("kind", "pivot").agg(
            _required_block_count(config), *size_bounds
        )
    )
    bucket_pairs = (
        buckets.alias("a")
        .join(buckets.alias("b"), "pivot")
        .where(
            "NOT (a.kind.settled AND b.kind.settled) AND (a.kind.findable OR b.kind.findable)"
        )
        .where("a.size <= b.reach AND b.size <= a.reach")
        .selectExpr(
            "a.kind", "a.blocks", "b.kind AS other_kind", "b.blocks AS other_blocks"
        )
    )
    replicated_nodes = neighbourhoods.join(bucket_pairs, "kind").withColumn(
        "other_block", F.expr("explode(sequence(0L, other_blocks - 1))")
    )
    block_key = F.xxhash64("kind", _node_block_id())
    other_block_key = F.xxhash64("other_kind", "other_block")
    return replicated_nodes.withColumn(
        "tile",
        F.xxhash64(
            F.least(block_key, other_block_key), F.greatest(block_key, other_block_key)
        ),
    )


def _build_pivot_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return one row per ``pivot`` and neighbourhood ``node``, with the node's signatures assigned to that pivot."""
    postings = nodes.select(
        "node",
        "size",
        "oddness",
        F.inline(F.arrays_zip("signatures", "limits")).alias("signature", "limit"),
    )
    can_form_pair = (F.count("*") > 1) & F.bool_or(F.col("limit") >= F.col("size"))
    pivots = postings.groupBy("signature").agg(
        F.min_by("node", "oddness").alias("pivot"), can_form_pair.alias("useful")
    )
    pivot_postings = postings.join(
        staged(pivots.where("useful").drop("useful")), "signature"
    )
    neighbourhoods = pivot_postings.groupBy("pivot", "node", "size").agg(
        F.collect_list(F.struct("signature", "limit")).alias("keys")
    )
    return staged(
        neighbourhoods.selectExpr(
            "pivot",
            "node",
            "size",
            "keys.signature",
            "keys.limit",
            "array_max(keys.limit) AS reach",
        )
    )


class _TileMember(NamedTuple):
    pivot: int
    tile: int
    size: int
    node: int
    reach: int  # maximum size of a node this one can match
    settled: bool  # whether the node is known to be connected to the pivot
    signature: np.ndarray
    limit: np.ndarray
    shared: np.ndarray


def _verify_candidates(
    tile_assignments: DataFrame,
    shingle_sets: DataFrame,
    scheme: PrefixScheme,
    spanning: bool,
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_numpy(zero_copy_only=False) for column in batch))
        )
        links = (
            (pivot, a, b)
            for (pivot, _), members in groupby(
                map(_TileMember._make, rows), key=lambda member: member[:2]
            )
            for a, b in _find_links_in_tile(list(members), scheme, spanning)
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(link_batch, np.int64).T), ["pivot", "a", "b"]
            )

    tiles = (
        tile_assignments.join(shingle_sets, "node")
        .select(*_TileMember._fields)
        .repartition("pivot", "tile")
    )
    return staged(
        tiles.sortWithinPartitions(*_TileMember._fields[:4]).mapInArrow(
            verify, "pivot long, a long, b long"
        )
    )


def _find_links_in_tile(
    members: list[_TileMember], scheme: PrefixScheme, spanning: bool
) -> Iterator[tuple[int, int]]:
    pivot = members[0].pivot
    sizes = np.array([member.size for member in members], np.int64)
    roots = np.array([pivot if member.settled else member.node for member in members])

    def filter_similar(index: int, other_indexes: np.ndarray) -> np.ndarray:
        probe_set = members[index].shared
        candidate_sets = [members[other].shared for other in other_indexes]
        tokens = np.concatenate(candidate_sets)
        is_match = probe_set.take(probe_set.searchsorted(tokens), mode="clip") == tokens
        overlaps = np.add.reduceat(
            is_match, np.cumsum([0, *map(len, candidate_sets[:-1])]), dtype=np.int64
        )
        return other_indexes[
            scheme.reached(overlaps, sizes[other_indexes] + sizes[index])
        ]

    for index, candidates in _generate_candidates(members):
        if not spanning:
            yield from (
                (members[index].node, members[other].node)
                for other in filter_similar(index, candidates)
            )
            continue
        # Verify in exponentially growing batches, since one match prunes all other candidates in that component.
        batch_size = 4
        while len(candidates := candidates[roots[candidates] != roots[index]]):
            roots_to_merge = {
                roots[index],
                *roots[filter_similar(index, candidates[:batch_size])],
            }
            root = pivot if pivot in roots_to_merge else min(roots_to_merge)
            for other in roots_to_merge - {root}:
                roots[roots == other] = root
            candidates, batch_size = candidates[batch_size:], 4 * batch_size
    if spanning:
        yield from (
            (member.node, root)
            for member, root in zip(members, roots)
            if member.node != root
        )


def _generate_candidates(
    members: list[_TileMember],
) -> Iterator[tuple[int, np.ndarray]]:
    """Given members sorted by size, yield each index with earlier ones sharing a signature within both size limits."""
    sizes = [int(member.size) for member in members]
    max_match_sizes = np.array([member.reach for member in members])
    inverted_index = defaultdict(int)  # signature -> bitset of member indexes
    for index, member in enumerate(members):
        candidate_mask = 0
        for signature, limit in zip(member.signature.tolist(), member.limit.tolist()):
            if limit >= sizes[index]:
                candidate_mask |= inverted_index[signature]
                inverted_index[signature] |= 1 << index
            else:
                candidate_mask |= (
                    inverted_index[signature] & (1 << bisect_right(sizes, limit)) - 1
                )
        if candidate_mask:
            bits = np.unpackbits(
                np.frombuffer(
                    candidate_mask.to_bytes(index // 8 + 1, "little"), np.uint8
                ),
                bitorder="little",
            )
            earlier_indexes = np.flatnonzero(bits)
            if len(
                candidates := earlier_indexes[
                    max_match_sizes[earlier_indexes] >= member.size
                ]
            ):
                yield index, candidates
