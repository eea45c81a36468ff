"""An exact Jaccard self-join of documents on their word shingles.

1. Documents with identical shingle sets are deduplicated, with the lowest id as their representative.
2. Sets that share a PartEnum signature form a bucket, whose lowest id is its pivot. Buckets with the same pivot are
   merged into one neighbourhood, so that a pair is not re-verified for each of the hundred signatures it may share.
3. Neighbourhoods are split into tiles of bounded size, and one matrix product gives the exact overlaps within a tile.

Candidate pairs are never materialized as rows. To find connected components, a large neighbourhood is first verified
tile by tile, which connects a group of near-duplicates in linear time. Only members that remain unconnected are then
compared across tiles.

Words are split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct shingles of ``width``
words, as 64-bit hashes, or all its words as one shingle if it has fewer. A null or blank text has an empty set, which
matches nothing. Rows with a null ``doc_id`` are skipped, rows that share a ``doc_id`` are treated as one document with
the links of all its texts, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.llm import partenum
from lakecull.llm.arrays import (
    distinct,
    groups,
    hash_rows,
    mix,
    lengths_to_offsets,
    find_runs,
)
from lakecull.llm.bundles import BUNDLE_SCHEMA, Records, Sharding
from lakecull.llm.tables import (
    select_texts_with_id,
    materialize_with_cleanup,
    unnest_columns,
    nest_columns,
)
from lakecull.llm.tasks import map_groups, map_texts
from lakecull.llm.words import WordSpans
from lakecull.operators.components import connected_components, build_star_edges
from lakecull.operators.frozen import Materialized
from lakecull.operators.joins import anti_join, semi_join
from lakecull.operators.lookup import lookup

SIGNATURES_PER_SHARD = 1_500_000
# Approximate size of a neighbourhood block, in shingles or in sets. A tile consists of one or two blocks.
BLOCK_SHINGLES, BLOCK_SETS = 512 * 1024, 1024
# First-pass tile size as a fraction of a block. These tiles only need to connect to the pivot, so smaller is cheaper.
_FIRST_PASS_FRACTION = 1 / 8
# A shingle is common if it accounts for at least 1/N of all occurrences, so at most N are collected and broadcast.
MAX_COMMON_SHINGLES = 1024**2

# A bucket is large if it exceeds this size in one batch. To limit skew, only its lowest id goes to its shard.
_LARGE_BUCKET_THRESHOLD = 8
_PLAIN, _CROWDED, _SCATTERED = range(3)
_CELLS_PER_PRODUCT = 4 * 1024**2

_FREQUENT_SHINGLES_TYPE = pa.list_(
    pa.struct({"shingle": pa.int64(), "documents": pa.int64()})
)
_PROFILES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "frequent": _FREQUENT_SHINGLES_TYPE,
    }
)
_MEMBERS_SCHEMA = pa.schema({"pivot": pa.int64(), "doc_id": pa.int64()})
_SHINGLE_SETS_SCHEMA = pa.schema({"doc_id": pa.int64(), "shingles": pa.binary()})
_LINKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
)


class JaccardJoin:
    """Links documents whose Jaccard similarity is at least ``threshold``, with no false negatives."""

    def __init__(self, documents: DataFrame, width: int = 5, threshold: float = 0.8):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the width at least 1"
            )
        self._texts = select_texts_with_id(documents)
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(10_000)

    def copies(self) -> DataFrame:
        """Return each ``doc_id`` that duplicates a lower id's set, with the lowest such id as ``representative``."""
        edges = build_star_edges(
            self._filled.select("doc_id", "fingerprint"), "doc_id", ["fingerprint"]
        )
        return edges.toDF("doc_id", "representative").where("doc_id <> representative")

    def links(self) -> DataFrame:
        """Return each matching pair of representatives once: ``doc_id``, a higher ``other_id`` and ``similarity``."""
        all_members = self._members.rows.selectExpr(
            "*", "true AS is_stray", "total AS stray_total"
        )
        links = self._verify(_build_comparison_tiles(all_members), spanning=False)
        return links.groupBy("doc_id", "other_id").agg(
            F.max("similarity").alias("similarity")
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's lowest id)."""
        members = self._members.rows
        tile_expr = (
            f"xxhash64(pivot, {_block(f'total / {_FIRST_PASS_FRACTION}')}) AS tile"
        )
        first_pass_tiles = members.selectExpr(
            tile_expr, "explode(array(doc_id, pivot)) AS doc_id"
        )
        roots = connected_components(
            self._verify(first_pass_tiles).drop("similarity").union(self.copies())
        )
        if (self._members.measures["largest"] or 0) > _FIRST_PASS_FRACTION:
            multi_tile_members = members.where(F.col("total") > _FIRST_PASS_FRACTION)
            links = materialize_with_cleanup(
                self._verify(
                    _build_comparison_tiles(
                        _find_unmerged_neighbourhoods(multi_tile_members, roots)
                    )
                )
            )
            if links.count:
                roots = connected_components(
                    links.rows.drop("similarity").union(roots.rows)
                )
        labelled = lookup(
            self._profiles.rows.select("doc_id", "size"), roots, {"doc_id": "node"}
        )
        return labelled.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(root, doc_id) AS component_id"
        )

    @cached_property
    def _profiles(self) -> Materialized:
        return materialize_with_cleanup(
            map_texts(
                self._texts, partial(_profile, self._width), _PROFILES_SCHEMA, "doc_id"
            ),
            total=F.sum("size"),
        )

    @property
    def _filled(self) -> DataFrame:
        return self._profiles.rows.where("size > 0")

    def _buckets(self) -> Materialized:
        """Return the distinct (``pivot``, ``doc_id``) memberships, where ``pivot`` is the bucket's lowest id."""
        total = self._profiles.measures["total"] or 0
        width = self._width
        threshold = self._threshold
        sc = self._texts.sparkSession.sparkContext
        counts = (
            self._profiles.rows.select(F.inline("frequent"))
            .groupBy("shingle")
            .agg(F.sum("documents").alias("n"))
        )
        common_shingles = (
            counts.where(F.col("n") >= total / MAX_COMMON_SHINGLES)
            .select("shingle")
            .toArrow()
        )
        common_broadcast = sc.broadcast(
            np.sort(common_shingles["shingle"].to_numpy().view(np.uint64))
        )

        estimated_signatures = (
            int(2 * total * (1 - threshold) / threshold) + self._profiles.count
        )
        n_shards = max(
            estimated_signatures // SIGNATURES_PER_SHARD + 1, sc.defaultParallelism
        )
        signature_sharding = Sharding(n_shards, itemgetter(0), _mark_large_buckets)

        def build_signature_bundles(
            texts: Sequence[bytes], ids: pa.Array
        ) -> tuple[list[int], list[bytes]]:
            signatures = [
                partenum.compute_signatures(shingles, threshold, common_broadcast.value)
                for shingles in build_shingle_sets(texts, width)
            ]
            doc_ids = (
                ids.to_numpy()
                .repeat([len(doc_signatures) for doc_signatures in signatures])
                .view(np.uint64)
            )
            return signature_sharding.bundles(
                [
                    mix(np.concatenate(signatures)),
                    doc_ids,
                    np.full(len(doc_ids), _PLAIN, np.uint64),
                ]
            )

        # Sort for determinism: a retried task forms the same batches and so sends each record to the same shard.
        bundles = map_texts(
            self._texts.sortWithinPartitions("doc_id", "text"),
            build_signature_bundles,
            BUNDLE_SCHEMA,
            "doc_id",
        )
        pivot_sharding = Sharding(n_shards, _compute_shuffle_keys, _deduplicate_records)
        with_pivots = signature_sharding.reduce(
            bundles,
            lambda _, records: pivot_sharding.bundles(_assign_bucket_pivots(records)),
            BUNDLE_SCHEMA,
        )
        # Near-duplicates can co-occur in one shard per shared signature, so deduplicate memberships across shards.
        dedup_sharding = Sharding(n_shards, hash_rows, _deduplicate_records)
        memberships = pivot_sharding.reduce(
            with_pivots,
            lambda _, records: dedup_sharding.bundles(
                _resolve_large_bucket_pivots(records)
            ),
            BUNDLE_SCHEMA,
        )
        return materialize_with_cleanup(
            dedup_sharding.reduce(
                memberships,
                lambda _, records: _deduplicate_records(records).view(np.int64),
                _MEMBERS_SCHEMA,
            )
        )

    @cached_property
    def _members(self) -> Materialized:
        """Neighbourhoods of two or more representatives: ``pivot``, ``doc_id``, its ``load`` and the ``total`` load."""
        memberships = self._buckets().rows
        representatives = self._filled.groupBy("fingerprint", "size").agg(
            F.min("doc_id").alias("doc_id")
        )
        load = F.least(
            F.lit(1.0),
            F.greatest(F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_SETS)),
        )
        members = materialize_with_cleanup(
            memberships.join(
                representatives.select("doc_id", load.alias("load")).hint("merge"),
                "doc_id",
            )
        )
        sizes = members.rows.groupBy("pivot").agg(
            F.expr("sum(load) AS total"), F.expr("count(*) AS members")
        )
        with_totals = lookup(
            members.rows,
            materialize_with_cleanup(sizes.where("members > 1").drop("members")),
            "pivot",
            "inner",
        )
        return materialize_with_cleanup(with_totals, largest=F.max("total"))

    @cached_property
    def _sets(self) -> Materialized:
        width = self._width

        def serialize_shingle_sets(
            texts: Sequence[bytes], ids: pa.Array
        ) -> tuple[pa.Array, list[bytes]]:
            return ids, [
                shingles.tobytes() for shingles in build_shingle_sets(texts, width)
            ]

        candidate_texts = semi_join(
            self._texts, "doc_id", self._members.rows.select("doc_id")
        )
        return materialize_with_cleanup(
            map_texts(
                candidate_texts, serialize_shingle_sets, _SHINGLE_SETS_SCHEMA, "doc_id"
            )
        )

    def _verify(self, tiles: DataFrame, spanning: bool = True) -> DataFrame:
        """Return the links between the documents of each ``tile``, or only a spanning forest if ``spanning``."""
        with_shingles = (
            tiles.distinct().hint("shuffle_hash").join(self._sets.rows, "doc_id")
        )
        find_links = partial(_find_tile_links, self._threshold, spanning)
        return map_groups(
            with_shingles.select("tile", "doc_id", "shingles"),
            find_links,
            _LINKS_SCHEMA,
            "doc_id",
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows whose ``doc_id`` is null or the lowest in its connected component, preserving all columns."""
    duplicate_ids = (
        JaccardJoin(documents, width, threshold)
        .components()
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    return unnest_columns(
        anti_join(
            nest_columns(documents, doc_id=F.col("doc_id").cast("bigint")),
            "doc_id",
            duplicate_ids,
        )
    )


def build_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each UTF-8 text, in ascending order."""
    hashes, counts = WordSpans.of(texts, lower=True).windows(width, keep_short=True)
    return [
        distinct(hashes[start:stop])
        for start, stop in pairwise(lengths_to_offsets(counts).tolist())
    ]


def _profile(width: int, texts: Sequence[bytes], ids: pa.Array) -> tuple:
    """Compute each shingle set's size and fingerprint. The first row also holds the batch's frequent shingles."""
    shingle_sets = build_shingle_sets(texts, width)
    all_shingles = np.sort(np.concatenate(shingle_sets)).view(np.int64)
    starts, counts = find_runs(all_shingles)
    is_frequent = counts > 2
    frequent_counts = pa.StructArray.from_arrays(
        [all_shingles[starts[is_frequent]], counts[is_frequent]],
        type=_FREQUENT_SHINGLES_TYPE.value_type,
    )
    frequent_column = pa.ListArray.from_arrays(
        [0, *[len(frequent_counts)] * len(shingle_sets)], frequent_counts
    )
    return (
        ids,
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        frequent_column,
    )


def _mark_large_buckets(records: Records) -> Records:
    """Mark large buckets and salt their keys to limit skew.

    The lowest id keeps the signature and represents the bucket (``_CROWDED``). The other members get the signature
    salted with that id as their key (``_SCATTERED``).
    """
    order, starts, lengths = groups(records[0])
    keys, ids, states = (column[order] for column in records)
    min_ids = _min_id_per_group(ids, starts, lengths)
    in_large_bucket = (lengths > _LARGE_BUCKET_THRESHOLD).repeat(lengths) & (
        states != _SCATTERED
    )
    needs_salt = in_large_bucket & (ids != min_ids) & (states == _PLAIN)
    states[in_large_bucket] = np.where(
        needs_salt[in_large_bucket], _SCATTERED, _CROWDED
    )
    keys[needs_salt] = hash_rows([keys[needs_salt], min_ids[needs_salt]])
    return keys, ids, states


def _assign_bucket_pivots(records: Records) -> Records:
    """Re-key each bucket by its pivot (lowest id), which merges most of a document's buckets.

    Also emit a lookup record that maps each salted key to its pivot.
    """
    order, starts, lengths = groups(records[0])
    keys, ids, states = (column[order] for column in records)
    pivots = _min_id_per_group(ids, starts, lengths)
    is_representative = states == _CROWDED
    is_shared = (lengths > 1).repeat(lengths) | (states != _PLAIN)
    members = (
        np.where(states == _SCATTERED, keys, pivots),
        ids,
        np.where(is_representative, _PLAIN, states),
    )
    pivot_lookups = (
        hash_rows([keys[is_representative], ids[is_representative]]),
        pivots[is_representative],
        states[is_representative],
    )
    return [
        np.concatenate([column[is_shared], lookup_column])
        for column, lookup_column in zip(members, pivot_lookups)
    ]


def _compute_shuffle_keys(records: Records) -> np.ndarray:
    """Return keys that co-locate salted records with their pivot lookup and spread resolved records evenly."""
    keys, ids, states = records
    return np.where(states == _PLAIN, hash_rows([keys, ids]), keys)


def _resolve_large_bucket_pivots(records: Records) -> Records:
    """Return the pivot and id of every member, resolving salted keys through their lookup records."""
    order, starts, lengths = groups(records[0])
    keys, ids, states = (column[order] for column in records)
    is_lookup = states == _CROWDED
    pivots = np.maximum.reduceat(np.where(is_lookup, ids, 0), starts).repeat(lengths)
    return np.where(states == _SCATTERED, pivots, keys)[~is_lookup], ids[~is_lookup]


def _min_id_per_group(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (
        np.minimum.reduceat(ids.view(np.int64), starts).view(np.uint64).repeat(lengths)
    )


def _deduplicate_records(records: Records) -> np.ndarray:
    order, starts, _ = groups(hash_rows(records))
    return np.array([column[order[starts]] for column in records])


def _block(total: str) -> str:
    return f"pmod(xxhash64(doc_id), ceil({total}))"


def _find_unmerged_neighbourhoods(members: DataFrame, roots: Materialized) -> DataFrame:
    """Return the neighbourhoods that span several components; ``is_stray`` flags members outside the largest."""
    labelled = materialize_with_cleanup(
        lookup(members, roots, {"doc_id": "node"}).withColumn(
            "root", F.coalesce("root", "doc_id")
        )
    )
    component_loads = labelled.rows.groupBy("pivot", "root").agg(
        F.sum("load").alias("load")
    )
    largest_components = component_loads.groupBy("pivot").agg(
        F.expr("max(struct(load, root)).root AS main"),
        F.expr("sum(load) - max(load) AS stray_total"),
    )
    unmerged = lookup(
        labelled.rows,
        materialize_with_cleanup(largest_components.where("stray_total > 0")),
        "pivot",
        "inner",
    )
    return unmerged.withColumn("is_stray", F.expr("root <> main"))


def _build_comparison_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of a neighbourhood's ``is_stray`` rows with each block of all its members."""
    unmerged_blocks = members.where("is_stray").selectExpr(
        "doc_id",
        "pivot",
        f"{_block('stray_total')} AS across",
        "explode(sequence(0L, ceil(total) - 1)) AS down",
    )
    member_blocks = members.selectExpr(
        "doc_id",
        "pivot",
        "explode(sequence(0L, ceil(stray_total) - 1))",
        _block("total"),
    )
    return unmerged_blocks.union(member_blocks).selectExpr(
        "xxhash64(pivot, across, down) AS tile", "doc_id"
    )


def _find_tile_links(
    threshold: Fraction, spanning: bool, rows: Iterable[tuple[int, bytes]]
) -> Iterator[tuple]:
    members = [
        (doc_id, np.frombuffer(shingles, np.uint64))
        for doc_id, shingles in sorted(set(rows))
        if shingles
    ]
    sizes = np.array([len(shingles) for _, shingles in members])
    candidates, overlaps = _compute_pairwise_overlaps(
        [shingles for _, shingles in members], sizes, threshold
    )
    union_sizes = sizes[candidates, None] + sizes[candidates] - overlaps
    adjacency = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    for i, j in (
        _build_spanning_forest(adjacency)
        if spanning
        else zip(*np.triu(adjacency, 1).nonzero())
    ):
        low_id, high_id = sorted((members[candidates[i]][0], members[candidates[j]][0]))
        if low_id < high_id:
            yield low_id, high_id, overlaps[i, j] / union_sizes[i, j]


def _compute_pairwise_overlaps(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the candidate sets and their pairwise intersection sizes.

    A set is pruned if it shares too few shingles with all other sets combined to reach the threshold.
    """
    order, _, lengths = groups(np.concatenate(shingle_sets))
    is_shared = lengths > 1
    set_indices = np.arange(len(shingle_sets)).repeat(sizes)[
        order[is_shared.repeat(lengths)]
    ]
    features = np.arange(is_shared.sum()).repeat(lengths[is_shared])
    is_candidate = (
        np.bincount(set_indices, minlength=len(shingle_sets)) * threshold.denominator
        >= sizes * threshold.numerator
    )
    rows = (is_candidate.cumsum() - 1)[set_indices[is_candidate[set_indices]]]
    features = features[is_candidate[set_indices]]
    n_candidates = is_candidate.sum()

    overlaps = np.zeros((n_candidates, n_candidates), np.int64)
    chunk_size = _CELLS_PER_PRODUCT // max(n_candidates, 1)
    for start, length in zip(*find_runs(features // chunk_size)):
        columns = features[start : start + length] % chunk_size
        incidence = np.zeros((n_candidates, columns[-1] + 1), np.float32)
        incidence[rows[start : start + length], columns] = 1
        np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
    return np.flatnonzero(is_candidate), overlaps


def _build_spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        for node in frontier:
            neighbours = np.flatnonzero(adjacency[node] & unvisited).tolist()
            unvisited[neighbours] = False
            frontier += neighbours
            yield from ((node, neighbour) for neighbour in neighbours)
