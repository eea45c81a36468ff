"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

Vectors are partitioned by hash bucket, and each query is routed only to the buckets it probes. Candidates from all
hash tables are merged and ranked by exact cosine similarity. The search is iterative: the neighbours found so far
determine how many more probes a query needs, so a query with close neighbours stops after a few buckets regardless of
index size, and recall is maintained even on unclustered data.

Buckets are hashed into segments, and each query is shuffled once to every segment containing a bucket it probes. To
handle skew, oversized segments are split into pieces, and heavily queried segments are replicated per query block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from lakecull.llm.arrays import (
    groups,
    mix,
    lengths_to_offsets,
    concat_ranges,
    assign_hash_partitions,
)
from lakecull.llm.multiprobe import HashTables, MultiprobeConfig
from lakecull.llm.tables import materialize_with_cleanup
from lakecull.llm.tasks import MAX_TASKS, map_batches, make_record_batch
from lakecull.operators.frozen import Materialized
from lakecull.operators.lookup import lookup

# Target number of vector components per index segment and per query block.
SEGMENT_VALUES, BLOCK_VALUES = 1024**2, 128 * 1024
# Buckets probed per hash table in the first round, and the maximum growth factor for each subsequent round.
FIRST_PROBES, PROBE_GROWTH = 4, 64

_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "met": pa.int64(),
    }
)
_INDEX_ENTRIES_SCHEMA = pa.schema({"segment": pa.int64(), "bucket": pa.int64()})
# ``leads`` flags one probe row per query, which is used to carry the query into the next round.
_PROBES_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "bucket": pa.list_(pa.int64()),
        "reach": pa.int64(),
        "leads": pa.bool_(),
    }
)
_SEGMENT_KEY_COLUMNS = ("segment", "dimensions")
_ROUTING_BATCH_SIZE = 256

# Maps (hash tables, unit vectors, rows of one dimensionality) to (source row indices, *new columns).
Router = Callable[[HashTables, np.ndarray, pa.RecordBatch], tuple]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: MultiprobeConfig = MultiprobeConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs require ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id or a
    vector of different dimensionality. Ties are broken by the smaller id. Probing continues until a query has ``k``
    neighbours or no candidates remain. An empty table returns no rows.

    Rows with a null id are excluded, as are null vectors, zero vectors and vectors with null or non-finite components.
    Duplicate ids are deduplicated, keeping the highest score.
    """
    return VectorIndex(vectors, k, config).search(queries)


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: MultiprobeConfig = MultiprobeConfig(),
) -> float:
    """Return recall@k against an exact search, or 1.0 if there are no true neighbours."""
    exact_config = replace(config, tables=1, bucket_rows=2**62, recall=1)
    exact_df = find_nearest_neighbours(vectors, queries, k, exact_config).select(
        "query_id", "vec_id"
    )
    approx_df = find_nearest_neighbours(vectors, queries, k, config).hint("merge")
    hits, total = (
        exact_df.join(approx_df, exact_df.columns, "left")
        .selectExpr("count(rank)", "count(*)")
        .first()
    )
    return hits / total if total else 1.0


class VectorIndex:
    """A materialized LSH index that can be reused across top-``k`` searches.

    Attributes:
        candidates: cumulative number of candidates scored, across all searches and hash tables.
    """

    def __init__(
        self, vectors: DataFrame, k: int, config: MultiprobeConfig = MultiprobeConfig()
    ):
        if k < 1:
            raise ValueError("k must be at least 1")
        # Ties are broken by the smaller id, so only the first k + 1 duplicates of a vector can appear in any result.
        duplicate_rank = F.expr(
            "dense_rank() OVER (PARTITION BY embedding ORDER BY vec_id)"
        )
        vectors = materialize_with_cleanup(
            _filter_valid_vectors(vectors)
            .withColumn("copy", duplicate_rank)
            .where(f"copy <= {k + 1}")
            .drop("copy")
        ).rows
        counts_by_dim = dict(vectors.groupBy("dimensions").count().collect())
        total_values = config.tables * sum(
            dimensions * count for dimensions, count in counts_by_dim.items()
        )
        num_segments = max(
            math.ceil(total_values / SEGMENT_VALUES),
            vectors.sparkSession.sparkContext.defaultParallelism,
        )
        self._k = k
        self._routing = _Routing(config, counts_by_dim, num_segments)
        self.candidates = 0
        self._entries = materialize_with_cleanup(self._routing.entries(vectors)).rows
        num_pieces = F.ceil(F.sum("dimensions") / (2 * SEGMENT_VALUES)).alias("pieces")
        self._pieces = materialize_with_cleanup(
            self._entries.groupBy(*_SEGMENT_KEY_COLUMNS).agg(num_pieces)
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the top ``k`` neighbours of each query. See ``find_nearest_neighbours`` for details."""
        pending = _filter_valid_vectors(queries).selectExpr(
            "*", "0L AS probed", "double(NULL) AS cosine"
        )
        results = pending.selectExpr(
            "vec_id AS query_id", "0 AS rank", "vec_id", "cosine AS score"
        ).limit(0)
        while (probes := materialize_with_cleanup(self._routing.visits(pending))).count:
            candidates = results.selectExpr(
                "query_id", "vec_id", "score", "0L AS met"
            ).union(self._meet(probes.rows))
            merged = candidates.groupBy("query_id", "vec_id").agg(
                F.max("score").alias("score"), F.sum("met").alias("met")
            )
            rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
            candidate_count_expr = "sum(met) OVER (PARTITION BY query_id) AS met"
            ranked = merged.selectExpr(
                "query_id", rank_expr, "vec_id", "score", candidate_count_expr
            ).where(F.col("rank") <= self._k)
            top_k = materialize_with_cleanup(
                ranked, met=F.expr("sum(if(rank = 1, met, 0))")
            )
            self.candidates += top_k.measures["met"] or 0

            kth_scores = top_k.where(F.col("rank") == self._k).select(
                "query_id AS vec_id", "score AS cosine"
            )
            probed_queries = probes.rows.where("leads").selectExpr(
                "vec_id", "embedding", "dimensions", "reach AS probed"
            )
            results = top_k.rows.drop("met")
            pending = lookup(probed_queries, kth_scores, "vec_id")
        return results

    def _meet(self, probes: DataFrame) -> DataFrame:
        """Return the top candidates per probe row and segment piece, with the number scored in ``met``."""
        block_counts = probes.groupBy(*_SEGMENT_KEY_COLUMNS).agg(
            F.ceil(F.sum("dimensions") / BLOCK_VALUES).alias("blocks")
        )
        probed_segments = materialize_with_cleanup(
            lookup(block_counts, self._pieces, _SEGMENT_KEY_COLUMNS, "inner"),
            tasks=F.expr("sum(blocks * pieces)"),
        )
        salt = "pmod(xxhash64(vec_id), {})".format
        replicate = "explode(sequence(0, {} - 1))".format
        index_groups = _group_for_search(
            self._entries,
            probed_segments,
            "",
            piece=salt("pieces"),
            block=replicate("blocks"),
        )
        query_groups = _group_for_search(
            probes,
            probed_segments,
            "query_",
            piece=replicate("pieces"),
            block=salt("blocks"),
        )
        search = partial(_search_segment, self._k)
        return index_groups.cogroup(query_groups).applyInArrow(
            lambda left, right: search(left, right),
            from_arrow_schema(_NEIGHBOURS_SCHEMA),
        )


@dataclass(frozen=True)
class _Routing:
    """Routes vectors and queries to index segments. ``lengths`` maps each dimensionality to its vector count."""

    hashing: MultiprobeConfig
    lengths: Mapping[int, int]
    segments: int

    def entries(self, vectors: DataFrame) -> DataFrame:
        """Return one index entry per vector and hash table."""
        return self._routed(vectors, self._entries, _INDEX_ENTRIES_SCHEMA)

    def visits(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and segment to probe next. Finished queries produce no rows."""
        return self._routed(queries, self._visits, _PROBES_SCHEMA)

    def _entries(
        self, tables: HashTables, unit_vectors: np.ndarray, _: pa.RecordBatch
    ) -> tuple:
        buckets = tables.buckets(unit_vectors).ravel()
        return (
            np.arange(len(unit_vectors)).repeat(self.hashing.tables),
            assign_hash_partitions(mix(buckets), self.segments),
            buckets,
        )

    def _visits(
        self, tables: HashTables, unit_vectors: np.ndarray, rows: pa.RecordBatch
    ) -> tuple:
        routes = []
        for row_idx, (num_probed, kth_score) in enumerate(
            zip(rows["probed"].to_pylist(), rows["cosine"].to_pylist())
        ):
            probes = tables.further_probes(
                unit_vectors[row_idx],
                num_probed,
                num_probed * PROBE_GROWTH or FIRST_PROBES,
                kth_score,
            )
            segments = assign_hash_partitions(mix(probes.ravel()), self.segments)
            order, starts, lengths = groups(segments)
            repeated_idx = np.full(len(starts), row_idx)
            probe_count = np.full(len(starts), num_probed + probes.shape[1])
            routes.append(
                (
                    repeated_idx,
                    segments[order[starts]],
                    probes.ravel()[order],
                    lengths,
                    probe_count,
                    starts == 0,
                )
            )
        row_indices, segments, buckets, lengths, probe_counts, is_first = map(
            np.concatenate, zip(*routes)
        )
        return (
            row_indices,
            segments,
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), buckets),
            probe_counts,
            is_first,
        )

    def _routed(
        self, rows: DataFrame, router: Router, routing_schema: pa.Schema
    ) -> DataFrame:
        schema = pa.schema(
            [*to_arrow_schema(rows.schema.toNullable()), *routing_schema]
        )

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dimensions in self.lengths.keys() & set(
                    batch["dimensions"].unique().to_pylist()
                ):
                    tables = HashTables(
                        self.hashing, dimensions, self.lengths[dimensions]
                    )
                    dim_batch = batch.filter(pc.equal(batch["dimensions"], dimensions))
                    for chunk in (
                        dim_batch.slice(offset, _ROUTING_BATCH_SIZE)
                        for offset in range(0, len(dim_batch), _ROUTING_BATCH_SIZE)
                    ):
                        values, norms = _to_scaled_matrix(chunk["embedding"])
                        row_indices, *columns = router(
                            tables, values / norms[:, None], chunk
                        )
                        yield make_record_batch(
                            schema, *chunk.take(row_indices).columns, *columns
                        )

        return map_batches(rows, route_batches, schema)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding with no null components.

    Single-precision embeddings keep their type for shuffles; cosine similarity is always computed in double precision.
    """
    is_float32 = rows.select("embedding").dtypes[0][1] == "array<float>"
    embedding = (
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("embedding")
    )
    typed_df = rows.select(
        F.expr("bigint(vec_id) AS vec_id"),
        embedding,
        F.size("embedding").alias("dimensions"),
    )
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    has_no_nulls = "get(sort_array(embedding), 0) IS NOT NULL"
    return typed_df.where(
        f"vec_id IS NOT NULL AND {has_no_nulls} AND {max_abs} > 0 AND {max_abs} < double('inf')"
    )


def _group_for_search(
    rows: DataFrame, probed_segments: Materialized, prefix: str, **parts: str
) -> GroupedData:
    """Group rows by their cogroup key. ``prefix`` disambiguates columns when both sides derive from the same table."""
    salted_df = lookup(
        rows, probed_segments, _SEGMENT_KEY_COLUMNS, "inner"
    ).withColumns({name: F.expr(expr) for name, expr in parts.items()})
    columns = "vec_id", "embedding", "bucket", *_SEGMENT_KEY_COLUMNS, *parts
    prefixed_df = salted_df.selectExpr(
        *(f"{name} AS {prefix}{name}" for name in columns)
    )
    # Groups are small but compute-heavy, so set the partition count explicitly to stop AQE coalescing them by size.
    num_partitions = min(probed_segments.measures["tasks"] or 1, MAX_TASKS)
    group_keys = prefixed_df.columns[3:]
    return prefixed_df.repartition(num_partitions, *group_keys).groupBy(*group_keys)


def _to_scaled_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling avoids overflow and keeps cosines bit-identical."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.sqrt(np.einsum("ij,ij->i", values, values))


def _search_segment(k: int, segment: pa.Table, block: pa.Table) -> pa.Table:
    if not len(segment) or not len(block):
        return _NEIGHBOURS_SCHEMA.empty_table()
    ids, embeddings, buckets = (
        column.combine_chunks() for column in segment.sort_by("bucket").columns[:3]
    )
    ids, (vectors, norms), bucket_keys = (
        ids.to_numpy(),
        _to_scaled_matrix(embeddings),
        buckets.to_numpy(),
    )
    # Ids can repeat; a shortlist of this size is guaranteed to contain k distinct ids.
    shortlist_size = k * np.unique(ids, return_counts=True)[1].max()

    query_ids, queries, probes = (
        column.combine_chunks() for column in block.columns[:3]
    )
    result_query_ids = []
    neighbour_ids = []
    scores = []
    candidate_counts = []
    for query_id, query, norm, probe_buckets in zip(
        query_ids.to_pylist(), *_to_scaled_matrix(queries), probes
    ):
        starts, ends = (
            np.searchsorted(bucket_keys, probe_buckets.values.to_numpy(), side)
            for side in ("left", "right")
        )
        rows = concat_ranges(starts, ends - starts)
        if not len(rows := rows[ids[rows] != query_id]):
            continue
        # Unlike matmul, einsum sums every row in the same order, so duplicate vectors get identical scores.
        top_k = _select_top_k(
            ids[rows],
            np.einsum("ij,j->i", vectors[rows], query) / (norms[rows] * norm),
            k,
            shortlist_size,
        )
        result_query_ids += [query_id] * len(top_k)
        neighbour_ids += top_k
        scores += top_k.values()
        candidate_counts += [len(rows), *[0] * (len(top_k) - 1)]
    return pa.Table.from_batches(
        [
            make_record_batch(
                _NEIGHBOURS_SCHEMA,
                result_query_ids,
                neighbour_ids,
                scores,
                candidate_counts,
            )
        ]
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int, shortlist_size: int
) -> dict[int, float]:
    """Return the top ``k`` distinct ids and their scores, sorting only the top ``shortlist_size`` rows plus ties."""
    cutoff = max(0, len(scores) - shortlist_size)
    top_k = {}
    shortlist = np.flatnonzero(scores >= np.partition(scores, cutoff)[cutoff])
    for idx in shortlist[np.lexsort((ids[shortlist], -scores[shortlist]))]:
        top_k.setdefault(ids[idx], scores[idx])
        if len(top_k) == k:
            break
    return top_k
