"""Tests for nearest neighbour search against brute-force cosine similarity."""

import numpy as np
import pandas as pd
import pytest

from lakecull.llm import nearest_neighbours as search
from lakecull.llm import queries
from lakecull.llm.multiprobe import HashTables, MultiprobeConfig
from lakecull.llm.nearest_neighbours import (
    VectorIndex,
    measure_recall,
    find_nearest_neighbours,
)
from tests.llm.corpora import with_conflicting_columns, table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(count, dimensions=32):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((count // 20, dimensions)).repeat(20, axis=0)
    vectors += 0.4 * rng.standard_normal(vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_probes_start_at_query_bucket_and_visit_each_bucket_once_in_stable_order():
    query_vector = make_clustered_vectors(20)[0]
    tables = HashTables(MultiprobeConfig(), 32, rows=4000)
    keys, probabilities = tables.probe_sequence(
        query_vector, tables.buckets_per_table, cosine=0.9
    )
    assert sorted(keys.ravel()) == list(range(3 * tables.buckets_per_table))
    assert (
        keys[:, 0] == tables.buckets(query_vector[None])
    ).all() and probabilities.sum(axis=1) == pytest.approx(1)
    assert (
        tables.probe_sequence(query_vector, 20, cosine=0.1)[0] == keys[:, :20]
    ).all()


def test_bucket_probabilities_match_empirical_hit_rate():
    rng = np.random.default_rng(0)
    hits = []
    expected = []
    for seed in range(400):
        query_vector, orthogonal = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
        tables = HashTables(MultiprobeConfig(seed=seed), 32, rows=50_000)
        keys, probabilities = tables.probe_sequence(query_vector, 16, cosine=0.8)
        hits.append(
            (
                keys == tables.buckets((0.8 * query_vector + 0.6 * orthogonal)[None]).T
            ).any(axis=1)
        )
        expected.append(probabilities.sum(axis=1))
    assert np.mean(hits) == pytest.approx(np.mean(expected), abs=0.04)


def test_candidate_fraction_decreases_as_clustered_dataset_grows(spark):
    candidate_fractions = []
    for count in (4000, 32_000):
        unit_vectors = make_clustered_vectors(count)
        vectors_df = table(spark, enumerate(unit_vectors.tolist()), VECTOR_SCHEMA)
        index = VectorIndex(vectors_df, 5, MultiprobeConfig(bucket_rows=32))
        actual = {
            (row.query_id, row.vec_id)
            for row in index.search(vectors_df.where("vec_id % 100 = 0")).collect()
        }
        ground_truth = {
            (i, j)
            for i in range(0, count, 100)
            for j in np.argsort(-unit_vectors @ unit_vectors[i])[1:6]
        }
        assert len(actual & ground_truth) >= 0.9 * len(ground_truth)
        candidate_fractions.append(index.candidates / (count * count / 100))
    assert (
        candidate_fractions[1] < 0.6 * candidate_fractions[0]
        and candidate_fractions[1] < 0.15
    )


def test_finds_nearest_neighbours_across_segments_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT_VALUES", 32 * 400)
    monkeypatch.setattr(search, "BLOCK_VALUES", 32 * 12)
    monkeypatch.setattr(search, "MAX_TASKS", 8)
    unit_vectors = make_clustered_vectors(1200)
    unit_vectors[::3] = unit_vectors[0]
    vectors_df = table(spark, enumerate(unit_vectors.tolist()), VECTOR_SCHEMA)
    queries_df = vectors_df.where("vec_id % 50 = 0")
    actual = (
        find_nearest_neighbours(vectors_df, queries_df, 3)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.vec_id for row in actual if row.query_id in (0, 150)] == [
        3,
        6,
        9,
        0,
        3,
        6,
    ]
    assert [row.score for row in actual] == pytest.approx(
        [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in actual]
    )
    assert len(actual) == 24 * 3 and measure_recall(vectors_df, queries_df, 3) == 1


def test_results_match_reference_probing_regardless_of_partitioning(spark, monkeypatch):
    unit_vectors = make_clustered_vectors(1200)
    config = MultiprobeConfig(tables=1, bucket_rows=1, recall=0.5)
    tables = HashTables(config, 32, len(unit_vectors))
    expected = []
    rounds_below_k = 0
    buckets = tables.buckets(unit_vectors).ravel()
    for query_id in range(0, len(unit_vectors), 25):
        visited = []
        cosine = None
        max_probes = search.FIRST_PROBES
        while next_probes := tables.further_probes(
            unit_vectors[query_id], len(visited), max_probes, cosine
        )[0].tolist():
            visited += next_probes
            candidates = np.flatnonzero(
                np.isin(buckets, visited) & (np.arange(len(unit_vectors)) != query_id)
            )
            nearest, max_probes = candidates[
                np.argsort(-unit_vectors[candidates] @ unit_vectors[query_id])[:3]
            ], search.PROBE_GROWTH * len(visited)
            cosine = (
                unit_vectors[nearest[2]] @ unit_vectors[query_id]
                if len(nearest) == 3
                else None
            )
            rounds_below_k += cosine is None
        expected += [(query_id, rank, vec_id) for rank, vec_id in enumerate(nearest, 1)]
    assert rounds_below_k and len(expected) == 3 * 48

    monkeypatch.setattr(search, "SEGMENT_VALUES", 32 * 40)
    monkeypatch.setattr(search, "MAX_TASKS", 8)
    vectors_df = table(spark, enumerate(unit_vectors.tolist()), VECTOR_SCHEMA)
    actual_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 25 = 0"), 3, config
    )
    assert sorted(row[:3] for row in actual_df.collect()) == expected


def test_returns_k_neighbours_despite_duplicate_ids(spark):
    vectors_df = table(
        spark,
        [(0, [1.0, 0.0]), *[(1, [1.0, 0.0])] * 40, (2, [-1.0, 0.0])],
        VECTOR_SCHEMA,
    )
    actual_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id = 0"),
        2,
        MultiprobeConfig(tables=1, bucket_rows=8),
    )
    assert sorted(map(tuple, actual_df.collect())) == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)]


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, -np.inf],
    ]
    vectors_df = with_conflicting_columns(
        table(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
            VECTOR_SCHEMA,
        )
    )
    actual = sorted(find_nearest_neighbours(vectors_df, vectors_df, 5).collect())
    assert [row[:3] for row in actual] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row.score for row in actual[:2]] == pytest.approx([0.5**0.5, -1])
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 5).isEmpty()


@pytest.mark.parametrize("size", ["supplied", "large"])
def test_query_recall_is_at_least_90_percent(spark, data_dirs, size):
    embeddings = pd.read_parquet(f"{data_dirs[size]}/embeddings.parquet")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = {
        (ids[i], ids[j])
        for i in np.flatnonzero(ids % 50 == 0)
        for j in np.argsort(-unit_vectors @ unit_vectors[i])[1:6]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.similar_vectors(spark, data_dirs[size]).collect()
    }
    assert len(actual) == len(ground_truth) and len(actual & ground_truth) >= 0.9 * len(
        ground_truth
    )
