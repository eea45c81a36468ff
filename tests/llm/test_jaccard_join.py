"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakecull.llm import jaccard_join, queries
from lakecull.llm.arrays import mix
from lakecull.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from lakecull.llm.partenum import compute_signatures
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    apply_random_edits,
    ascii_lower,
    random_words,
    table,
    split_words,
)

EMPTY_HASHES = np.zeros(0, np.uint64)


def shingles(text, width=4):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicate chains and clusters on both sides of the threshold, exact duplicates and shared boilerplate."""
    rng, word_lists = random.Random(1), []
    for length in (8, 20, 35, 67, 131, 260, 9000):
        words = random_words(rng, length)
        for _ in range(6):
            words = apply_random_edits(rng, words, rng.randrange(length // 35 + 2))
            word_lists.append(words)
    cluster_base = random_words(rng, 150)
    boilerplate = random_words(rng, 60)
    word_lists += [
        apply_random_edits(rng, cluster_base, rng.randrange(6)) for _ in range(120)
    ]
    word_lists += [
        [*boilerplate, *random_words(rng, rng.randrange(1, 40))] for _ in range(60)
    ]
    rng.shuffle(word_lists)
    return [
        *map(" ".join, word_lists),
        "\n\t".join(cluster_base).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "é É",
        "a a a a",
        "a a a a a",
    ]


@pytest.fixture(scope="module")
def true_links(texts):
    pairs = combinations(
        [
            (doc_id, doc_shingles)
            for doc_id, doc_shingles in enumerate(map(shingles, texts))
            if doc_shingles
        ],
        2,
    )
    overlaps = (
        (left_id, right_id, len(a & b), len(a) + len(b) - len(a & b))
        for (left_id, a), (right_id, b) in pairs
    )
    return [
        (left_id, right_id, intersection_size / union_size)
        for left_id, right_id, intersection_size, union_size in overlaps
        if 100 * intersection_size >= 85 * union_size
    ]


@pytest.fixture(scope="module")
def join(spark, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jaccard_join, "BLOCK_SETS", 16)
        yield JaccardJoin(
            with_conflicting_columns(table(spark, enumerate(texts))),
            width=4,
            threshold=0.85,
        )


@given(
    st.integers(1, 700),
    st.integers(30, 100),
    st.floats(0, 1),
    st.integers(0, 2**40),
    st.booleans(),
)
@settings(deadline=None, max_examples=500)
def test_sets_at_threshold_share_a_signature(
    intersection_size, threshold_percent, left_fraction, seed, use_common_hashes
):
    num_differing = intersection_size * 100 // threshold_percent - intersection_size
    features = mix(np.arange(intersection_size + num_differing) + seed)
    split_index = intersection_size + int(num_differing * left_fraction)
    left = features[:split_index]
    right = np.concatenate([features[:intersection_size], features[split_index:]])
    common_hashes = (
        np.sort(features[:intersection_size:2]) if use_common_hashes else EMPTY_HASHES
    )
    assert np.isin(
        *(
            compute_signatures(
                np.sort(hashes), Fraction(threshold_percent, 100), common_hashes
            )
            for hashes in (left, right)
        )
    ).any()


def test_sets_overlapping_only_in_boilerplate_share_no_signature():
    boilerplate = np.sort(mix(np.arange(100)))
    hash_sets = [
        np.sort(np.concatenate([boilerplate, mix(np.arange(100) + 1000 * i)]))
        for i in range(1, 500)
    ]
    signatures = np.concatenate(
        [
            compute_signatures(hashes, Fraction(4, 5), boilerplate)
            for hashes in hash_sets
        ]
    )
    assert len(set(signatures.tolist())) == len(signatures)


def test_connected_components_match_brute_force(join, texts, true_links):
    component_ids = list(range(len(texts)))
    for left_id, right_id, _ in true_links:
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = [low if label == high else label for label in component_ids]
    assert_same_rows(
        join.components(),
        [
            (doc_id, len(shingles(text)), component_ids[doc_id])
            for doc_id, text in enumerate(texts)
        ],
    )


def test_links_and_exact_duplicates_cover_all_similar_pairs(join, texts, true_links):
    shingle_sets = list(map(shingles, texts))
    duplicate_to_canonical = {
        doc_id: shingle_sets.index(doc_shingles)
        for doc_id, doc_shingles in enumerate(shingle_sets)
        if doc_shingles and shingle_sets.index(doc_shingles) < doc_id
    }
    assert_same_rows(join.copies(), duplicate_to_canonical.items())
    assert_same_rows(
        join.links(),
        [link for link in true_links if not duplicate_to_canonical.keys() & link[:2]],
    )


def test_deduplication_preserves_edge_case_rows_and_extra_columns(shuffling_spark):
    rows = [
        (-5, "a b"),
        (-5, "a b"),
        (2**62, "A  b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    rows += [(6, "c"), (6, "d"), (7, "d")]
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(table(shuffling_spark, rows))
    ).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated_rows],
        [row for row in rows if row[0] not in (2**62, 7)],
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(table(spark, [])).components().isEmpty()


def test_query_matches_brute_force_components(spark, texts, true_links, tmp_path):
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents"))
    roots = list(range(len(texts)))
    while unmerged_pairs := [
        (roots[left_id], roots[right_id])
        for left_id, right_id, _ in true_links
        if roots[left_id] != roots[right_id]
    ]:
        roots = [
            min(unmerged_pairs[0]) if root in unmerged_pairs[0] else root
            for root in roots
        ]
    expected = [
        (doc_id, len(shingles(text)), roots[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(queries.jaccard_components(spark, str(tmp_path)), expected)


def test_bucket_rows_per_document_are_bounded_for_large_duplicate_cluster(spark):
    words = random_words(random.Random(2), 400)
    rows = [
        (doc_id, " ".join(words + [f"end{doc_id}"] * (doc_id % 2)))
        for doc_id in range(-100, 200)
    ]
    memberships = (
        JaccardJoin(table(spark, rows).repartition(4))._buckets().rows.collect()
    )
    assert len(memberships) <= 3 * len(rows)
    assert sorted(doc_id for pivot, doc_id in memberships if pivot == -100) == list(
        range(-100, 200)
    )
