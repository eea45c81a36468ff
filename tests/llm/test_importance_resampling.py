"""Test importance resampling against a pure Python reference implementation."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakecull.llm import interning, queries
from lakecull.llm.arrays import lengths_to_offsets
from lakecull.llm.importance_resampling import (
    HashedNgramFeaturizer,
    ImportanceModel,
    sample_gumbel_top_k,
    resample,
)
from lakecull.llm.tasks import SLICE_BYTES
from tests.comparing import assert_same_rows, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    ascii_lower,
    random_words,
    table,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def gumbel_noise(doc_id, seed):
    uniform = (
        int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
    ) / 2**32
    return math.floor(-1000 * math.log(-math.log(uniform)))


def brute_force(
    documents, target_texts, max_ngram, num_buckets, percent, min_words, seed
):
    def featurize(text):
        tokens = tokenize(text)
        ngrams = (
            tokens[i : i + n]
            for n in range(1, max_ngram + 1)
            for i in range(len(tokens) - n + 1)
        )
        return [crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]

    features = [featurize(text) for _, text in documents]
    raw_counts = Counter(bucket for doc_features in features for bucket in doc_features)
    target_counts = Counter(bucket for t in target_texts for bucket in featurize(t))
    raw_total = raw_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * raw_total
                / ((raw_counts[bucket] + 1) * target_total)
            )
        )
        for bucket in raw_counts
    }
    rows, eligible = [], []
    for (doc_id, text), doc_features in zip(documents, features):
        weight = sum(map(log_ratios.get, doc_features)) // max(len(doc_features), 1)
        rows.append(
            [
                doc_id,
                len(doc_features),
                weight,
                None if doc_id is None else weight + gumbel_noise(doc_id, seed),
                None,
            ]
        )
        if doc_id is not None and len(tokenize(text)) >= min_words:
            eligible.append(rows[-1])
    eligible.sort(key=lambda row: (-row[3], row[0], -row[1]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return rows


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"", b"eight by", b"\x00" * 15]).flatmap(
            lambda prefix: st.binary(min_size=1, max_size=2).map(prefix.__add__)
        )
    ),
    st.booleans(),
)
def test_ngrams_share_slot_iff_equal_despite_hash_collisions(ngrams, force_collisions):
    ngrams, offsets = ngrams * 2, lengths_to_offsets(
        [len(ngram) for ngram in ngrams * 2]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(interning, "_INSERTED_AT_ONCE", 3)
        if force_collisions:
            patch.setattr(interning, "xxh64_intdigest", lambda ngram: 2**64 - 1)
        ngram_table = interning.NgramTable(
            b"".join(ngrams), offsets[:-1], offsets[1:], 97
        )
    assert (
        len(set(ngram_table.slot_ids))
        == len(set(zip(ngram_table.slot_ids, ngrams)))
        == len(set(ngrams))
    )
    assert ngram_table.counts[ngram_table.slot_ids].tolist() == [
        ngrams.count(ngram) for ngram in ngrams
    ]
    assert ngram_table.buckets[ngram_table.slot_ids].tolist() == [
        crc32(ngram) % 97 for ngram in ngrams
    ]


def test_query_matches_python_reference(spark, data_dirs):
    data_dir = data_dirs["supplied"]
    documents = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    target_texts = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    result_df = queries.resampled_documents(spark, data_dir)
    assert result_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_same_rows(
        result_df, brute_force(documents, target_texts, 1, 10_000, 10, 20, 2024)
    )


@pytest.mark.parametrize("longest", [1, 3])
def test_handles_edge_case_texts_duplicates_and_null_ids(spark, longest):
    rng = random.Random(longest)
    texts = [
        *EDGE_CASE_TEXTS,
        "Don't_STOP--me,now 4U",
        *(" ".join(random_words(rng, 30, 40)) for _ in range(40)),
    ]
    texts.append("; ".join(word * 30 for word in random_words(rng, SLICE_BYTES // 100)))
    documents = [
        *enumerate(texts),
        *[(20, texts[20])] * 3,
        (21, "one id, two texts"),
        (None, texts[22]),
    ]
    target_texts = [None, "w1 w2 w3 w1 w2", "É ONE"]
    documents_df = with_conflicting_columns(table(spark, documents))
    model = ImportanceModel.fit(
        documents_df,
        with_conflicting_columns(table(spark, enumerate(target_texts))),
        HashedNgramFeaturizer(longest, 101),
    )
    result_df = sample_gumbel_top_k(
        model.weigh(documents_df), 0.7, min_words=2, seed=5
    ).select(*COLUMNS)
    assert_same_rows(
        result_df, brute_force(documents, target_texts, longest, 101, 70, 2, 5)
    )


def test_breaks_ties_at_cutoff_by_lowest_doc_id(spark):
    weighted_rows = [
        (doc_id, 20, 20, -gumbel_noise(doc_id, 0)) for doc_id in range(100)
    ]
    result_df = sample_gumbel_top_k(
        table(
            spark,
            weighted_rows,
            "doc_id long, n_words long, n_features long, weight long",
        ),
        share=0.29,
    )
    assert_same_rows(
        result_df.select("doc_id", "score", "rank"),
        [(n, 0, n + 1 if n < 29 else None) for n in range(100)],
    )


def test_resample_returns_full_rows_similar_to_target(either_spark):
    rng = random.Random(2)
    documents = [
        (n, " ".join(random_words(rng, 50, 10 if n % 4 == 0 else 5000)))
        for n in range(400)
    ]
    target_df = table(either_spark, [(0, " ".join(random_words(rng, 50_000, 10)))])
    sampled_rows = resample(
        with_conflicting_columns(table(either_spark, documents)), target_df, share=0.1
    ).collect()
    assert sorted(row.rank for row in sampled_rows) == list(range(1, 41))
    assert sum(row.doc_id % 4 == 0 for row in sampled_rows) >= 32
    assert all(row.text == documents[row.doc_id][1] for row in sampled_rows)
    assert_conflicting_columns_preserved(sampled_rows)


def test_handles_empty_inputs(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, "a b")])
    assert np.array_equal(
        ImportanceModel.fit(empty_df, empty_df).gains, np.zeros(10_000)
    )
    assert resample(empty_df, single_row_df, 0.5).isEmpty()
    assert values(resample(single_row_df, empty_df, 1, min_words=0)) == [1]


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError):
        HashedNgramFeaturizer(buckets=0)
    with pytest.raises(ValueError):
        sample_gumbel_top_k(table(spark, []), share=1.5)
