"""Tests for word splitting, tokenization, bundles and hash arrays."""

import gc
import os
from collections import Counter
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from lakecull.llm import hash_arrays, queries, tasks, tokenizing
from lakecull.llm.arrays import mix, assign_hash_partitions
from lakecull.llm.bundles import BUNDLE_SCHEMA, Sharding
from lakecull.llm.hash_arrays import HashArrays, ShardWriter
from lakecull.llm.kneser_ney import _sum_by_key
from lakecull.llm.words import WordSpans
from tests.llm.corpora import table

FRAGMENTS = [*"aB1.,~' \n\t\r\x1c\x85\xa0\u2003\u1680\u205f\u3000\u0301éΣİ😀\x00"]
FRAGMENTS += ["  ", "'s", "'ll", "abcdefgh", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@given(st.lists(TEXTS.map(str.encode), min_size=1, max_size=6), st.integers(1, 3))
@settings(deadline=None)
def test_window_hashes_match_iff_words_match(texts, width):
    word_lists = [text.split() for text in texts]
    windows = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in word_lists
    ]
    hashes, counts = WordSpans.of(texts).windows(width, keep_short=True)
    pairs = set(
        zip(
            (window for text_windows in windows for window in text_windows),
            hashes.tolist(),
            strict=True,
        )
    )
    assert counts.tolist() == list(map(len, windows))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


def test_slices_are_bounded_and_cover_every_row():
    slices = tasks.iter_text_slices(
        pa.array(["ab", None, "cd", "e", "too long", "é"]), pa.array(range(6)), size=4
    )
    assert [(texts, ids.to_pylist()) for texts, ids in slices] == [
        ([b"ab", b"", b"cd"], [0, 1, 2]),
        ([b"e"], [3]),
        ([b"too long"], [4]),
        (["é".encode()], [5]),
    ]


def test_size_limited_batches_fit_in_slice_and_cover_every_row(spark):
    def measure_batches(batches):
        for batch in batches:
            yield tasks.make_record_batch(schema, [len(batch)], [batch.nbytes])

    session = spark.newSession()
    schema = pa.schema({"rows": pa.int64(), "size": pa.int64()})
    tasks.limit_arrow_batch_size(session)
    texts_df = session.range(0, 100, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_stats = tasks.map_batches(texts_df, measure_batches, schema).collect()
    assert sum(batch.rows for batch in batch_stats) == 100
    assert (
        tasks.BATCH_BYTES
        <= max(batch.size for batch in batch_stats)
        <= tasks.SLICE_BYTES
    )


def test_explicit_batch_size_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(tasks.BATCH_BYTES_CONF, "64m")
    tasks.limit_arrow_batch_size(session)
    assert session.conf.get(tasks.BATCH_BYTES_CONF) == "64m"


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    reference_tokenizer.encode_special_tokens = True
    return (
        tokenizing.Encoder(tokenizing.read_tokenizer(request.param)),
        reference_tokenizer,
    )


@given(texts=st.lists(TEXTS, min_size=1, max_size=3))
@settings(deadline=None, max_examples=1000)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    assert encoder.by_word
    token_ids = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in token_ids] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_cache_size_is_bounded(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_CHUNKS", 16)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 500)
    reference_tokenizer = encoders[1]
    encoder = tokenizing.Encoder(encoders[1].to_str())
    for start in range(0, 2000, 20):
        text = " ".join(map(str, range(start, start + 50)))
        assert (
            encoder.encode([text.encode()])[0].tolist()
            == reference_tokenizer.encode(text).ids
        )
        assert len(encoder._ids) <= 4 * 700


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    reference_tokenizer = Tokenizer.from_str(
        tokenizing.read_tokenizer("byte_bpe_50k.json")
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    (ids,) = tokenizing.Encoder(reference_tokenizer.to_str()).encode([b"one\ntwo"])
    assert ids.tolist() == reference_tokenizer.encode("one\ntwo").ids


@pytest.mark.skipif(
    not os.path.exists("/proc/self/statm"), reason="reads a process's memory from /proc"
)
def test_workers_do_not_leak_memory_across_stages(spark, data_dirs):
    def measure_worker_memory(batches):
        list(batches)
        with open("/proc/self/statm") as statm:
            _, resident_pages, shared_pages = map(int, statm.read().split()[:3])
        num_encoders = sum(type(obj) is tokenizing.Encoder for obj in gc.get_objects())
        yield tasks.make_record_batch(
            schema,
            [(resident_pages - shared_pages) * os.sysconf("SC_PAGE_SIZE")],
            [num_encoders],
        )

    schema = pa.schema({"memory": pa.int64(), "encoders": pa.int64()})
    peaks = []
    for run in range(4):
        if run:
            queries.packed_pieces(spark, data_dirs["supplied"]).collect()
        worker_stats = tasks.map_batches(
            spark.range(0, 32, numPartitions=32), measure_worker_memory, schema
        ).collect()
        assert not any(worker.encoders for worker in worker_stats)
        peaks.append(max(worker.memory for worker in worker_stats))
    assert max(peaks) - peaks[0] < 40 * 1024**2


@pytest.mark.parametrize(
    ("shards", "fan_out", "shuffles", "reducers"),
    [(7, 1024, 1, 7), (7, 2, 3, 7), (30, 6, 2, 8)],
)
def test_records_with_same_key_are_routed_to_same_shard(
    spark, shards, fan_out, shuffles, reducers
):
    sharding = Sharding(shards, itemgetter(0), partial(_sum_by_key, 1), fan_out)
    numbers = [number % 300 if number % 3 else 0 for number in range(3000)]

    def emit_bundles(texts):
        return sharding.bundles(
            [mix(np.array(list(map(int, texts)))), np.ones(len(texts), np.uint64)]
        )

    def reduce_shard(shard, records):
        keys, counts = sharding.combine(records)
        assert (assign_hash_partitions(keys, shards) == shard).all()
        return keys.view(np.int64), counts

    bundles_df = tasks.map_texts(
        table(spark, enumerate(map(str, numbers))), emit_bundles, BUNDLE_SCHEMA
    )
    totals_df = sharding.reduce(
        bundles_df, reduce_shard, pa.schema({"key": pa.int64(), "total": pa.int64()})
    )
    assert (
        len(sharding.strides) == shuffles
        and totals_df.rdd.getNumPartitions() == reducers
    )
    assert sorted(totals_df.collect()) == sorted(
        Counter(mix(np.array(numbers)).view(np.int64).tolist()).items()
    )


@pytest.mark.parametrize("shards_per_file", [1, 2, 3])
def test_hash_arrays_round_trip_values_with_compact_storage(tmp_path, shards_per_file):
    arrays = HashArrays(
        f"file:{tmp_path}/a folder", shards=3, fields=2, shards_per_file=shards_per_file
    )
    writer = ShardWriter(arrays, str(tmp_path / "drafts"))
    keys = mix(np.arange(60_000))
    values = np.column_stack(
        [
            np.arange(len(keys)) % 7 + 1,
            np.arange(len(keys)) % 3 * 2**40 * assign_hash_partitions(keys, 3),
        ]
    )
    stored_mask = (np.arange(len(keys)) % 2 == 0) & (
        assign_hash_partitions(keys, 3) != 1
    )
    for shard in (0, 2):
        shard_mask = stored_mask & (assign_hash_partitions(keys, 3) == shard)
        writer.write(shard, keys[shard_mask], list(values[shard_mask].T))
    with pytest.raises(FileNotFoundError):
        arrays.get(keys)
    for file_index in range(arrays.files):
        writer.join(file_index)
    assert (arrays.get(keys) == values * stored_mask[:, None]).all()
    assert (
        sum(file.stat().st_size for file in (tmp_path / "a folder").iterdir())
        < 6 * stored_mask.sum()
    )


def test_exact_hash_arrays_distinguish_colliding_keys(tmp_path, monkeypatch):
    monkeypatch.setattr(hash_arrays, "mix", np.copy)
    keys = np.array([5, 5 + 2**40], np.uint64)
    results = {}
    for exact in (False, True):
        writer = ShardWriter(
            HashArrays(f"{tmp_path}/{exact}", 1, 1, exact),
            f"{tmp_path}/drafts of {exact}",
        )
        writer.write(0, keys[:1], [np.array([9])])
        writer.join(0)
        results[exact] = writer.of.get(keys).ravel().tolist()
    assert results == {False: [9, 9], True: [9, 0]}


def test_lookup_across_many_shards_opens_few_files(tmp_path):
    writer = ShardWriter(
        HashArrays(str(tmp_path / "map"), shards=4000, fields=1),
        str(tmp_path / "drafts"),
    )
    for file_index in range(writer.of.files):
        writer.join(file_index)
    assert (
        len(list((tmp_path / "map").iterdir())) == 4
        and not writer.of.get(mix(np.arange(50_000))).any()
    )
