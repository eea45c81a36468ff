"""Tests that sequence packing respects all limits and preserves every token id."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from lakecull.llm import queries
from lakecull.llm.packing import (
    TokenChunk,
    SequenceLimits,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from lakecull.llm.tokenizing import read_tokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    random_words,
    table,
)

TOKENIZER = "byte_bpe_50k.json"
LIMITS = SequenceLimits(tokens=100, segments=4, loss_tokens=60)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def piece(doc_id, length, loss_tokens):
    return TokenChunk(doc_id, length, 0, loss_tokens, np.zeros(length, "<u4"))


def group_rows(rows, key_col, offset_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        assert row[offset_col] == sum(
            previous.length for previous in groups[row[key_col]]
        )
        groups[row[key_col]].append(row)
    return groups


def assert_within_limits(limits, sequence):
    assert (
        sum(chunk.length for chunk in sequence) <= limits.tokens
        and len(sequence) <= limits.segments
    )
    assert sum(chunk.loss_tokens for chunk in sequence) <= limits.loss_tokens and all(
        chunk.length for chunk in sequence
    )


@given(
    st.lists(st.tuples(st.integers(1, 100), st.integers(0, 60)), min_size=1),
    st.sampled_from([None, 0, 10]),
)
@settings(deadline=None)
def test_every_token_is_placed_once_within_all_limits(sizes, max_gap):
    pool = [
        piece(doc_id, length, min(length, loss_tokens))
        for doc_id, (length, loss_tokens) in enumerate(sizes)
    ]
    sequences = list(fill_sequences(pool, LIMITS, max_gap))
    for sequence in sequences:
        assert_within_limits(LIMITS, sequence)

    def flatten_tokens(chunks):
        return [
            (chunk.doc_id, chunk.start + i, i >= chunk.length - chunk.loss_tokens)
            for chunk in chunks
            for i in range(chunk.length)
        ]

    assert sorted(
        flatten_tokens(chunk for sequence in sequences for chunk in sequence)
    ) == flatten_tokens(pool)
    assert max_gap is not None or sum(map(len, sequences)) == len(pool)


@given(
    st.lists(
        st.tuples(st.sampled_from([8, 16, 40, 128]), st.sampled_from([0, 8, 64])),
        min_size=1,
        max_size=30,
    )
)
@settings(deadline=None)
def test_placement_matches_reference_dot_product_packer_and_ties_break_by_input_order(
    sizes,
):
    # Limits that are powers of two keep the arithmetic exact.
    capacity = (128, 4, 64)
    pending = {
        i: (length, 1, min(length, loss_tokens))
        for i, (length, loss_tokens) in enumerate(sizes)
    }
    pool = [
        piece(doc_id, length, loss_tokens)
        for doc_id, (length, _, loss_tokens) in pending.items()
    ]
    expected = []
    weights = [
        sum(demands) / limit**3
        for demands, limit in zip(zip(*pending.values()), capacity)
    ]
    while pending:
        expected.append([])
        free_capacity = np.array(capacity)
        while candidates := [
            doc_id
            for doc_id, demand in pending.items()
            if (demand <= free_capacity).all()
        ]:
            expected[-1].append(
                max(
                    candidates,
                    key=lambda doc_id: sum(weights * free_capacity * pending[doc_id]),
                )
            )
            free_capacity -= pending.pop(expected[-1][-1])
    assert [
        [chunk.doc_id for chunk in sequence]
        for sequence in fill_sequences(pool, SequenceLimits(*capacity))
    ] == expected


def test_pairs_examples_with_complementary_loss_token_counts():
    pool = [piece(doc_id, 50, 10) for doc_id in range(10)] + [
        piece(doc_id, 50, 50) for doc_id in range(10, 20)
    ]
    assert len(list(fill_sequences(pool, LIMITS))) == 10


def test_instruction_data_round_trips_through_packing(spark, encode):
    rng = random.Random(0)
    # Synthetic prompts and answers.
    pairs = [
        [
            " ".join(random_words(rng, rng.randrange(word_limit)))
            for word_limit in (15, 12)
        ]
        for _ in range(150)
    ]
    pairs += [
        *zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS)),
        ("long " * 250, "longer " * 20_000),
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    examples_df = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, question string, text string")
    )
    packed_df = pack_examples(examples_df, TOKENIZER, 1, LIMITS, prompt="question")
    packed_rows = packed_df.collect()

    by_document = group_rows(packed_rows, "doc_id", "start")
    by_sequence = group_rows(packed_rows, "sequence_id", "offset")
    for doc_id, question, text in rows:
        ids, chunks = [*encode(question), *encode(text), 1], by_document[doc_id]
        assert (
            np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
            == ids
        )
        assert sum(chunk.loss_tokens for chunk in chunks) == len(
            encode(text)
        ) + 1 and chunks[0].doc_tokens == len(ids)
        assert len(chunks) == 1 or len(ids) > 100 or len(encode(text)) >= 60
    sequences = assemble_sequences(packed_df, LIMITS.tokens, pad_id=7).collect()
    assert len(sequences) == len(by_sequence)
    for sequence in sequences:
        chunks = by_sequence[sequence.sequence_id]
        assert_within_limits(LIMITS, chunks)
        assert (
            sequence.ids
            == (b"".join(chunk.ids for chunk in chunks) + b"\x07\0\0\0" * 100)[:400]
        )
        assert sequence.segments == [
            (chunk.offset, chunk.length, chunk.loss_tokens, chunk.doc_id)
            for chunk in chunks
        ]


def test_null_and_duplicate_doc_ids_are_packed_as_separate_examples(spark):
    packed_df = pack_examples(
        table(spark, [(None, "a"), (1, "a"), (1, "a")]), TOKENIZER, 1
    )
    assert_same_rows(packed_df.select("doc_id", "length"), [(None, 2), (1, 2), (1, 2)])
    assert pack_examples(table(spark, []), TOKENIZER, 1).isEmpty()


def test_assemble_sequences_raises_instead_of_truncating(spark):
    packed_df = pack_examples(table(spark, [(1, "a b c d e f g h i j")]), TOKENIZER, 1)
    with pytest.raises(SparkRuntimeException, match="more than 4 ids"):
        assemble_sequences(packed_df, length=4, pad_id=0).collect()
    assert assemble_sequences(packed_df.limit(0), length=4, pad_id=0).isEmpty()


def test_all_three_limits_constrain_conversation_packing(spark, data_dirs, encode):
    chunks = queries.pack_conversations(spark, data_dirs["supplied"]).collect()
    turns = pq.read_table(f"{data_dirs['supplied']}/conversations.parquet").to_pylist()
    sizes = [(turn["role"], len(encode(turn["text"]))) for turn in turns]
    num_end_tokens = len(group_rows(chunks, "example_id", "start"))
    assert sum(chunk.length for chunk in chunks) == num_end_tokens + sum(
        size for _, size in sizes
    )
    assert sum(chunk.loss_tokens for chunk in chunks) == num_end_tokens + sum(
        size for role, size in sizes if role == "assistant"
    )

    demands = np.array([(chunk.length, 1, chunk.loss_tokens) for chunk in chunks])
    binding_limits = set()
    sequence_ids = np.array([chunk.sequence_id for chunk in chunks])
    for sequence_id in set(sequence_ids):
        free_capacity = (2048, 6, 1664) - demands[sequence_ids == sequence_id].sum(
            axis=0
        )
        exceeds_limit = demands[sequence_ids > sequence_id] > free_capacity
        assert (free_capacity >= 0).all()
        binding_limits.update(
            exceeds_limit[exceeds_limit.sum(axis=1) == 1].argmax(axis=1)
        )
    assert binding_limits == {0, 1, 2}


def test_documents_pack_with_little_padding(spark, data_dirs, encode):
    packed_rows = queries.packed_pieces(spark, data_dirs["supplied"]).collect()
    by_document = group_rows(packed_rows, "doc_id", "start")
    by_sequence = group_rows(packed_rows, "sequence_id", "offset")
    for row in pq.read_table(f"{data_dirs['supplied']}/documents.parquet").to_pylist():
        ids, chunks = (
            np.array([*encode(row["text"]), 1], "<u4"),
            by_document[row["doc_id"]],
        )
        assert sum(chunk.length for chunk in chunks) == len(ids)
        assert all(
            chunk.ids_crc32 == zlib.crc32(ids[chunk.start : chunk.start + chunk.length])
            for chunk in chunks
        )
    for sequence in by_sequence.values():
        assert_within_limits(SequenceLimits(), sequence)
    assert sum(chunk.length for chunk in packed_rows) > 0.99 * 2048 * len(by_sequence)
