"""Tests that bit-packed token ids round-trip and support random-access reads."""

import random
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakecull import DestinationError
from lakecull.llm import queries, token_files
from lakecull.llm.token_files import (
    TokenDataset,
    TokenFile,
    pack_bits,
    unpack_bits,
    write_token_files,
)
from lakecull.llm.tokenizing import read_tokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    random_words,
    table,
)

TOKENIZER = "word_bpe_49k.json"


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_round_trip_at_exact_bit_width(bits):
    ids = np.array(
        [2**bits - 1, 0, *np.random.default_rng(bits).integers(2**bits, size=99)],
        np.uint32,
    )
    packed_int = sum(int(token_id) << (i * bits) for i, token_id in enumerate(ids))
    assert pack_bits(ids, bits) == packed_int.to_bytes(
        (len(ids) * bits + 7) // 8, "little"
    )
    for start, stop in ((0, 101), (37, 38), (64, 101)):
        assert (
            unpack_bits(pack_bits(ids, bits), bits, start, stop) == ids[start:stop]
        ).all()


@pytest.mark.parametrize(("end_id", "bits"), [(2, 16), (100_000, 17)])
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, end_id, bits):
    session = spark.newSession()
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, length)) for length in (*range(50), 20_000)),
    ]
    rows = [
        *zip(rng.sample(range(-(2**40), 2**40, 2), len(texts)), texts),
        (1, "b"),
        (1, "a"),
        (1, "a"),
    ]
    dataset = write_token_files(
        with_conflicting_columns(table(session, [*rows, (None, "x")])),
        str(tmp_path),
        TOKENIZER,
        end_id,
    )

    ids = [
        np.array([*tokenizer.encode(text or "").ids, end_id], "<u4")
        for _, text in sorted(rows)
    ]
    offsets = accumulate(map(len, ids), initial=0)
    stream = np.concatenate(ids)
    expected = [
        (row[0], start, len(tokens), tokens.tobytes())
        for row, start, tokens in zip(sorted(rows), offsets, ids)
    ]
    assert (
        dataset.bits == bits
        and len(dataset.files) > 4
        and dataset.total_ids == len(stream)
    )
    assert_same_rows(dataset.read(session), expected)
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.bits"))
        < 1.02 * len(stream) * bits / 8
    )

    reopened = TokenDataset.open(str(tmp_path))
    for start in (0, *rng.sample(range(len(stream)), 20)):
        assert (
            reopened.ids(start, start + 20_000).tolist()
            == stream[start : start + 20_000].tolist()
        )
    assert all(
        reopened.document(doc_id).tobytes() == token_bytes
        for doc_id, _, _, token_bytes in expected
        if doc_id != 1
    )
    for missing_doc_id in (3, 2**50):
        with pytest.raises(KeyError):
            reopened.document(missing_doc_id)
    with pytest.raises(DestinationError, match="not empty"):
        write_token_files(table(session, rows), str(tmp_path), TOKENIZER, end_id)


def test_empty_input_produces_empty_dataset(spark, tmp_path):
    dataset = write_token_files(table(spark, []), str(tmp_path), TOKENIZER, 2)
    assert dataset.read(spark).isEmpty() and not len(dataset.ids(0, 10))


def test_writer_stops_at_file_limit_and_reader_detects_corruption(monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 15)
    sink = pa.BufferOutputStream()
    documents = ((doc_id, np.arange(10, dtype="<u4").tobytes()) for doc_id in range(3))
    assert (
        token_files._write_file(sink, documents, bits=5) == (1, 20)
        and next(documents)[0] == 2
    )
    content = sink.getvalue().to_pybytes()
    assert TokenFile(pa.BufferReader(content)).ids(8, 12).tolist() == [8, 9, 0, 1]
    # Deliberately corrupted copies of the file.
    with pytest.raises(ValueError, match="damaged"):
        TokenFile(pa.BufferReader(b"\xff" + content[1:])).ids(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_query_reads_back_token_ids_of_every_document_in_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "Plain words."]
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER))
    table(spark, reversed(list(enumerate(texts, start=-3)))).write.parquet(
        str(tmp_path / "documents")
    )
    ids = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for text in texts
    ]
    expected = zip(
        range(-3, len(texts)),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(crc32, ids),
    )
    assert_same_rows(queries.stored_token_ids(spark, str(tmp_path)), expected)
