"""Read and write token ids, bit-packed to the minimum width the vocabulary requires.

A dataset is a folder of files that each hold a range of documents, plus a manifest that is written last. File layout:

    blocks          a fixed number of ids each, packed least significant bit first; the last block may be shorter
    block offsets   the byte offset of each block, followed by the end offset of the last block
    checksums       the CRC-32 of each block
    document ids    in ascending order
    document starts the token offset of each document in the file, followed by the total token count
    footer          bits per id, ids per block, number of blocks, number of documents, and magic bytes

All numbers outside the blocks are little-endian 64-bit integers. Reading a range of ids fetches only the blocks it
overlaps and unpacks them with a few vectorized operations.
"""

from __future__ import annotations

import json
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain
from operator import attrgetter
from typing import BinaryIO, NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lakecull.errors import DestinationError
from lakecull.llm.arrays import sliding_uint64, find_runs
from lakecull.llm.shared_files import open_file, publishing
from lakecull.llm.tables import select_texts_with_id
from lakecull.llm.tasks import map_batches, make_record_batch, rows_of, iter_text_slices
from lakecull.llm.tokenizing import (
    ID_TYPE,
    SLICE_BYTES,
    get_vocab_size,
    read_tokenizer,
    get_cached_encoder,
)
from lakecull.sources.files import FileSystem, join_path

BLOCK_IDS = 16_384
# Roll over to a new file after the document that reaches either limit.
FILE_IDS, FILE_DOCUMENTS = 256 * 1024**2, 1024**2

_MANIFEST = "manifest.json"
_FOOTER = struct.Struct("<4q8s")
_MAGIC = b"TOKBITS1"
_IDS_PER_BATCH = 2 * 1024**2
_FILE_STATS_SCHEMA = pa.schema(
    [
        ("name", pa.string()),
        ("first_doc", pa.int64()),
        ("last_doc", pa.int64()),
        ("ids", pa.int64()),
    ]
)
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids contiguously using ``bits`` bits each (1 to 32)."""
    bit_offsets = np.arange(len(ids), dtype=np.uint64) * bits
    sums = np.add.reduceat(
        ids.astype(np.uint64) << (bit_offsets & 31), find_runs(bit_offsets >> 5)[0]
    )
    words = np.zeros(len(sums) + 1, "<u4")
    words[:-1] = sums
    words[1:] |= (sums >> 32).astype("<u4")
    return words.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions ``[start, stop)`` from the output of ``pack_bits``."""
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    return (
        sliding_uint64(packed)[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
    ).astype("<u4") & (2**bits - 1)


class TokenFile:
    """Random-access reader for an open token file. Raises ``ValueError`` if the file is corrupt."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := source.read_at(_FOOTER.size, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("this is not a complete token file")
        self.bits, self._block_ids, num_blocks, num_docs, _ = _FOOTER.unpack(footer)
        index_size = 8 * (2 * num_blocks + 2 * num_docs + 2)
        index = np.frombuffer(
            source.read_at(index_size, footer_offset - index_size), "<i8"
        )
        sections = np.split(index, np.cumsum([num_blocks + 1, num_blocks, num_docs]))
        self._source, (
            self._offsets,
            self._checksums,
            self.doc_ids,
            self.doc_starts,
        ) = (source, sections)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, clamped to the bounds of this file."""
        start = max(int(start), 0)
        stop = int(min(stop, self.doc_starts[-1]))
        parts = [np.zeros(0, "<u4")]
        for block in range(start // self._block_ids, -(-stop // self._block_ids)):
            packed = self._source.read_at(
                self._offsets[block + 1] - self._offsets[block], self._offsets[block]
            )
            if zlib.crc32(packed) != self._checksums[block]:
                raise ValueError(f"block {block} of a token file is damaged")
            block_start = block * self._block_ids
            parts.append(
                unpack_bits(
                    packed,
                    self.bits,
                    max(start - block_start, 0),
                    min(stop - block_start, self._block_ids),
                )
            )
        return np.concatenate(parts)


class FileEntry(NamedTuple):
    """Manifest entry with a file's document range and its token offset in the dataset."""

    name: str
    first_doc: int
    last_doc: int
    start: int


@dataclass(frozen=True)
class TokenDataset:
    """A fully written token dataset. Only ``read`` needs Spark, so a training process can use the other methods."""

    folder: str
    bits: int
    total_ids: int
    files: Sequence[FileEntry]

    @classmethod
    def open(cls, folder: str) -> TokenDataset:
        with open_file(join_path(folder, _MANIFEST)) as source:
            manifest = json.loads(source.read())
        return cls(
            folder,
            manifest["bits"],
            manifest["total_ids"],
            [FileEntry(**entry) for entry in manifest["files"]],
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, treating all documents as one stream."""
        file_index = max(
            bisect_right(self.files, start, key=attrgetter("start")) - 1, 0
        )
        parts = [np.zeros(0, "<u4")]
        for entry, file in self._opened(
            self.files[
                file_index : bisect_left(self.files, stop, key=attrgetter("start"))
            ]
        ):
            parts.append(file.ids(start - entry.start, stop - entry.start))
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this ``doc_id``. Raises ``KeyError`` if there is none."""
        file_index = bisect_left(self.files, doc_id, key=attrgetter("last_doc"))
        for _, file in self._opened(self.files[file_index : file_index + 1]):
            doc_index = np.searchsorted(file.doc_ids, doc_id)
            if file.doc_ids[doc_index] == doc_id:
                return file.ids(*file.doc_starts[doc_index : doc_index + 2])
        raise KeyError(doc_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
        return map_batches(
            spark.range(len(self.files), numPartitions=len(self.files) or 1),
            self._read,
            _DOCUMENT_SCHEMA,
        )

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry, file in self._opened(
            self.files[file_index] for (file_index,) in rows_of(batches)
        ):
            for doc_index, num_docs in zip(
                *find_runs(file.doc_starts[:-1] // _IDS_PER_BATCH)
            ):
                starts = file.doc_starts[doc_index : doc_index + num_docs + 1]
                ids = [
                    part.tobytes()
                    for part in np.split(
                        file.ids(starts[0], starts[-1]), starts[1:-1] - starts[0]
                    )
                ]
                doc_ids = file.doc_ids[doc_index : doc_index + num_docs]
                yield make_record_batch(
                    _DOCUMENT_SCHEMA,
                    doc_ids,
                    entry.start + starts[:-1],
                    np.diff(starts),
                    ids,
                )

    def _opened(
        self, entries: Iterable[FileEntry]
    ) -> Iterator[tuple[FileEntry, TokenFile]]:
        for entry in entries:
            with open_file(join_path(self.folder, entry.name)) as source:
                yield entry, TokenFile(source)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> TokenDataset:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write to a new folder in ``doc_id`` order.

    Texts are range-partitioned by ``doc_id`` in a single shuffle, and each partition is streamed to its own files.
    Each task attempt uses unique file names, and the manifest lists only the files from successful attempts.

    Null or empty text produces only ``end_id``. Rows with a null id are dropped, and rows that share an id are all
    written, ordered by text. Other columns are ignored. Empty input produces a dataset with no token files.
    """
    spark = documents.sparkSession
    definition = read_tokenizer(tokenizer_file)
    fs = FileSystem(spark, folder)
    if fs.names(folder):
        raise DestinationError(f"{folder} is not empty")
    folder = fs.canonical(folder)
    bits = max(get_vocab_size(definition) - 1, end_id, 1).bit_length()

    sorted_df = (
        select_texts_with_id(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    file_stats = sorted(
        map_batches(
            sorted_df,
            partial(_write_range, folder, definition, end_id, bits),
            _FILE_STATS_SCHEMA,
        ).collect()
    )
    starts = list(accumulate((stats.ids for stats in file_stats), initial=0))
    entries = [
        FileEntry(stats.name, stats.first_doc, stats.last_doc, start)._asdict()
        for stats, start in zip(file_stats, starts)
    ]
    fs.write_record(
        join_path(folder, _MANIFEST),
        {"bits": bits, "total_ids": starts[-1], "files": entries},
    )
    return TokenDataset.open(folder)


def _write_range(
    folder: str,
    definition: str,
    end_id: int,
    bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = get_cached_encoder(definition)
    end_id_bytes = np.array(end_id, ID_TYPE).tobytes()
    documents = (
        (doc_id, ids.tobytes() + end_id_bytes)
        for batch in batches
        for texts, doc_ids in iter_text_slices(
            batch["text"], batch["doc_id"], size=SLICE_BYTES
        )
        for doc_id, ids in zip(doc_ids.to_pylist(), encoder.encode(texts))
    )
    for file_index, first_doc in enumerate(documents):
        name = f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}-{uuid4().hex[:12]}.bits"
        with publishing(join_path(folder, name)) as stream:
            last_doc_id, num_tokens = _write_file(
                stream, chain([first_doc], documents), bits
            )
        yield make_record_batch(
            _FILE_STATS_SCHEMA, [name], [first_doc[0]], [last_doc_id], [num_tokens]
        )


def _write_file(
    stream: BinaryIO, documents: Iterator[tuple[int, bytes]], bits: int
) -> tuple[int, int]:
    """Write documents until the input is exhausted or the file is full. Return the last ``doc_id`` and token count."""
    offsets = [0]
    checksums = []
    doc_ids = []
    starts = [0]
    buffer = bytearray()
    block_bytes = BLOCK_IDS * ID_TYPE.itemsize

    def flush_blocks(min_bytes: int) -> None:
        while len(buffer) >= min_bytes:
            packed = pack_bits(np.frombuffer(buffer[:block_bytes], "<u4"), bits)
            del buffer[:block_bytes]
            stream.write(packed)
            offsets.append(offsets[-1] + len(packed))
            checksums.append(zlib.crc32(packed))

    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        starts.append(starts[-1] + len(ids) // ID_TYPE.itemsize)
        buffer.extend(ids)
        flush_blocks(min_bytes=block_bytes)
        if starts[-1] >= FILE_IDS or len(doc_ids) == FILE_DOCUMENTS:
            break
    flush_blocks(min_bytes=1)
    stream.write(np.array([*offsets, *checksums, *doc_ids, *starts], "<i8").tobytes())
    stream.write(_FOOTER.pack(bits, BLOCK_IDS, len(checksums), len(doc_ids), _MAGIC))
    return doc_ids[-1], starts[-1]
