"""Pack tokenized examples into training sequences using vector bin packing (Panigrahy et al., 2011).

Each sequence has three capacity limits: tokens, segments and loss tokens. Sequences are filled greedily, one at a
time. Of the pending chunks that fit, the heuristic picks the one whose demand vector has the largest dot product with
the remaining capacity, so a sequence with little loss capacity left favours long prompts, and vice versa.

Each partition is packed independently, a few thousand chunks at a time, so no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import accumulate, batched, chain, count, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.functions.columns import as_column
from lakecull.llm.tasks import map_batches, make_record_batch, iter_text_slices
from lakecull.llm.tokenizing import (
    ID_TYPE,
    SLICE_BYTES,
    read_tokenizer,
    get_cached_encoder,
)

# A pool of candidate chunks is packed once it reaches either this chunk count or this token count.
POOL_PIECES, POOL_TOKENS = 4096, 4 * 1024**2

_CHUNKS_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (
            "doc_id",
            "start",
            "length",
            "loss_tokens",
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    ]
    + [("ids", pa.binary())]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class TokenChunk(NamedTuple):
    """A contiguous span of an example's token ids. The last ``loss_tokens`` contribute to the training loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    loss_tokens: int
    ids: np.ndarray

    @property
    def length(self) -> int:
        return len(self.ids)

    def cut(
        self, max_tokens: int, max_loss_tokens: int
    ) -> tuple[TokenChunk, TokenChunk]:
        """Split the chunk into the longest prefix within both limits and the remainder."""
        prompt_length = self.length - self.loss_tokens
        length = min(self.length, max_tokens, prompt_length + max_loss_tokens)
        head = self._replace(
            loss_tokens=max(0, length - prompt_length), ids=self.ids[:length]
        )
        tail_loss_tokens = self.loss_tokens - head.loss_tokens
        return head, self._replace(
            start=self.start + length,
            loss_tokens=tail_loss_tokens,
            ids=self.ids[length:],
        )


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_gap: int | None = None,
) -> DataFrame:
    """Tokenize each example and assign its chunks to training sequences.

    An example consists of the optional ``prompt`` column's tokens, which are masked from the loss, followed by the
    ``text`` tokens and ``end_id``, which contribute to it. An example is split only if it exceeds a limit, or to fill
    a gap of more than ``max_gap`` tokens when no whole chunk fits.

    Returns one row per chunk: ``doc_id``, ``start`` within the example, ``length``, ``loss_tokens`` (counted from the
    end), ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian uint32 values.
    Sequence ids are unique but not consecutive. Null texts and prompts are treated as empty. Each row is a separate
    example, even with a null or duplicate id, and other columns are ignored. Packing is deterministic for a given
    partitioning.
    """

    def to_utf8(column: str | None) -> Column:
        return (
            F.coalesce(as_column(column).cast("string"), F.lit("")).cast("binary")
            if column
            else F.lit(b"")
        )

    input_df = examples.select(
        F.concat(to_utf8(prompt), to_utf8("text")).alias("content"),
        F.length(to_utf8(prompt)).alias("prompt_bytes"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
    )
    # Sort so that task retries are deterministic; ordering by hash interleaves the sources within a partition.
    sorted_df = input_df.sortWithinPartitions(
        F.xxhash64("doc_id"), *input_df.columns
    ).withColumn("part", F.spark_partition_id())
    pack = partial(
        _pack_partition, read_tokenizer(tokenizer_file), end_id, limits, max_gap
    )
    return map_batches(sorted_df, pack, _CHUNKS_SCHEMA)


def assemble_sequences(chunks: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``length`` and ``segments`` for attention and loss masks.

    A sequence longer than ``length`` fails the job instead of being truncated. Empty input returns no rows.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "doc_id", "ids"))
    )
    ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    length_error = F.raise_error(
        F.format_string(f"sequence %d has more than {length} ids", "sequence_id")
    )
    ids = F.when(F.col("tokens") <= length, ids).otherwise(length_error)
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            F.rpad(
                ids,
                length * ID_TYPE.itemsize,
                F.lit(np.array(pad_id, ID_TYPE).tobytes()),
            ).alias("ids"),
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias(
                "segments"
            ),
        )
    )


def fill_sequences(
    pool: Sequence[TokenChunk], limits: SequenceLimits, max_gap: int | None = None
) -> Iterator[list[TokenChunk]]:
    """Greedily pack chunks into sequences. Each chunk must be within ``limits``; ties go to the earlier chunk."""
    pool, capacity = list(pool), np.array(astuple(limits), float)
    demands = (
        np.array([(chunk.length, 1, chunk.loss_tokens) for chunk in pool], float)
        .reshape(-1, 3)
        .T.copy()
    )
    # Normalize demands and remaining space by capacity, and weight each dimension by the pool's total demand for it.
    weights = demands.sum(axis=1) / capacity**3
    pending = np.ones(len(pool), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while (
            remaining[0]
            and remaining[1]
            and (
                fits := pending
                & (demands[0] <= remaining[0])
                & (demands[2] <= remaining[2])
            ).any()
        ):
            best_idx = np.argmax(((weights * remaining) @ demands) * fits)
            sequence.append(pool[best_idx])
            remaining -= demands[:, best_idx]
            pending[best_idx] = False
        if (
            max_gap is not None
            and remaining[0] > max_gap
            and remaining.all()
            and pending.any()
        ):
            longest_idx = np.argmax(demands[0] * pending)
            head, pool[longest_idx] = pool[longest_idx].cut(
                int(remaining[0]), int(remaining[2])
            )
            sequence.append(head)
            demands[:, longest_idx] -= head.length, 0, head.loss_tokens
        yield sequence


def _pack_partition(
    definition: str,
    end_id: int,
    limits: SequenceLimits,
    max_gap: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    sequence_ids = count(first_batch["part"][0].as_py() << 32)
    for pool in _pool_chunks(
        _pieces(definition, end_id, limits, chain([first_batch], batches))
    ):
        for sequence_batch in batched(
            zip(fill_sequences(pool, limits, max_gap), sequence_ids), 256
        ):
            yield make_record_batch(
                _CHUNKS_SCHEMA,
                *zip(
                    *chain.from_iterable(starmap(_assign_chunk_offsets, sequence_batch))
                ),
            )


def _assign_chunk_offsets(
    sequence: Sequence[TokenChunk], sequence_id: int
) -> Iterator[tuple]:
    for chunk, offset in zip(
        sequence, accumulate((chunk.length for chunk in sequence), initial=0)
    ):
        yield chunk.doc_id, chunk.start, chunk.length, chunk.loss_tokens, chunk.doc_tokens, sequence_id, offset, chunk.ids.tobytes()


def _pieces(
    definition: str,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[TokenChunk]:
    encoder = get_cached_encoder(definition)
    end_token = np.array([end_id], ID_TYPE)
    slices = (
        columns
        for batch in batches
        for columns in iter_text_slices(*batch.columns, size=SLICE_BYTES)
    )
    for contents, prompt_sizes, doc_ids, _ in slices:
        text_parts = [
            part
            for text, size in zip(contents, prompt_sizes.to_pylist())
            for part in (text[:size], text[size:])
        ]
        for doc_id, (prompt_ids, completion_ids) in zip(
            doc_ids.to_pylist(), batched(encoder.encode(text_parts), 2)
        ):
            ids = np.concatenate([prompt_ids, completion_ids, end_token])
            remainder = TokenChunk(doc_id, len(ids), 0, len(completion_ids) + 1, ids)
            while (
                remainder.length > limits.tokens
                or remainder.loss_tokens > limits.loss_tokens
            ):
                chunk, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
                yield chunk
            yield remainder


def _pool_chunks(chunks: Iterable[TokenChunk]) -> Iterator[list[TokenChunk]]:
    pool, num_tokens = [], 0
    for chunk in chunks:
        pool.append(chunk)
        num_tokens += chunk.length
        if len(pool) == POOL_PIECES or num_tokens >= POOL_TOKENS:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool
