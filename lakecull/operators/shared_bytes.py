"""Find full or partial copies of source blobs in other blobs, even when the bytes are shifted or chunked differently.

Every sliding window of the minimum match length has an anchor: the minimum hash of its half-length n-grams. Adjacent
windows usually share an anchor, so a blob splits into segments whose boundaries depend only on its bytes
(content-defined chunking by minimizers; Schleimer et al., 2003). Equal windows have equal anchors, which makes the
search exact:

- a segment whose anchor appears in no source blob cannot match, and is filtered out as it is read;
- a segment whose digest is in the index of source segments matches in full;
- windows are compared only when different segments share an anchor, and only once per distinct segment.

No task holds an entire blob, and blobs that share a segment are never joined pairwise.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import mark_members, semi_join
from lakecull.operators.keys import Keys
from lakecull.operators.lookup import lookup
from lakecull.shipping import ship_library
from lakecull.workspace import new_scratch_path, scratch_scope

BLOCK_BYTES = 16 * 1024

# A blob's chunks are sorted in buckets of 2**10 chunk numbers, and anchors are computed in batches of 128 blocks.
_STRETCH_BITS, _ANCHORED_AT_ONCE = 10, 128
# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def find_shared_bytes(
    chunks: DataFrame, source_ids: Keys, shortest: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find blobs outside ``source_ids`` that equal a source blob or share ``shortest`` consecutive bytes with one.

    ``chunks`` has three columns: content id, chunk number and bytes. A blob is the concatenation of its distinct
    chunks in ascending number order, with null numbers last and ties broken by bytes. Null and empty chunks are
    ignored.

    The result has one row per ``content_id`` with its size (``content_bytes``), the number of bytes covered by any
    match (``shared_bytes``), the lowest matching source id (``first_source``), and ``is_full_copy``. It contains no
    raw bytes, and intermediate results that do are deleted.
    """
    if shortest < 1:
        raise ValueError("a match must be at least one byte long")
    spark = chunks.sparkSession
    result_path = new_scratch_path(spark, "shared-bytes")
    with scratch_scope(spark):
        rechunked = _blocks(
            chunks.toDF("content_id", "number", "bytes"), block_bytes, shortest - 1
        )
        blocks = mark_members(
            freeze(rechunked).rows, "content_id", source_ids, "is_sought"
        )
        summaries, matches = run_concurrently(
            spark,
            partial(_summarize_contents, blocks, block_bytes),
            partial(_matches, blocks, shortest),
        )
        result_df = summaries.join(
            matches.hint("merge"), "content_id", "left"
        ).selectExpr(
            "content_id",
            "content_bytes",
            "if(original IS NULL, covered, content_bytes) AS shared_bytes",
            "least(original, source) AS first_source",
            "original IS NOT NULL AS is_full_copy",
        )
        return freeze(result_df.where("first_source IS NOT NULL"), result_path).rows


def find_anchored_segments(blocks: pa.Array, shortest: int) -> pa.Array:
    """Return, per block, the ``anchor``, ``start`` and ``size`` of each run of windows with the same anchor."""
    buffers = blocks.to_pylist()
    block_ends = np.cumsum([len(buffer) for buffer in buffers])
    byte_values = np.frombuffer(b"".join(buffers), np.uint8).astype(np.uint64)
    ngram_size = (shortest + 1) // 2
    anchors = _rolling_reduce(
        _rolling_reduce(byte_values, ngram_size, _hash_pairs),
        shortest - ngram_size + 1,
        np.minimum,
    )

    block_ids = np.repeat(np.arange(len(buffers)), np.diff(block_ends, prepend=0))[
        : len(anchors)
    ]
    windows = np.flatnonzero(
        np.arange(len(anchors)) + shortest <= block_ends[block_ids]
    )
    anchors = anchors[windows]
    block_ids = block_ids[windows]
    is_run_start = np.ones(len(windows), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (block_ids[1:] != block_ids[:-1])
    run_starts = np.flatnonzero(is_run_start)
    segment_starts = (
        windows[run_starts] - np.append(0, block_ends)[block_ids[run_starts]]
    )
    fields = (
        anchors[run_starts].view(np.int64),
        segment_starts,
        np.diff(run_starts, append=len(windows)) + shortest - 1,
    )
    offsets = np.searchsorted(block_ids[run_starts], np.arange(len(buffers) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["anchor", "start", "size"])
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while step := min(span, width - span):
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * _HASH_MULTIPLIERS[0] + right + 1) * _HASH_MULTIPLIERS[1]
    return mixed ^ (mixed >> 29)


def _blocks(chunks: DataFrame, size: int, overlap: int) -> DataFrame:
    """Rechunk each blob into blocks of up to ``size + overlap`` bytes, with a ``base`` offset every ``size`` bytes."""
    bucket = F.expr(f"coalesce(shiftright(bigint(number), {_STRETCH_BITS}), {2**62}L)")
    valid_chunks = (
        chunks.where("content_id IS NOT NULL AND length(bytes) > 0")
        .distinct()
        .withColumn("stretch", bucket)
    )
    bucket_sizes = valid_chunks.groupBy("content_id", "stretch").agg(
        F.sum(F.length("bytes")).alias("size")
    )
    bucket_offsets = bucket_sizes.withColumn(
        "size",
        F.expr("sum(size) OVER (PARTITION BY content_id ORDER BY stretch) - size"),
    )
    window_spec = "PARTITION BY content_id, stretch ORDER BY number, bytes ROWS UNBOUNDED PRECEDING"
    chunks_with_offsets = (
        valid_chunks.join(bucket_offsets.hint("merge"), ["content_id", "stretch"])
        .selectExpr(
            "content_id",
            "bytes",
            f"size + sum(length(bytes)) OVER ({window_spec}) AS stop",
        )
        .selectExpr("*", "stop - length(bytes) AS start")
    )
    block_range_expr = (
        f"sequence(greatest(start - {overlap}, 0) div {size}, (stop - 1) div {size})"
    )
    slice_expr = f"substring(bytes, int(skipped + 1), int(base + {size + overlap} - start - skipped))"
    block_parts = (
        chunks_with_offsets.selectExpr("*", f"explode({block_range_expr}) AS n")
        .selectExpr(
            "*", f"n * {size} AS base", f"greatest(n * {size} - start, 0) AS skipped"
        )
        .withColumn("bytes", F.expr(slice_expr))
    )
    concat_expr = "aggregate(sort_array(collect_list(struct(start, bytes))), X'', (done, part) -> done || part.bytes)"
    return block_parts.groupBy("content_id", "base").agg(
        F.expr(concat_expr).alias("bytes")
    )


def _summarize_contents(blocks: DataFrame, size: int) -> DataFrame:
    """Return each non-source blob's ``content_bytes``, and the lowest id of an identical source as ``original``."""
    hashed_blocks = blocks.withColumn(
        "digest", F.expr("sha2(binary(base || ':') || bytes, 256)")
    )
    xor_exprs = (
        f"bit_xor(bigint(conv(substring(digest, {1 + 15 * i}, 15), 16, 10)))"
        for i in range(4)
    )
    summaries = freeze(
        hashed_blocks.groupBy("content_id", "is_sought").agg(
            F.expr(f"sum(least(length(bytes), {size})) AS content_bytes"),
            F.expr(
                f"concat_ws(':', {', '.join(f'hex({expr})' for expr in xor_exprs)}) AS digest"
            ),
        )
    ).rows
    source_digests = (
        summaries.where("is_sought")
        .groupBy("digest")
        .agg(F.min("content_id").alias("original"))
    )
    return lookup(summaries.where("NOT is_sought"), freeze(source_digests), "digest")


def _explode_segments(blocks: DataFrame, shortest: int) -> DataFrame:
    def segment_batch(batch: pa.Array) -> pa.Array:
        sub_batches = (
            batch.slice(offset, _ANCHORED_AT_ONCE)
            for offset in range(0, len(batch), _ANCHORED_AT_ONCE)
        )
        return pa.concat_arrays(
            [find_anchored_segments(sub_batch, shortest) for sub_batch in sub_batches]
        )

    ship_library(blocks.sparkSession)
    segment_udf = F.arrow_udf(
        segment_batch, "array<struct<anchor: bigint, start: bigint, size: bigint>>"
    ).asNondeterministic()
    return (
        blocks.withColumn("segments", segment_udf("bytes"))
        .selectExpr("content_id", "base", "bytes", "inline(segments)")
        .withColumn("bytes", F.expr("substring(bytes, int(start + 1), int(size))"))
        .selectExpr("content_id", "anchor", "base + start AS base", "bytes")
    )


def _matches(blocks: DataFrame, shortest: int) -> DataFrame:
    """Return the ``covered`` byte count and lowest ``source`` id for each non-source blob with a matching window."""
    source_segments = _explode_segments(blocks.where("is_sought"), shortest).groupBy(
        "anchor", "bytes"
    )
    index = freeze(source_segments.agg(F.min("content_id").alias("source"))).rows
    anchor_matches = semi_join(
        _explode_segments(blocks.where("NOT is_sought"), shortest),
        "anchor",
        index.select("anchor"),
    )
    candidates = freeze(anchor_matches).rows
    candidate_digests = candidates.selectExpr(
        "content_id", "base", "unhex(sha2(bytes, 256)) AS digest"
    )
    matched_segments = lookup(
        candidate_digests,
        _find_matching_spans(index, candidates, shortest),
        "digest",
        "inner",
    )
    spans = matched_segments.selectExpr("*", "inline(spans)")
    # Track matched positions in a bitmap of 64-bit words so that overlapping matches are counted only once.
    words = spans.selectExpr(
        "*",
        "explode(sequence((base + start) div 64, (base + stop - 1) div 64)) AS word",
    )
    left_shift = "greatest(base + start - 64 * word, 0)"
    right_shift = "greatest(64 * (word + 1) - base - stop, 0)"
    bits = F.expr(
        f"bit_or(shiftleft(-1L, int({left_shift})) & shiftrightunsigned(-1L, int({right_shift}))) AS bits"
    )
    min_source = F.min("source").alias("source")
    bitmaps = words.groupBy("content_id", "word").agg(bits, min_source)
    return bitmaps.groupBy("content_id").agg(
        F.sum(F.bit_count("bits")).alias("covered"), min_source
    )


def _find_matching_spans(
    index: DataFrame, candidates: DataFrame, shortest: int
) -> Materialized:
    """Return the matched ``spans`` and lowest ``source`` id for each matching candidate segment, by ``digest``."""
    combined = index.unionByName(
        candidates.selectExpr("anchor", "bytes", "true AS suspect"),
        allowMissingColumns=True,
    )
    merged = combined.groupBy("anchor", "bytes").agg(
        F.expr("min(source) AS source"), F.expr("any(suspect) AS suspect")
    )
    segments = freeze(merged.withColumn("digest", F.unhex(F.sha2("bytes", 256)))).rows
    anchor_flags = segments.groupBy("anchor").agg(
        F.expr("count(*) > 1 AND any(suspect) AS contested")
    )
    windows = (
        semi_join(segments, "anchor", anchor_flags.where("contested").select("anchor"))
        .selectExpr("*", f"explode(sequence(0, length(bytes) - {shortest})) AS start")
        .withColumn("bytes", F.expr(f"substring(bytes, start + 1, {shortest})"))
    )
    min_source = F.min("source").alias("source")
    source_windows = freeze(
        windows.where("source IS NOT NULL").groupBy("bytes").agg(min_source)
    )
    partial_matches = lookup(
        windows.where("suspect").select("digest", "start", "bytes"),
        source_windows,
        "bytes",
        "inner",
    )
    full_matches = segments.where("suspect AND source IS NOT NULL")
    spans = union_all(
        [
            partial_matches.selectExpr(
                "digest", "source", "start", f"start + {shortest} AS stop"
            ),
            full_matches.selectExpr(
                "digest", "source", "0 AS start", "length(bytes) AS stop"
            ),
        ]
    )
    return freeze(
        spans.groupBy("digest").agg(
            F.collect_list(F.struct("start", "stop")).alias("spans"), min_source
        )
    )
