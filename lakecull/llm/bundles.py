"""Aggregate small integer records through Spark's shuffle, packing many records into each row.

With one Spark row per record, an operator that emits a record per word would shuffle several times the corpus size.
Instead, each task pre-aggregates its records and sends one compressed bundle to each shard, using five to nine bytes
per record.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lakecull.llm.arrays import narrowed, find_runs, assign_hash_partitions
from lakecull.llm.tasks import get_stage_cache, make_record_batch

# Equal-length columns of unsigned 64-bit integers.
Records = Sequence[np.ndarray]

BUNDLE_SCHEMA = pa.schema([("shard", pa.int32()), ("bundle", pa.binary())])


@dataclass(frozen=True)
class Sharding:
    """Hash partitioning into ``shards`` shards. Records with the same ``key``, a 64-bit hash, go to the same shard.

    ``combine`` pre-aggregates records before every shuffle; compression is best if it sorts them by the first column.
    Each task writes to at most ``fan_out`` shards to keep bundles large, so more shards require more shuffles, as in a
    tree aggregation. Each shard gets its own task, up to the larger of ``fan_out`` and ``spark.sql.shuffle.partitions``.
    Above that limit, each task processes several shards sequentially, so a huge corpus does not create millions of tasks.
    """

    shards: int
    key: Callable[[Records], np.ndarray]
    combine: Callable[[Records], Records]
    fan_out: int = 1024

    @property
    def strides(self) -> list[int]:
        """The number of adjacent shards still grouped together in each shuffle round."""
        num_shuffles = max(1, math.ceil(math.log(self.shards, self.fan_out)))
        branching_factor = math.ceil(self.shards ** (1 / num_shuffles))
        return [branching_factor**level for level in reversed(range(num_shuffles))]

    def bundles(self, records: Records) -> tuple[list[int], list[bytes]]:
        """Pack records into bundles and return the ``BUNDLE_SCHEMA`` columns. Must be called inside a Spark task."""
        return self._deal(self.strides[0], TaskContext.get().partitionId(), records)

    def reduce(
        self,
        bundles_df: DataFrame,
        reducer: Callable[[int, Records], Sequence[Any]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Call ``reducer`` with the id and records of each non-empty shard. It must return the output columns."""
        for stride in self.strides[1:]:
            bundles_df = self._gather(
                bundles_df, partial(self._deal, stride), BUNDLE_SCHEMA
            )
        return self._gather(bundles_df, reducer, schema)

    def _deal(
        self, stride: int, source_id: int, records: Records
    ) -> tuple[list[int], list[bytes]]:
        records = self.combine(records)
        base_shards = (
            assign_hash_partitions(self.key(records), self.shards) // stride * stride
        )
        order = np.argsort(narrowed(base_shards), kind="stable")
        shard_ids = []
        bundles = []
        compressor = zstandard.ZstdCompressor(level=1)
        for start, length in zip(*find_runs(base_shards[order])):
            indices, base_shard = order[start : start + length], int(
                base_shards[order[start]]
            )
            shard_ids.append(
                base_shard + source_id % min(stride, self.shards - base_shard)
            )
            bundles.append(
                _pack([column.take(indices) for column in records], compressor)
            )
        return shard_ids, bundles

    def _gather(
        self,
        bundles_df: DataFrame,
        reducer: Callable[[int, Records], Sequence[Any]],
        schema: pa.Schema,
    ) -> DataFrame:
        def reduce_shard(table: pa.Table) -> pa.Table:
            get_stage_cache()
            shard_id = table["shard"][0].as_py()
            bundles = (bundle.as_py() for bundle in table["bundle"])
            return pa.Table.from_batches(
                [make_record_batch(schema, *reducer(shard_id, _unpack_all(bundles)))]
            )

        max_tasks = max(
            self.fan_out,
            int(bundles_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        by_shard = bundles_df.repartitionById(
            min(self.shards, max_tasks), "shard"
        ).groupBy("shard")
        return by_shard.applyInArrow(reduce_shard, from_arrow_schema(schema))


def _pack(records: Records, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode the first column, then compress the records, entropy-coding each column's byte planes separately."""
    columns = [np.diff(records[0], prepend=np.uint64(0)), *records[1:]]
    widths = [max(1, (int(column.max()).bit_length() + 7) // 8) for column in columns]
    stream = compressor.compressobj(size=len(columns[0]) * sum(widths))
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            parts += stream.compress(plane.tobytes()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def _unpack_all(bundles: Iterable[bytes]) -> Records:
    decompressor = zstandard.ZstdDecompressor()
    unpacked = []
    for bundle in bundles:
        widths = list(bundle[1 : 1 + bundle[0]])
        planes = np.frombuffer(
            decompressor.decompress(bundle[1 + len(widths) :]), np.uint8
        ).reshape(sum(widths), -1)
        unpacked.append((widths, planes))
    records = np.zeros(
        (len(widths), sum(planes.shape[1] for _, planes in unpacked)), np.uint64
    )
    record_bytes = records.view(np.uint8).reshape(len(records), -1, 8)
    start = 0
    for widths, planes in unpacked:
        row_slice = slice(start, start + planes.shape[1])
        plane_positions = (
            (column, byte)
            for column, width in enumerate(widths)
            for byte in range(width)
        )
        for (column, byte), plane in zip(plane_positions, planes):
            record_bytes[column, row_slice, byte] = plane
        np.cumsum(records[0, row_slice], out=records[0, row_slice])
        start = row_slice.stop
    return list(records)
