"""Run Python functions on executors over size-limited Arrow batches.

Spark reuses Python workers. A worker retains its caches and freed memory for reuse by tasks of the same stage, and
releases both when it starts another stage. Its peak memory is therefore the maximum across stages rather than the sum.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakecull.llm.arrays import lengths_to_offsets
from lakecull.llm.tables import unnest_columns, nest_columns
from lakecull.shipping import ship_library

# Bytes of text per slice; processing one needs about 100 MB of arrays. A longer text gets its own slice.
SLICE_BYTES = 3 * 1024**2
# Spark includes the row that exceeds the limit in the Arrow batch, so leave headroom in the slice for that row.
BATCH_BYTES = SLICE_BYTES - 256 * 1024
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Cap on the task count. With more groups than this, a task processes several size-limited groups.
MAX_TASKS = 65_536

# Takes a slice of texts and the matching rows of any extra columns; returns one sequence per output column.
TextFunction = Callable[..., Sequence[Any]]

# Worker-local cache keyed by stage id. Holds only the current stage.
_kept: dict[int, dict[Any, Any]] = {}


def get_stage_cache() -> dict[Any, Any]:
    """Return the current stage's cache, releasing any memory left by the previous stage to the operating system."""
    if (stage_id := TaskContext.get().stageId()) not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(0)
    return _kept.setdefault(stage_id, {})


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one slice for the rest of the session, unless a limit is already configured.

    The default allows 64 MB per batch. The executor holds multiple off-heap copies, and the Python worker another.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def make_record_batch(schema: pa.Schema, *columns: Any) -> pa.RecordBatch:
    """Build a record batch from one list or array per column."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def iter_text_slices(
    texts: pa.Array, *extra_columns: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[Any, ...]]:
    """Yield size-limited slices: the texts as UTF-8 bytes (null becomes empty), followed by the extra columns."""
    texts = texts.cast(pa.large_binary())
    offsets, start = (
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()),
        0,
    )
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield [text or b"" for text in texts[start:stop].to_pylist()], *(
            column[start:stop] for column in extra_columns
        )
        start = stop


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Any, ...]]:
    """Yield rows as tuples, converting them in small chunks. Suited to large rows that hold a whole text or set."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply a function to the batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(partial(_run_in_stage, function), from_arrow_schema(schema))


def _run_in_stage(
    function: Callable[[Iterator[Any]], Iterable[Any]], batches: Iterator[Any]
) -> Iterator[Any]:
    get_stage_cache()
    yield from function(batches)


def map_texts(
    df: DataFrame, function: TextFunction, schema: pa.Schema, *extra_columns: str
) -> DataFrame:
    """Apply a function to each slice of the ``text`` column, producing any number of output rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in iter_text_slices(*batch.columns):
                yield make_record_batch(schema, *function(*columns))

    return map_batches(
        df.select(F.col("text").cast("string"), *extra_columns),
        process_partition,
        schema,
    )


def text_udf(
    spark: SparkSession, function: TextFunction, schema: pa.Schema
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and any extra columns and returns one struct per row."""

    def apply(*inputs: pa.Array) -> pa.Array:
        get_stage_cache()
        batches = [
            make_record_batch(schema, *function(*columns))
            for columns in iter_text_slices(*inputs)
        ]
        return pa.concat_batches(batches).to_struct_array()

    ship_library(spark)
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, from_arrow_schema(schema)).asNondeterministic()


def add_text_columns(
    documents: DataFrame, function: TextFunction, schema: pa.Schema
) -> DataFrame:
    """Add columns computed from ``text``, overwriting existing columns of the same names."""
    computed = text_udf(documents.sparkSession, function, schema)(
        F.col("text").cast("string")
    )
    return unnest_columns(
        nest_columns(documents, computed=computed),
        **{name: F.col("computed")[name] for name in schema.names},
    )


def map_groups(
    df: DataFrame,
    function: Callable[[Iterator[tuple[Any, ...]]], Iterable[tuple[Any, ...]]],
    schema: pa.Schema,
    *order_by: str | Column,
    groups: int | None = None,
) -> DataFrame:
    """Group by the first column and stream each group's rows, sorted and without the key, to a function.

    Unlike ``applyInArrow``, this avoids holding a group in memory and the overhead of an Arrow stream per group. If the
    number of ``groups`` is known, it sets the partition count so that the work per task does not grow with the input.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, group in groupby(rows_of(batches), itemgetter(0)):
            for result in function(row[1:] for row in group):
                buffer.append(result)
                if len(buffer) == 1024:
                    yield make_record_batch(schema, *zip(*buffer))
                    buffer.clear()
        if buffer:
            yield make_record_batch(schema, *zip(*buffer))

    key = df.columns[0]
    partitioned_df = (
        df.repartition(min(groups, MAX_TASKS), key) if groups else df.repartition(key)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(key, *order_by), process_partition, schema
    )
