"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.functions.columns import quoted
from lakecull.operators.frozen import Materialized, freeze

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SHUFFLE_CLEANUP_LOCK = Lock()
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).where("doc_id IS NOT NULL")


def compute_shard_count(documents: DataFrame, text_bytes_per_shard: int) -> int:
    """Return the shard count for ``text_bytes_per_shard``, at least the default parallelism. Scans all texts once."""
    total_bytes = (
        documents.selectExpr("sum(octet_length(string(text)))").first()[0] or 0
    )
    return max(
        math.ceil(total_bytes / text_bytes_per_shard),
        documents.sparkSession.sparkContext.defaultParallelism,
    )


def materialize_with_cleanup(df: DataFrame, **measures: Column) -> Materialized:
    """Materialize a DataFrame and release its shuffle files immediately instead of waiting for garbage collection."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return freeze(df, **measures)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The setting is session-wide, so only the last thread to exit restores it."""
    with _SHUFFLE_CLEANUP_LOCK:
        ref_count, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _SHUFFLE_CLEANUP_LOCK:
            ref_count, original_value = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unnest_columns(nested_df: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the input columns from ``row``. Each output replaces the column of the same name or is appended."""
    input_columns = {
        name.lower(): F.col(f"row.{quoted(name)}").alias(name)
        for name in nested_df.schema["row"].dataType.names
    }
    return nested_df.select(
        *(
            input_columns | {name: value.alias(name) for name, value in outputs.items()}
        ).values()
    )
