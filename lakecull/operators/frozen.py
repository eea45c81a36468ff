"""Materialize intermediate results to shared storage, collecting metrics during the write.

Materializing a result fixes its content, truncates its lineage, protects it from executor loss, and provides the exact
size used to decide whether it can be broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakecull.functions.columns import quoted
from lakecull.workspace import new_scratch_path

_WORD_BYTES = 8
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Parse a size-valued Spark config setting into bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(conf_key).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame with its row count, in-memory size, and any other metrics collected during the write.

    ``packed`` caches the bitmaps built by lookups, keyed by columns, so that each is built only once.
    """

    rows: DataFrame
    count: int
    size: int
    measures: Mapping[str, Any] = field(default_factory=dict)
    packed: dict[tuple[str, ...], Materialized] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def broadcastable(self) -> bool:
        return self.size <= get_broadcast_threshold(self.rows.sparkSession)

    @property
    def as_side(self) -> DataFrame:
        """The DataFrame with a strategy hint for a non-skewed join. Otherwise Spark would choose by compressed size."""
        return F.broadcast(self.rows) if self.broadcastable else self.rows.hint("merge")

    def select(self, *expressions: str) -> Materialized:
        """Apply a projection that renames, drops or adds constant columns, keeping the existing size bound."""
        return replace(self, rows=self.rows.selectExpr(*expressions))

    def where(self, condition: str | Column) -> Materialized:
        """Filter the rows. ``count`` and ``size`` are unchanged and become upper bounds."""
        return replace(self, rows=self.rows.where(condition))

    def distinct(self) -> Materialized:
        """Deduplicate the rows, keeping ``count`` and ``size`` as upper bounds."""
        return replace(self, rows=self.rows.distinct())


def freeze(
    rows: DataFrame, path: str | None = None, **measures: Column
) -> Materialized:
    """Materialize rows to ``path`` (scratch space by default). ``measures`` are aggregates computed in the same pass."""
    spark, schema = rows.sparkSession, rows.schema
    path = path or new_scratch_path(spark, "frozen")
    observation = Observation()
    base_metrics = [
        F.expr("count(*) AS _count"),
        F.expr(f"coalesce(sum({row_size_expr(schema)}), 0) AS _size"),
    ]
    observed_df = rows.observe(
        observation,
        *base_metrics,
        *(expr.alias(name) for name, expr in measures.items()),
    )
    observed_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    metrics = dict(observation.get)
    return Materialized(
        spark.read.schema(schema).parquet(path),
        metrics.pop("_count"),
        metrics.pop("_size"),
        metrics,
    )


def union_materialized(results: Sequence[Materialized]) -> Materialized:
    """Union materialized results with the same columns without rewriting them."""
    combined_df = reduce(DataFrame.unionByName, (result.rows for result in results))
    return Materialized(
        combined_df,
        sum(result.count for result in results),
        sum(result.size for result in results),
    )


def row_size_expr(schema: StructType) -> str:
    """Return SQL for a row's in-memory size in bytes: a header word, one word per column, and variable-length data."""
    terms = [f"{_WORD_BYTES * (len(schema) + 1)}L"]
    for column in schema:
        if not isinstance(column.dataType, _FIXED_WIDTH_TYPES):
            terms.append(
                f"coalesce(octet_length(cast({quoted(column.name)} AS string)), 0)"
            )
    return " + ".join(terms)
