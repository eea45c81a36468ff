"""Helpers to create and union DataFrames and conform them to a schema."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecull.errors import SchemaError
from lakecull.functions.columns import as_column
from lakecull.sources.tables import Schema, to_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, reading it needs no Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def sum_by(key_columns: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column by key across the DataFrames, defaulting to 0 when there are no values.

    Uses a single shuffle with partial aggregation instead of a chain of outer joins. Pass a DataFrame with only the
    key columns to ensure that its keys appear in the result.
    """
    combined_df = dfs[0]
    for df in dfs[1:]:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    value_columns = [name for name in combined_df.columns if name not in key_columns]
    return combined_df.groupBy(*key_columns).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in value_columns)
    )


def project_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping`` (old name to new name)."""
    return df.select(
        *(
            as_column(old_name).alias(new_name)
            for old_name, new_name in column_mapping.items()
        )
    )


def create_staging_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema).limit(0)


def fill_defaults(
    df: DataFrame,
    schema: Schema | StructType,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Conform a DataFrame to a schema. Missing columns get their default or null; existing nulls are preserved."""
    column_types = (
        {field.name: field.dataType for field in schema}
        if isinstance(schema, StructType)
        else schema
    )
    input_columns = {name.lower() for name in df.columns}
    unknown_columns = input_columns - {name.lower() for name in column_types}
    if unknown_columns:
        raise SchemaError(
            f"columns {sorted(unknown_columns)} are not among {list(column_types)}"
        )
    defaults = defaults or {}
    exprs = {
        name: (
            as_column(name)
            if name.lower() in input_columns
            else F.lit(defaults.get(name))
        )
        for name in column_types
    }
    return df.select(
        *(expr.cast(column_types[name]).alias(name) for name, expr in exprs.items())
    )


def insert_select(
    target_df: DataFrame,
    source_df: DataFrame,
    columns: Sequence[str],
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return ``target_df`` with ``source_df`` appended, mapped to ``columns`` by position. Duplicates are kept."""
    return target_df.unionByName(
        fill_defaults(source_df.toDF(*columns), target_df.schema, defaults)
    )
