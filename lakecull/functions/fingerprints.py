"""Fingerprints for comparing values without shuffling long strings and blobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType

from lakecull.functions.columns import as_column

_DIGEST_BYTES = 32


def fingerprint(value: Column, data_type: DataType) -> Column:
    """Return a grouping key that is equal for two rows if and only if their values are equal.

    Long strings and binary values are hashed with SHA-256. Maps, which Spark cannot compare, become sorted entries.
    """
    if isinstance(data_type, (StringType, BinaryType)):
        data = value.cast("binary")
        return F.when(F.length(data) < _DIGEST_BYTES, data).otherwise(
            F.unhex(F.sha2(data, 256))
        )
    return _normalize_maps(value, data_type)


def _normalize_maps(value: Column, data_type: DataType) -> Column:
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        normalized_map = F.transform_values(
            value, lambda _, item: _normalize_maps(item, data_type.valueType)
        )
        return F.sort_array(F.map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _normalize_maps(item, data_type.elementType)
        )
    fields = [
        _normalize_maps(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def fingerprint_columns(df: DataFrame, key: str) -> dict[str, Column]:
    """Return the fingerprint of each non-key column, keyed by lowercase column name."""
    return {
        field.name.lower(): fingerprint(as_column(field.name), field.dataType)
        for field in df.schema
        if field.name.lower() != key.lower()
    }
