"""Snapshots of tables bucketed by key, so that key sets of any size can be joined without shuffling the tables.

Only the keys are shuffled, to match the table's buckets. Joins preserve the bucketing, so the result can be joined
again or written as the next snapshot, and table rows are never shuffled after the first write.

Each bucket is read by one task. Rows with null or hot keys would cause skew, so they are stored separately in
unbucketed files. Hot keys are few and known in advance, which bounds the broadcast needed to join those rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from lakecull.concurrency import LazyCache, run_concurrently
from lakecull.errors import SchemaError
from lakecull.functions.columns import as_column, quoted
from lakecull.operators.frozen import Materialized
from lakecull.operators.keys import KEY, Keys, freeze_keys
from lakecull.operators.lookup import MAX_HASH_JOIN_BYTES, find_hot_keys
from lakecull.sources.files import FileSystem, join_path
from lakecull.sources.snapshot import MetadataRecord, Snapshot
from lakecull.sources.tables import Tables

ROWS_PER_BUCKET = 4 * 1024**2
# The largest power of two that Spark allows by default.
MAX_BUCKETS = 65_536

_BUCKETS, _OVERFLOW = "buckets", "overflow"
_SIDE_KEY = "_bucket_key"
_MEMBER = "_bucket_member"


@dataclass(frozen=True)
class BucketedTable:
    """A table split into rows bucketed by ``column`` (``dealt``) and ``overflow`` rows with null or ``hot`` keys."""

    dealt: DataFrame
    overflow: DataFrame
    column: str
    buckets: int
    hot: Sequence[int | str]

    @classmethod
    def of(
        cls, df: DataFrame, column: str, buckets: int | None = None
    ) -> BucketedTable:
        """Bucket rows by an integer or string column. Defaults to one bucket per core or per few million rows."""
        key, row_count = as_column(column), df.count()
        if not isinstance(_type_of(df, column), (IntegralType, StringType)):
            raise SchemaError(
                f"buckets need an integer or text column, and {column} is neither"
            )
        target_buckets = max(
            row_count / ROWS_PER_BUCKET, df.sparkSession.sparkContext.defaultParallelism
        )
        buckets = buckets or min(2 ** math.ceil(math.log2(target_buckets)), MAX_BUCKETS)
        hot_keys = find_hot_keys(df, key, row_count // buckets // 2 + 1)
        is_overflow = key.isNull() | key.isin(hot_keys)
        return cls(
            df.where(~is_overflow).repartition(buckets, key),
            df.where(is_overflow),
            column,
            buckets,
            hot_keys,
        )

    @property
    def rows(self) -> DataFrame:
        """The union of the bucketed and overflow rows."""
        return self.dealt.unionByName(self.overflow)

    def semi_join(self, keys: Keys | BucketedTable) -> BucketedTable:
        """Return the rows whose bucket key appears in a key set or in another table's bucket column."""
        return (
            self._members(keys, True)
            if isinstance(keys, BucketedTable)
            else self.lookup(freeze_keys(keys), "semi")
        )

    def anti_join(self, keys: Keys | BucketedTable) -> BucketedTable:
        """Return the rows that ``semi_join`` excludes, including all rows with a null bucket key."""
        return (
            self._members(keys, False)
            if isinstance(keys, BucketedTable)
            else self.lookup(freeze_keys(keys), "anti")
        )

    def mark_members(self, other: BucketedTable, output_col: str) -> BucketedTable:
        """Add a flag for whether each row's key exists in ``other``. Duplicate keys there do not multiply rows.

        If the bucket counts and key types match, neither side is shuffled. Otherwise only the other table's distinct
        keys are shuffled. Only the two tables' hot keys are collected to the driver.
        """
        left_type = _type_of(self.dealt, self.column)
        right_type = _type_of(other.dealt, other.column)
        if isinstance(left_type, StringType) != isinstance(right_type, StringType):
            raise SchemaError(f"only one of {self.column} and {other.column} is text")
        left_key = as_column(self.column)
        right_key = as_column(other.column)
        right_key = (
            right_key if left_type == right_type else right_key.try_cast(left_type)
        )
        hot_keys_df = (
            other.rows.select(right_key.alias(KEY))
            .where(F.col(KEY).isin([*self.hot, *other.hot]))
            .distinct()
        )
        is_hot_member = left_key.isin(
            [key for (key,) in hot_keys_df.collect()]
        ).eqNullSafe(True)

        keys_df = other.dealt.select(right_key.alias(_SIDE_KEY)).distinct()
        if (other.buckets, right_type) != (self.buckets, left_type):
            keys_df = keys_df.repartition(self.buckets, _SIDE_KEY)
        joined_df = self.dealt.join(
            keys_df.hint("merge"), left_key == F.col(_SIDE_KEY), "left"
        )
        bucketed_df = joined_df.withColumn(
            output_col, F.col(_SIDE_KEY).isNotNull() | is_hot_member
        ).drop(_SIDE_KEY)
        return replace(
            self,
            dealt=bucketed_df,
            overflow=self.overflow.withColumn(output_col, is_hot_member),
        )

    def lookup(self, lookup_table: Materialized, how: str = "left") -> BucketedTable:
        """Join to a lookup table that has one row per ``key``."""
        # Cast the lookup key: casting the bucket column would change its hash and force a shuffle of the table.
        key = F.col(KEY).try_cast(_type_of(self.dealt, self.column))
        lookup_df = lookup_table.rows.withColumn(_SIDE_KEY, key).drop(KEY)
        join_condition = as_column(self.column) == F.col(_SIDE_KEY)
        strategy = (
            "shuffle_hash"
            if lookup_table.size <= self.buckets * MAX_HASH_JOIN_BYTES
            else "merge"
        )
        bucketed_df = self.dealt.join(
            lookup_df.repartition(self.buckets, _SIDE_KEY).hint(strategy),
            join_condition,
            how,
        )
        overflow_df = self.overflow.join(
            F.broadcast(lookup_df.where(F.col(_SIDE_KEY).isin(list(self.hot)))),
            join_condition,
            how,
        )
        return replace(
            self,
            dealt=bucketed_df.drop(_SIDE_KEY),
            overflow=overflow_df.drop(_SIDE_KEY),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> BucketedTable:
        """Apply a function that filters rows or modifies columns other than the bucket column."""
        return replace(self, dealt=func(self.dealt), overflow=func(self.overflow))

    def write(self, folder: str) -> MetadataRecord:
        """Write the table to a new folder and return the metadata record a snapshot needs to read it."""
        spark = self.dealt.sparkSession
        column = self.column
        writer = self.dealt.write.bucketBy(self.buckets, column).sortBy(column)
        with _temp_external_table(spark) as name:
            write_buckets = partial(
                writer.saveAsTable, name, "parquet", path=_bucket_path(spark, folder)
            )
            run_concurrently(
                spark,
                write_buckets,
                partial(self.overflow.write.parquet, join_path(folder, _OVERFLOW)),
            )
        layout = {"column": column, "buckets": self.buckets, "hot": self.hot}
        return {
            "schema": self.rows.schema.jsonValue(),
            "nested": True,
            "layout": layout,
        }

    def _members(self, other: BucketedTable, keep_matches: bool) -> BucketedTable:
        flagged_table = self.mark_members(other, _MEMBER)
        return flagged_table.transform(
            lambda df: df.where(F.col(_MEMBER) == keep_matches).drop(_MEMBER)
        )


def write_bucketed(
    tables: Mapping[str, DataFrame],
    destination: str,
    bucket_columns: Mapping[str, str] | None = None,
    buckets: int | None = None,
) -> Mapping[str, BucketedTable]:
    """Write a snapshot with each table bucketed by its entry in ``bucket_columns``, defaulting to its id column.

    This shuffles each table once. The result can also be read as a regular snapshot.
    """
    tables = Tables.of(tables)

    def bucket_table(name: str) -> BucketedTable:
        return BucketedTable.of(
            tables[name],
            (bucket_columns or {}).get(name) or tables.id_column(name),
            buckets,
        )

    return publish_bucketed(
        Snapshot.begin(tables.spark, destination, tables.folders()),
        tables,
        bucket_table,
    )


def publish_bucketed(
    snapshot: Snapshot,
    table_names: Iterable[str],
    build_table: Callable[[str], BucketedTable],
) -> Mapping[str, BucketedTable]:
    """Write any of the named tables missing from the snapshot, mark it complete, and read the tables back."""
    snapshot.publish_with(
        table_names, lambda name, folder: build_table(name).write(folder)
    )
    return read_bucketed(snapshot.spark, snapshot.folder)


def read_bucketed(spark: SparkSession, folder: str) -> Mapping[str, BucketedTable]:
    """The tables of a finished snapshot that are stored in buckets. Any session can open them."""

    def read_table(record: MetadataRecord) -> BucketedTable:
        schema = StructType.fromJson(record["schema"]).toNullable()
        layout = record["layout"]
        table_path = join_path(folder, record["folder"])
        with _temp_external_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({quoted(layout['column'])}) INTO {layout['buckets']:d} BUCKETS LOCATION :folder",
                {"folder": _bucket_path(spark, table_path)},
            )
            bucketed_df = spark.table(name)
        return BucketedTable(
            bucketed_df,
            spark.read.schema(schema).parquet(join_path(table_path, _OVERFLOW)),
            **layout,
        )

    records = Snapshot(spark, folder).records()
    return LazyCache(
        spark,
        {
            name: partial(read_table, record)
            for name, record in records.items()
            if "layout" in record
        },
    )


def _type_of(df: DataFrame, column: str) -> DataType:
    return df.select(as_column(column)).schema[0].dataType


def _bucket_path(spark: SparkSession, table_path: str) -> str:
    return FileSystem(spark, table_path).qualified(join_path(table_path, _BUCKETS))


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it preserves its files.
    """
    name = f"lakecull_buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
