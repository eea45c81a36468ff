"""Run batched DELETE and UPDATE statements against a live SQL database from the executors.

Each batch is committed in the same transaction as its log table entry. Batches that are already logged are skipped,
so every batch is applied exactly once across task retries and job restarts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import closing
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Opens a Python DB-API connection with autocommit disabled. The factory is serialized and sent to the executors.
ConnectionFactory = Callable[[], Any]

LOG_TABLE = "purge_batch_log"


def build_statement_prefix(
    table: str, column: str, clears: str | None = None, where: str | None = None
) -> str:
    """Build a DELETE, or an UPDATE that sets ``clears`` to NULL, ending in ``<column> IN`` without the ID list."""
    for identifier in filter(None, (table, column, clears)):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", identifier):
            raise ValueError(f"{identifier!r} is not a plain SQL identifier")
    action = f"UPDATE {table} SET {clears} = NULL" if clears else f"DELETE FROM {table}"
    return (
        f"{action} WHERE ({where}) AND {column} IN "
        if where
        else f"{action} WHERE {column} IN "
    )


def with_id_list(prefix: Column, ids: Column) -> Column:
    """Append an array of integer IDs to a statement prefix as a SQL IN list."""
    return F.concat(
        prefix,
        F.lit("("),
        F.array_join(ids.cast("array<bigint>").cast("array<string>"), ", "),
        F.lit(")"),
    )


def create_batch_log(connect: ConnectionFactory) -> None:
    """Create the batch log table if it does not exist."""
    with closing(connect()) as connection:
        connection.cursor().execute(
            f"CREATE TABLE IF NOT EXISTS {LOG_TABLE} (batch_id VARCHAR(64) PRIMARY KEY, rows_affected BIGINT NOT NULL)"
        )
        connection.commit()


def run_batches(
    batches_df: DataFrame, connect: ConnectionFactory, max_connections: int
) -> DataFrame:
    """Execute each row's ``statement`` and replace that column with ``rows_affected``.

    Each ``batch_id`` must be globally unique. Execution is lazy: statements run when the result is computed, in no
    guaranteed order, over at most ``max_connections`` connections.
    """

    def execute_batch(connection: Any, batch_id: str, statement: str) -> int:
        cursor = connection.cursor()
        cursor.execute(
            f"SELECT rows_affected FROM {LOG_TABLE} WHERE batch_id = '{batch_id}'"
        )
        if log_rows := cursor.fetchall():
            return log_rows[0][0]
        cursor.execute(statement)
        rows_affected = cursor.rowcount
        cursor.execute(
            f"INSERT INTO {LOG_TABLE} VALUES ('{batch_id}', {rows_affected})"
        )
        connection.commit()
        return rows_affected

    def execute_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with closing(connect()) as connection:
            for pdf in pdfs:
                rows_affected = [
                    execute_batch(connection, *batch)
                    for batch in zip(pdf.batch_id, pdf.statement)
                ]
                yield pdf.drop(columns="statement").assign(rows_affected=rows_affected)

    output_schema = (
        batches_df.drop("statement")
        .withColumn("rows_affected", F.lit(0).cast("bigint"))
        .schema
    )
    return batches_df.repartition(max_connections, "batch_id").mapInPandas(
        execute_partition, output_schema
    )
