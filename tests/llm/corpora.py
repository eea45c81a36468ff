"""Helpers for building small test corpora. All content is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é",
    "a\N{NO-BREAK SPACE}b\x1cc",
    "😀 \x00 😀",
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "size",
    "words",
    "hash",
    "key",
    "shard",
    "count",
    "start",
    "items",
    "computed",
    "_salt",
    "a.b c",
]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to two partitions."""
    rows, column_names = list(rows), [
        column.split()[0] for column in schema.split(", ")
    ]
    arrow_table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row.asDict()[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_words(rng, rng.randrange(3), 10**9)
    return words
