"""A distributed Bloom filter backed by a DataFrame, so it is built, stored and probed without being collected."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.functions.columns import as_column
from lakecull.operators.frozen import Materialized
from lakecull.operators.keys import KEY, Keys, freeze_keys
from lakecull.operators.lookup import lookup
from lakecull.sources.files import FileSystem, join_path

# Each key sets 7 bits within one 64-bit word, with 3 keys per word: 2.7 bytes per key, 0.2% false positives.
_BITS_PER_KEY = 7
_KEYS_PER_WORD = 3
_WORDS_PER_BLOCK = 64
_BYTES_PER_LOADED_WORD = 24

_BLOCKS_DIR = "blocks"
_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over string keys. It has no false negatives, few false positives, and cannot list its keys."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, keys: Keys) -> KeyFilter:
        keys = freeze_keys(keys)
        block_count = max(1, ceil(keys.count / (_KEYS_PER_WORD * _WORDS_PER_BLOCK)))
        word_index, mask = _word_and_mask(F.col(KEY), block_count)
        words_df = keys.rows.groupBy(word_index.alias("word_no")).agg(
            F.bit_or(mask).alias("word")
        )
        word_map = F.expr(
            f"map_from_entries(collect_list(struct(word_no % {_WORDS_PER_BLOCK}, word))) AS filled"
        )
        blocks_df = words_df.groupBy(
            F.expr(f"word_no DIV {_WORDS_PER_BLOCK} AS block_no")
        ).agg(word_map)
        dense_expr = f"transform(sequence(0L, {_WORDS_PER_BLOCK - 1}L), slot -> coalesce(filled[slot], 0L)) AS words"
        return cls(blocks_df.selectExpr("block_no", dense_expr), block_count)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KeyFilter:
        layout = FileSystem(spark, folder).read_record(join_path(folder, _LAYOUT_FILE))
        if layout is None:
            raise FileNotFoundError(f"{folder} holds no finished key filter")
        blocks_df = spark.read.schema("block_no bigint, words array<bigint>").parquet(
            join_path(folder, _BLOCKS_DIR)
        )
        return cls(blocks_df, layout["block_count"])

    def save(self, folder: str) -> None:
        self.blocks.write.option("parquet.enable.dictionary", "false").parquet(
            join_path(folder, _BLOCKS_DIR)
        )
        fs = FileSystem(self.blocks.sparkSession, folder)
        fs.write_record(
            join_path(folder, _LAYOUT_FILE), {"block_count": self.block_count}
        )

    def screen(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add a boolean column that is true if the value may be in the filter and false if it definitely is not."""
        word_count = self.block_count * _WORDS_PER_BLOCK
        words_df = self.blocks.selectExpr(
            "block_no", "posexplode(words) AS (slot, _word)"
        ).selectExpr(f"block_no * {_WORDS_PER_BLOCK} + slot AS _word_no", "_word")
        value = as_column(column)
        word_index, mask = _word_and_mask(value, self.block_count)
        indexed_df = df.withColumn("_word_no", F.when(value.isNotNull(), word_index))
        joined_df = lookup(
            indexed_df,
            Materialized(words_df, word_count, word_count * _BYTES_PER_LOADED_WORD),
            "_word_no",
        )
        return joined_df.withColumn(
            output_column, F.col("_word").bitwiseAND(mask).eqNullSafe(mask)
        ).drop("_word_no", "_word")


def _word_and_mask(key: Column, block_count: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for a key."""
    key_str = key.cast("string")
    mask_hash = F.xxhash64(key_str, F.lit(1))
    # A shift uses only the low six bits of its distance, so each 6-bit slice of the hash selects one bit of the word.
    shifts = (
        F.shiftrightunsigned(mask_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.expr("1L"), shift) for shift in shifts),
    )
    return F.pmod(F.xxhash64(key_str), F.lit(block_count * _WORDS_PER_BLOCK)), mask
