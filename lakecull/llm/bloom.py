"""A blocked Bloom filter (Putze et al., 2007) that is built and probed with DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.operators.frozen import Materialized

# A block is one cache line of eight 64-bit words. Each key sets one bit per word.
_WORDS_PER_BLOCK = 8
# Caps the broadcast bitset at 64 MB. Above 33 million keys, false positives increase; false negatives never occur.
MAX_BLOCKS = 1024**2


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A sparse Bloom filter: ``blocks`` is the total block count and ``filled`` holds the blocks with any bit set."""

    filled: DataFrame
    blocks: int

    @classmethod
    def of(cls, keys: Materialized, bits_per_key: float = 16) -> BlockedBloomFilter:
        """Build a filter from the ``key`` column. At 16 bits per key, the false positive rate is about 0.1%."""
        num_blocks = min(
            int(keys.count * bits_per_key / (64 * _WORDS_PER_BLOCK)) + 1, MAX_BLOCKS
        )
        word_aggs = (
            F.expr(f"bit_or({_bit_mask_sql(i)}) AS word_{i}")
            for i in range(_WORDS_PER_BLOCK)
        )
        return cls(
            _add_hash_columns(keys.rows, num_blocks).groupBy("block").agg(*word_aggs),
            num_blocks,
        )

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter, without shuffling ``df``."""
        return self._probed(df, "inner").where(_all_bits_set_sql()).select(*df.columns)

    def sure_misses(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter."""
        return (
            self._probed(df, "left")
            .where(f"({_all_bits_set_sql()}) IS NOT TRUE")
            .select(*df.columns)
        )

    def _probed(self, df: DataFrame, how: str) -> DataFrame:
        return _add_hash_columns(df, self.blocks).join(
            F.broadcast(self.filled), "block", how
        )


def _all_bits_set_sql() -> str:
    return " AND ".join(
        f"(word_{i} & {_bit_mask_sql(i)}) <> 0" for i in range(_WORDS_PER_BLOCK)
    )


def _add_hash_columns(df: DataFrame, num_blocks: int) -> DataFrame:
    return df.withColumn("bits", F.xxhash64("key")).withColumn(
        "block", F.pmod(F.xxhash64("bits"), F.lit(num_blocks))
    )


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bits, {6 * word_index}) & 63))"
