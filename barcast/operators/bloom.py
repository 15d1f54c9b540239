"""A blocked Bloom filter implemented with DataFrame functions (Putze, Sanders and Singler, 2007).

A key's hash selects one block of 512 bits, the size of a cache line, and one bit in each of the block's eight words.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.workspace import checkpoint_df

WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK

# Caps the broadcast bit array at 32 MiB. Exceeding its key capacity only raises the false positive rate.
MAX_BLOCKS = 1 << 19


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``block_count`` blocks. ``blocks`` has one row per block with at least one bit set."""

    blocks: DataFrame
    block_count: int

    @staticmethod
    def of(
        keys_df: DataFrame,
        key: str,
        bits_per_key: int = 16,
        max_blocks: int = MAX_BLOCKS,
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column. ``keys_df`` is scanned twice, so it should be cheap to read."""
        block_count = min(keys_df.count() * bits_per_key // BLOCK_BITS + 1, max_blocks)
        words = [
            F.expr(f"bit_or({_bit_mask_sql(key, word)}) AS bloom_{word}")
            for word in range(WORDS_PER_BLOCK)
        ]
        blocks = keys_df.groupBy(F.expr(_block_index_sql(key, block_count))).agg(*words)
        return BloomFilter(checkpoint_df(blocks), block_count)

    def mark(self, df: DataFrame, key: str) -> DataFrame:
        """Add a ``possible`` flag without a shuffle. It is true for every inserted key and a few false positives."""
        probes = " AND ".join(
            f"(bloom_{word} & {_bit_mask_sql(key, word)}) != 0"
            for word in range(WORDS_PER_BLOCK)
        )
        indexed_df = df.selectExpr("*", _block_index_sql(key, self.block_count))
        joined_df = indexed_df.join(F.broadcast(self.blocks), "bloom_block", "left")
        return joined_df.select(
            *df.columns, F.expr(f"coalesce({probes}, false) AS possible")
        )

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.mark(df, key).filter("possible").drop("possible")


def _block_index_sql(key: str, block_count: int) -> str:
    return f"pmod(xxhash64({key}), {block_count}) AS bloom_block"


def _bit_mask_sql(key: str, word: int) -> str:
    return f"shiftleft(1L, int(shiftrightunsigned(xxhash64(xxhash64({key})), {6 * word}) & 63))"
