"""A blocked Bloom filter stored as a DataFrame, built by aggregation and probed with a broadcast join.

Each key hashes to one block of eight 64-bit words and sets one bit per word (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007), so a probe only needs a single row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.workspace import materialize

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks. ``blocks`` stores each non-empty one's ``block`` index and ``bits``."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        bits_per_key: float = 12,
        max_bytes: int = 32 << 20,
    ) -> BlockedBloomFilter:
        """Build a filter on ``key``, capped at ``max_bytes``. At the cap, more keys mean more false positives."""
        target_blocks = math.ceil(df.count() * bits_per_key / (8 * _BLOCK_BYTES))
        n_blocks = max(1, min(target_blocks, max_bytes // _BLOCK_BYTES))
        bits = F.array(*map(F.bit_or, _bit_masks(key)))
        return cls(
            materialize(
                df.groupBy(_block_index(key, n_blocks).alias("block")).agg(
                    bits.alias("bits")
                ),
                "bloom",
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``may_hit``, which is true for every key that the filter was built from, and false for null."""
        joined_df = df.withColumn("block", _block_index(key, self.n_blocks)).join(
            F.broadcast(self.blocks), "block", "left"
        )
        all_bits_set = reduce(
            and_,
            (
                F.col("bits")[i].bitwiseAND(mask) != 0
                for i, mask in enumerate(_bit_masks(key))
            ),
        )
        might_contain = F.coalesce(all_bits_set & F.col(key).isNotNull(), F.lit(False))
        return joined_df.withColumn("may_hit", might_contain).drop("block", "bits")


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_masks(key: str) -> list[Column]:
    """Return a single-bit mask for each word, selected by six bits of a second hash."""
    bit_hash = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    return [F.call_function("shiftleft", one, position) for position in positions]
