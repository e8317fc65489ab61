"""Joins that handle skewed keys without relying on AQE skew join optimization."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.workspace import (
    checkpoint_and_check_size,
    prepare_join_lookup,
    materialize,
)

HOT_KEY_FRACTION = 0.002

_BITMAP_WORDS = 1 << 19


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table with one row per key, and whether it is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        """Create a lookup by checkpointing ``rows`` and checking its size."""
        return cls(*checkpoint_and_check_size(rows))

    def join_to(self, rows: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join ``rows`` (left) to the lookup table, using a broadcast if it is small or ``join_hot_keys`` otherwise."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), key, how)
        return join_hot_keys(rows, self.table, key, how)


def join_hot_keys(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a large ``table`` with one row per key, as an inner, left, semi or anti join.

    A frequent-items sketch finds every key with more than ``HOT_KEY_FRACTION`` of the rows, and at most
    1 / ``HOT_KEY_FRACTION`` keys in total. These hot keys use a broadcast join against the matching part
    of ``table``, so only the remaining rows are shuffled. Both inputs are scanned more than once.
    """
    key_hash = F.xxhash64(key)
    is_hot = key_hash.isin(
        rows.select(key_hash.alias("code"))
        .freqItems(["code"], HOT_KEY_FRACTION)
        .first()[0]
    )
    hot_joined = rows.filter(is_hot).join(
        prepare_join_lookup(table.filter(is_hot)), key, how
    )
    return hot_joined.union(rows.filter(~is_hot).join(table, key, how))


@dataclass(frozen=True)
class KeyBitmap:
    """A bounded, single-hash Bloom filter of a table's keys, to prune the other side of a join before the shuffle."""

    words: DataFrame
    key: str

    @classmethod
    def of(cls, table: DataFrame, key: str) -> KeyBitmap:
        """Build a bitmap with one bit set for each ``key`` in ``table``."""
        word_index, bit_mask = _bitmap_position(key)
        return cls(
            materialize(
                table.groupBy(word_index.alias("__word")).agg(
                    F.bit_or(bit_mask).alias("__bits")
                ),
                "key-bitmap",
            ),
            key,
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose key is null or may be in the table, and those whose key is definitely absent.

        The key must have the same type as in the table.
        """
        word_index, bit_mask = _bitmap_position(self.key)
        joined = rows.join(
            F.broadcast(self.words), word_index == F.col("__word"), "left"
        )
        is_absent = F.col(self.key).isNotNull() & (
            F.zeroifnull("__bits").bitwiseAND(bit_mask) == 0
        )
        return joined.filter(~is_absent).drop("__word", "__bits"), joined.filter(
            is_absent
        ).drop("__word", "__bits")


def _bitmap_position(key: str) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit word and its bit mask within that word."""
    key_hash = F.xxhash64(key)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    return F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS)), bit_mask
