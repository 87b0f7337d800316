"""Probabilistic key filters that isolate the few rows needing a shuffle, so the rest can skip it.

A key filter is a bounded-size bitmap of key hashes that is broadcast to every executor. Like a Bloom filter, it has
false positives but no false negatives, so matching rows need an exact check afterwards. A more saturated bitmap
sends more rows through that check but does not change the result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Maximum rows per bitmap; must be a power of two. Each row holds sixteen 64-bit words, for 16 MB in total.
BLOCKS = 2**17
_WORDS_PER_BLOCK = 16


class KeyFilter(NamedTuple):
    """Bitmap filter on ``key``, an expression that must have the same type in every DataFrame it is applied to."""

    key: Column
    bitmap: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: Column) -> KeyFilter:
        """Build a filter for the keys in ``rows``. Null is treated as a regular key."""
        return cls(key, _build_bitmap(rows.select(_hash(key).alias("hash"))))

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Column) -> KeyFilter:
        """Build a filter for the duplicate keys in ``rows``. Only a short hash of each key is shuffled."""
        return cls(
            key,
            _build_bitmap(
                rows.groupBy(_hash(key).alias("hash")).count().where("count > 1")
            ),
        )


class KeyFilterResult(NamedTuple):
    """Rows that may have one of the filters' keys (``caught``) and rows that definitely do not (``passed``)."""

    caught: DataFrame
    passed: DataFrame


def split_by_key_filters(rows: DataFrame, *key_filters: KeyFilter) -> KeyFilterResult:
    """Split ``rows`` into those that match any of the filters and the rest, without shuffling them."""
    flagged = rows.withColumn("_caught", lit(False))
    for key, bitmap in key_filters:
        block_index, word_index, bit_mask = _bitmap_position(_hash(key))
        is_set = coalesce(
            col("_words")[word_index].bitwiseAND(bit_mask) != 0, lit(False)
        )
        joined = flagged.join(broadcast(bitmap), block_index == col("_block"), "left")
        flagged = joined.withColumn("_caught", col("_caught") | is_set).drop(
            "_block", "_words"
        )
    return KeyFilterResult(
        flagged.where("_caught").drop("_caught"),
        flagged.where("NOT _caught").drop("_caught"),
    )


def _hash(key: Column) -> Column:
    """Hash the key to 40 bits. Additional bits would only increase the shuffle size."""
    return shiftrightunsigned(xxhash64(key), 24)


def _bitmap_position(key_hash: Column) -> tuple[Column, Column, Column]:
    """Return the block index, the word index within that block, and the single-bit mask for a hash."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    word_index = shiftright(key_hash, 6).bitwiseAND(_WORDS_PER_BLOCK - 1).cast("int")
    return shiftright(key_hash, 10).bitwiseAND(BLOCKS - 1), word_index, bit_mask


def _build_bitmap(hashes: DataFrame) -> DataFrame:
    word_exprs = ", ".join(
        f"bit_or(if(word = {word_index}, bit, 0))"
        for word_index in range(_WORDS_PER_BLOCK)
    )
    positions = hashes.select(*_bitmap_position(col("hash"))).toDF(
        "_block", "word", "bit"
    )
    return positions.groupBy("_block").agg(expr(f"array({word_exprs}) AS _words"))
