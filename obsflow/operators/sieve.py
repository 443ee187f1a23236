"""Use a Bloom filter before a join to avoid shuffling rows that cannot match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.workspace import materialize

# The bitmap has at most this many 64-bit words, so it can be broadcast regardless of table size.
WORDS = 1 << 19


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, key: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches in ``build_side``.

    Each join key in ``build_side`` sets one bit. Keys can collide, so possible matches still need the exact join:
    a fuller bitmap gives more false positives but no false negatives. Key types must match on both sides.
    """
    key_hash = F.xxhash64(*key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = materialize(
        build_side.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    joined = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined.where(may_match).drop(*bitmap.columns), joined.where(~may_match).drop(
        *bitmap.columns
    )
