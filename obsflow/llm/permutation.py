"""Keyed permutations of ``0 .. size - 1``, computed per value without a lookup table or a sort.

A Feistel network permutes the integers of the smallest even bit width that covers ``size``. Out-of-range
results are re-encrypted until they are in range (cycle walking; Black and Rogaway, 2002), which
takes fewer than four iterations on average.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.llm.batches import splitmix64

_FEISTEL_ROUNDS = 6


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the permutation defined by ``key``. All arguments must be non-null."""

    @F.arrow_udf("long")
    def feistel(indexes: pa.Array, sizes: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array(permute(indexes.to_numpy(), sizes.to_numpy(), keys.to_numpy()))

    return feistel.asNondeterministic()(
        index.cast("long"), size.cast("long"), key.cast("long")
    )


def permute(
    indexes: np.ndarray, sizes: np.ndarray | int, keys: np.ndarray | int
) -> np.ndarray:
    values, sizes, keys = (
        array.astype(np.uint64) for array in np.broadcast_arrays(indexes, sizes, keys)
    )
    if (values >= sizes).any():
        raise ValueError("an index lies outside its permutation")
    half_bits = np.searchsorted(4 ** np.arange(1, 32, dtype=np.uint64), sizes).astype(
        np.uint64
    ) + np.uint64(1)
    pending = np.arange(len(values))
    while len(pending):
        values[pending] = _feistel_encrypt(
            values[pending], half_bits[pending], keys[pending]
        )
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _feistel_encrypt(
    values: np.ndarray, half_bits: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    one = np.uint64(1)
    mask = (one << half_bits) - one
    left, right = values >> half_bits, values & mask
    for _ in range(_FEISTEL_ROUNDS):
        keys = splitmix64(keys + one)
        left, right = right, left ^ (splitmix64(right ^ keys) & mask)
    return left << half_bits | right
