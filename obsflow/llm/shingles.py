"""Compute the word shingles of every distinct text, along with their document frequencies.

A corpus has about as many shingles as words, too many to shuffle as individual rows. Texts are
hash-partitioned into *groups* of bounded size, and shingles into the same number of *buckets*. Each
group emits one row of packed partial counts per bucket; the bucket sums them and returns totals only
for shingles that occur at least twice. A shingle present in every text therefore costs one entry per
group, and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obsflow.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    splitmix64,
    split_words,
    slice_texts,
)
from obsflow.llm.documents import null_to_empty, text_digest

_SLICE_BYTES = 1 << 20
_HALF_BITS = np.uint64(32)
_COUNTS_SCHEMA = "group int, bucket int, cells binary, counts binary"


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    for chunk in slice_texts(texts, _SLICE_BYTES):
        words = split_words(pc.ascii_lower(chunk))
        vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Separate the texts with zeros, which pad those shorter than one shingle.
        padded = np.zeros(len(words.ids) + len(chunk) * width, np.uint64)
        padded[np.arange(len(words.ids)) + words.owners * width] = word_hashes[
            words.ids
        ]
        window_hashes = padded
        for offset in range(1, width):
            window_hashes = splitmix64(window_hashes[:-1]) + padded[offset:]
        window_hashes = splitmix64(window_hashes)
        start = 0
        for n_words in np.bincount(words.owners, minlength=len(chunk)).tolist():
            shingles = np.sort(
                window_hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )
            start += n_words + width


def map_counted_shingles(
    docs: DataFrame,
    n_groups: int,
    width: int,
    map_fn: Callable[[np.ndarray, np.ndarray], dict],
    columns_ddl: str,
) -> DataFrame:
    """Apply ``map_fn(shingles, counts)`` to each distinct text.

    Each output row has a unique ``node`` id, the text's ``digest``, and the columns returned by
    ``map_fn``, as declared in ``columns_ddl``.

    A task holds one group in memory at a time. Within a bucket, shingles are counted by 32 bits of their
    hash, so collisions occasionally inflate a count. A shingle's count is the same in every text and is
    never an underestimate.
    """
    schema = StructType.fromDDL(f"node long, digest binary, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def count_shingles(texts: pa.Table) -> pa.Table:
        shingles = np.concatenate(
            [*compute_shingle_sets(texts["text"].combine_chunks(), width)]
        )
        addresses, counts = np.unique(
            _counter_addresses(shingles, n_groups), return_counts=True
        )
        buckets, starts = np.unique(addresses >> _HALF_BITS, return_index=True)
        groups = np.full(len(buckets), texts["group"][0].as_py())
        return _pack_counts(
            groups, buckets, addresses, counts, np.append(starts, len(addresses))
        )

    def map_group(texts: pa.Table, totals: pa.Table) -> pa.Table:
        cells, counts, offsets = _unpack_counts(totals)
        buckets = np.repeat(
            totals["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        address_index, counts = pd.Index(buckets << _HALF_BITS | cells), np.append(
            counts, 1
        )
        shingle_sets = zip(
            texts["digest"].to_pylist(),
            compute_shingle_sets(texts["text"].combine_chunks(), width),
        )
        rows = [
            {
                "node": node,
                "digest": digest,
                **map_fn(
                    shingles,
                    counts[
                        address_index.get_indexer(
                            _counter_addresses(shingles, n_groups)
                        )
                    ],
                ),
            }
            for node, (digest, shingles) in enumerate(
                shingle_sets, texts["group"][0].as_py() << 32
            )
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    # The aggregation and the cogroup below reuse the same shuffle of the texts.
    partitioned = (
        docs.select(null_to_empty("text").alias("text"))
        .mapInArrow(_deduplicate_within_batches, "text string")
        .withColumn("group", F.pmod(F.xxhash64("text"), F.lit(n_groups)).cast("int"))
        .repartitionById(n_groups, "group")
        .distinct()
    )
    totals = (
        partitioned.groupBy("group")
        .applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_repeated_counts, _COUNTS_SCHEMA)
    )
    totals = totals.repartitionById(n_groups, "group")
    with_digest = partitioned.withColumn("digest", text_digest("text"))
    return (
        with_digest.groupBy("group")
        .cogroup(totals.groupBy("group"))
        .applyInArrow(map_group, schema)
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"text": batch["text"].unique()})


def _counter_addresses(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return each shingle's counter address: the bucket in the high 32 bits and the cell in the low 32 bits."""
    return (shingles.astype(np.uint32) % np.uint32(n_buckets)).astype(
        np.uint64
    ) << _HALF_BITS | shingles >> _HALF_BITS


def _pack_counts(
    groups: np.ndarray,
    buckets: np.ndarray,
    cells: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    columns = {"group": groups.astype(np.int32), "bucket": buckets.astype(np.int32)}
    for name, values in (("cells", cells), ("counts", np.minimum(counts, 2**32 - 1))):
        columns[name] = to_binary_array(values.astype("<u4"), 4 * offsets).cast(
            pa.binary()
        )
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _unpack_counts(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (cells, offsets), (counts, _) = (
        to_byte_buffer(tallies[name].combine_chunks()) for name in ("cells", "counts")
    )
    return cells.view("<u4"), counts.view("<u4"), offsets // 4


def _sum_repeated_counts(tallies: pa.Table) -> pa.Table:
    cells, counts, offsets = _unpack_counts(tallies)
    cell_codes = pd.factorize(cells)[0]
    totals = np.bincount(cell_codes, counts)[cell_codes]
    repeated = np.flatnonzero(totals > 1)
    groups = tallies["group"].to_numpy()
    buckets = tallies["bucket"].to_numpy()
    return _pack_counts(
        groups,
        buckets,
        cells[repeated],
        totals[repeated],
        np.searchsorted(repeated, offsets),
    )
