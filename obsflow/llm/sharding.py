"""Shards of bounded size by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the documents whose hashes start with the same ``depth`` bits. A bucket over the byte
limit splits on the next bit and no other bucket changes, so when the corpus grows, documents move
only out of the shards that overflow. A directory indexed by the leading bits leads to the buckets.

Buckets are planned on hashes and sizes alone; the texts are shuffled once, to be written. Everything
is done with built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.documents import null_to_empty, pack_columns, unpack_columns
from obsflow.llm.ordering import with_exclusive_prefix_sum
from obsflow.llm.staging import staged

MAX_SHARD_BYTES = 32 << 20

_HASH_BITS = 63
_ID_BYTES = 8
# One pass over the sizes settles this many levels of splits.
_BITS_PER_PASS = 9
# A directory with more entries than this, of about 60 bytes each, is joined by a shuffle.
_BROADCAST_ENTRIES = 1 << 20


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Return every row with its ``shard``, that shard's ``shard_depth``, and its own ``n_bytes``.

    A row weighs the UTF-8 bytes of its text plus eight for its id, and is hashed by both, so copies
    of a text spread out and so do rows with a null or a shared id. A null text weighs as an empty
    one. A shard is named ``h`` and its bits, such as ``h0110``.

    No bit tells rows with the same id and text apart. If they alone overflow a bucket, they fill
    numbered pages such as ``h0110-3``. A single row over the limit gets a shard to itself; no other
    shard exceeds ``max_bytes``. No rows give no rows. Other columns pass through, unless they are
    named like a result.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = pack_columns(
        docs,
        hash=F.shiftrightunsigned(
            F.xxhash64(F.col("doc_id").cast("long"), "text"), 64 - _HASH_BITS
        ),
        n_bytes=F.octet_length(null_to_empty("text")).cast("long") + _ID_BYTES,
    )
    buckets = _split_oversized_buckets(staged(rows.drop("doc")), max_bytes)
    count, deepest, paged = buckets.agg(
        F.count("*"), F.zeroifnull(F.max("depth")), F.count("page_rows")
    ).first()
    # One unlucky bucket must not double the directory again and again: the deepest ones share entries.
    placed = _join_to_buckets(
        rows, buckets, count, global_depth=min(deepest, count.bit_length())
    )

    name = F.concat(F.lit("h"), F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    if paged:
        placed = _with_page(placed)
        name = F.concat_ws("-", name, "page")
    return unpack_columns(
        placed, shard=name, shard_depth=F.col("depth"), n_bytes=F.col("n_bytes")
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write each shard of :func:`assign_shards` as one Parquet file in ``path/shard=<name>``, and read them back.

    ``path`` must not exist yet.
    """
    assigned = assign_shards(docs, max_bytes)
    assigned.repartition("shard").sortWithinPartitions(
        "shard", "doc_id"
    ).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def _leading_bits(value: str, bits: Column | int) -> Column:
    return F.call_function("shiftright", F.col(value), F.lit(_HASH_BITS) - bits)


def _split_oversized_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """The final buckets as ``depth, prefix, page_rows``; the last is null unless the bucket needs pages."""
    pending = sizes.select(
        F.col("hash").alias("low"), F.col("hash").alias("high"), "n_bytes"
    )
    pending = pending.withColumn("largest", F.col("n_bytes"))
    totals = [
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("largest").alias("largest"),
    ]
    oversized = F.col("n_bytes") > max_bytes
    splits = oversized & (F.col("low") != F.col("high"))

    levels, first = [], 0
    for last in range(_BITS_PER_PASS, _HASH_BITS + 1, _BITS_PER_PASS):
        finest = pending.groupBy(_leading_bits("low", last)).agg(*totals)
        by_depth = finest.withColumn(
            "depth", F.explode(F.sequence(F.lit(first), F.lit(last)))
        )
        level = staged(
            by_depth.groupBy(
                "depth", _leading_bits("low", F.col("depth")).alias("prefix")
            ).agg(*totals)
        )
        levels.append(level)
        unsettled = level.where(splits & (F.col("depth") == last)).select("prefix")
        if unsettled.isEmpty():
            break
        pending = staged(
            pending.join(
                unsettled, _leading_bits("low", last) == F.col("prefix"), "left_semi"
            )
        )
        first = last + 1

    tree = reduce(DataFrame.unionByName, levels)
    halves = tree.where(splits).selectExpr(
        "depth + 1 AS depth", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
    )
    reached = tree.where("depth = 0").unionByName(
        tree.join(halves, ["depth", "prefix"], "left_semi")
    )
    page_rows = F.greatest(F.floor(max_bytes / F.col("largest")), F.lit(1))
    needs_pages = oversized & (F.col("n_bytes") > F.col("largest"))
    return staged(
        reached.where(~splits).select(
            "depth", "prefix", F.when(needs_pages, page_rows).alias("page_rows")
        )
    )


def _join_to_buckets(
    rows: DataFrame, buckets: DataFrame, count: int, global_depth: int
) -> DataFrame:
    """Join each row to its bucket through the directory entry that its leading bits name."""
    spare = F.lit(_HASH_BITS) - F.col("depth")
    bounded = buckets.withColumn(
        "low", F.call_function("shiftleft", F.col("prefix"), spare)
    ).withColumn(
        "high",
        F.col("low")
        + F.call_function("shiftright", F.lit((1 << _HASH_BITS) - 1), F.col("depth")),
    )
    entries = F.sequence(
        _leading_bits("low", global_depth), _leading_bits("high", global_depth)
    )
    directory = bounded.withColumn("entry", F.explode(entries))
    if (1 << global_depth) + count <= _BROADCAST_ENTRIES:
        directory = F.broadcast(directory)
    found = rows.withColumn("entry", _leading_bits("hash", global_depth)).join(
        directory, "entry"
    )
    return found.where(F.col("hash").between(F.col("low"), F.col("high")))


def _with_page(placed: DataFrame) -> DataFrame:
    """Add ``page``. Equal rows are numbered across many tasks, and it does not matter which gets which number."""
    copies = staged(
        placed.where("page_rows IS NOT NULL").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    numbered = with_exclusive_prefix_sum(copies, ["hash", "copy"], F.lit(1), "number")
    paged = numbered.select(
        *placed.columns, F.expr("number DIV page_rows").alias("page")
    )
    return placed.where("page_rows IS NULL").unionByName(
        paged, allowMissingColumns=True
    )
