"""Weighted source mixing using Sainte-Laguë apportionment.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and split into
fixed-size token blocks. A *seat* is one block slot in the output mix. A source gets one seat per full
block in its target, plus a shorter one for any remainder. Its seats have the priorities ``target / 1``,
``target / 3``, ``target / 5`` and so on. All seats are sorted by these quotients, so splitting them into
shards gives each shard integer quotas proportional to the targets. A seeded permutation then assigns
a block to each seat, exhausting one epoch of a source before starting the next.

Sources, seats and documents are never collected to the driver, and a source of any size is distributed
across many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.documents import pack_columns, unpack_columns, word_count
from obsflow.llm.ordering import with_exclusive_prefix_sum
from obsflow.llm.permutation import permute_index
from obsflow.llm.staging import staged

BLOCK_SIZE = 2048
BLOCKS_PER_SHARD = 8192

# The block size is reduced until the smallest target spans _FEWEST_BLOCKS, unless the mix would exceed _MOST_SMALL_BLOCKS.
# It controls how finely sources are interleaved, not how many tokens each contributes.
_FEWEST_BLOCKS = 100
_MOST_SMALL_BLOCKS = 1_000_000


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan describing which token ranges of each document are included in a mix."""

    block_size: int
    # Columns: source, source_size, target
    sources: DataFrame
    # Columns: doc_id, source, size, content, position (unique among rows with a nonzero size)
    documents: DataFrame
    # Columns: shard, seat, source, block, length (number of tokens taken from the start of the block)
    seats: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.seats.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def passages(self) -> DataFrame:
        """Return the document token ranges ``[start, end)`` assigned to each ``seat``."""
        nonempty_df = self.documents.where("size > 0").join(
            self.sources.drop("source"), "key"
        )
        epochs_df = nonempty_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
        ).withColumn(
            "offset",
            F.col("epoch") * F.col("source_size")
            + F.col("position")
            - F.col("source_position"),
        )
        offset = F.col("offset")
        size = F.col("size")
        block_start = F.col("block") * self.block_size
        blocks = F.sequence(
            _int_div(offset, self.block_size),
            _int_div(offset + size - 1, self.block_size),
        )
        # Force a sort-merge join: seats compress so well that Spark would otherwise broadcast millions of rows.
        seats_df = self.seats.drop("source").hint("merge")
        selected_df = epochs_df.withColumn("block", F.explode(blocks)).join(
            seats_df, ["key", "block"]
        )
        return selected_df.select(
            *(
                "shard",
                "seat",
                "doc_id",
                "source",
                "content",
                "position",
                "size",
                "epoch",
            ),
            F.greatest(block_start - offset, F.lit(0)).alias("start"),
            F.least(block_start + F.col("length") - offset, size).alias("end"),
        ).where(F.col("start") < F.col("end"))

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, and tokens ``taken`` (including repeats)."""
        taken_df = (
            self.passages()
            .groupBy("position", "size")
            .agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
        )
        usage_df = self.documents.join(self.sources.drop("source"), "key").join(
            taken_df, ["position", "size"], "left"
        )
        return usage_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs``, untruncated, once for every time the mix includes its middle token."""
        midpoint = _int_div(F.col("size"), 2)
        selected_df = (
            self.passages()
            .where((F.col("start") <= midpoint) & (midpoint < F.col("end")))
            .select("content")
        )
        deduplicated_df = pack_columns(docs, content=_content_key()).dropDuplicates(
            ["content"]
        )
        return unpack_columns(deduplicated_df.join(staged(selected_df), "content"))


def measure_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Scan the text once and stage ``doc_id, source, size, content``. ``size`` defaults to the word count."""
    size = F.zeroifnull(word_count("text") if size is None else size.cast("long"))
    return staged(
        docs.select(
            "doc_id", "source", size.alias("size"), _content_key().alias("content")
        )
    )


def assign_cyclic_weights(sizes_df: DataFrame, pattern: list[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""
    ranked_df = with_exclusive_prefix_sum(
        sizes_df.select("source").distinct(),
        [F.asc_nulls_last("source")],
        F.lit(1),
        "rank",
    )
    return ranked_df.select(
        "source", F.lit(pattern)[F.col("rank") % len(pattern)].alias("weight")
    )


def plan_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_size: int | None = None,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus size, given the output of :func:`measure_documents`.

    ``weights_df`` has ``source`` and ``weight`` columns. The budget is allocated by weight, with each
    target capped at ``max_epochs`` times the source size and any excess redistributed by weight. No
    token is sampled more than ``max_epochs`` times. The block size defaults to 2,048 tokens, or fewer
    if the smallest target would span under 100 blocks. Regardless of block size, each source
    contributes its target, rounded to the nearest token.

    A null source is treated as a regular source. Sources without a positive weight are not sampled.
    Null or empty text has size 0 and is never sampled; long text spans multiple blocks. Duplicate rows
    and rows with null ids each count as a document. Ties between quotients are broken by source order.
    The plan is deterministic given the rows and the seed. Empty input produces an empty mix.
    """
    keyed_df = sizes_df.withColumn("key", _source_key())
    sort_keys = ["key", F.xxhash64(F.lit(seed), "content"), "content", "size"]
    documents_df = staged(
        with_exclusive_prefix_sum(keyed_df, sort_keys, F.col("size"), "position")
    )
    extents_df = documents_df.groupBy("key", "source").agg(
        F.sum("size").alias("source_size"), F.min("position").alias("source_position")
    )
    source_weights_df = weights_df.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = extents_df.join(source_weights_df, "key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources_df = _with_token_targets(
        staged(sources_df.withColumn("epochs", F.lit(max_epochs))), budget
    )

    total_target, min_target = sources_df.agg(
        F.zeroifnull(F.sum("target")), F.min(F.nullifzero("target"))
    ).first()
    if block_size is None:
        block_size = int(
            min(
                BLOCK_SIZE,
                max(
                    1,
                    (min_target or 0) / _FEWEST_BLOCKS,
                    total_target / _MOST_SMALL_BLOCKS,
                ),
            )
        )
    seats_df = _apportion_blocks(sources_df, block_size)
    seats_df = seats_df.select(
        _int_div(F.col("seat"), blocks_per_shard).alias("shard"),
        *("seat", "key", "source", "length"),
        _shuffled_block_index(block_size, seed).alias("block"),
    )
    return MixPlan(block_size, sources_df, documents_df, staged(seats_df))


def _content_key() -> Column:
    """Build a deduplication key from the id, text and source. Rows with equal keys are interchangeable."""
    return F.struct(
        F.col("doc_id").alias("id"),
        F.xxhash64("text", F.col("source").isNull(), "source").alias("hash"),
    )


def _source_key() -> Column:
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null")
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_token_targets(sources_df: DataFrame, budget: float) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until uncapped sources use the remaining budget."""
    weight = F.col("weight")
    capacity = F.col("epochs") * F.col("source_size")
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (capacity <= weight * tokens_per_weight)
        n_capped, uncapped_weight, remaining_budget = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(~is_capped, weight)),
            F.sum("source_size") * budget
            - F.zeroifnull(F.sum(F.when(is_capped, capacity))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(weight * tokens_per_weight, capacity)
            )
        tokens_per_weight = max(tokens_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _apportion_blocks(sources_df: DataFrame, block_size: int) -> DataFrame:
    """Return one row per ``seat`` with its ``length``, source and zero-based index within that source (``bid``)."""
    target_tokens = F.round("target").cast("long")
    last_bid = _int_div(target_tokens - 1, block_size)
    chunk_size = 1024
    # Generate each source's bids in chunks to distribute the work across tasks.
    chunks_df = sources_df.where(target_tokens > 0).withColumn(
        "run", F.explode(F.sequence(F.lit(0), last_bid, F.lit(chunk_size)))
    )
    n_partitions = int(sources_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bids_df = chunks_df.repartition(n_partitions, "key", "run").withColumn(
        "bid",
        F.explode(F.sequence("run", F.least(F.col("run") + chunk_size - 1, last_bid))),
    )
    bids_df = bids_df.withColumn(
        "length", F.least(target_tokens - F.col("bid") * block_size, F.lit(block_size))
    )
    quotient = F.col("target") / (2 * F.col("bid") + 1)
    return with_exclusive_prefix_sum(
        bids_df, [quotient.desc(), "key", "bid"], F.lit(1), "seat"
    )


def _shuffled_block_index(block_size: int, seed: int) -> Column:
    """Map a source's n-th seat to its n-th block after permuting the blocks within each epoch.

    A block that crosses an epoch boundary is not permuted and stays last in its epoch.
    """
    size, bid = F.col("source_size"), F.col("bid")
    epoch = _int_div(bid * block_size, size)
    end = _int_div((epoch + 1) * size, block_size)
    start = F.when(
        bid < end, _int_div(epoch * size + block_size - 1, block_size)
    ).otherwise(bid)
    return start + permute_index(
        bid - start,
        F.greatest(end - start, F.lit(1)),
        F.xxhash64(F.lit(seed), "key", epoch),
    )
