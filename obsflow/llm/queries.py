"""Entry points that run each operator with production settings, given a SparkSession and a corpus directory.

The directory contains ``documents.parquet`` (``doc_id, text, lang, source, n_chars``) and, for the quality
filters, ``labels.parquet`` (``doc_id, quality``). It is treated as read-only. Queries that produce files write
to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import bpe
from obsflow.llm.documents import is_held_out, read_corpus_table, read_training_labels
from obsflow.llm.jaccard_join import JaccardJoinConfig, group_near_duplicates
from obsflow.llm.line_dedup import remove_repeated_lines
from obsflow.llm.mixing import (
    MixPlan,
    measure_documents,
    plan_mix,
    assign_cyclic_weights,
)
from obsflow.llm.quality_classifier import fit_quality_model, score_documents
from obsflow.llm.quality_rules import apply_quality_rules, learn_decision_list
from obsflow.llm.sharding import write_shards
from obsflow.llm.training_order import read_index, write_training_shards
from obsflow.workspace import new_scratch_path


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, trained on positive labels outside the 20% ``held_out`` split."""
    docs = _read_texts(spark, data_dir)
    scored_df = score_documents(
        docs,
        fit_quality_model(
            docs, read_training_labels(spark, data_dir).where("quality = 1")
        ),
    )
    return scored_df.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, ``kept`` flag and the learned ``rule`` that rejects it, if any."""
    docs = _read_texts(spark, data_dir)
    return apply_quality_rules(
        docs, learn_decision_list(docs, read_training_labels(spark, data_dir))
    ).drop("text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    return bpe.decode(
        bpe.encode(_read_texts(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`plan_standard_mix` samples from each document."""
    return plan_standard_mix(read_corpus_table(spark, data_dir)).usage()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), JaccardJoinConfig(width=4, threshold=0.85)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus and return each cleaned document with its removed spans."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def training_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as shuffled binary shards of 2,048-token sequences, and return their index."""
    path = output_dir or new_scratch_path(spark, "training-shards")
    write_training_shards(_read_texts(spark, data_dir), bpe.Vocabulary.load(), path)
    return read_index(spark, path)


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents into shards of at most 32 MiB, and return each document's shard assignment."""
    sharded_df = write_shards(
        read_corpus_table(spark, data_dir),
        output_dir or new_scratch_path(spark, "document-shards"),
    )
    return sharded_df.select("doc_id", "shard", "shard_depth", "n_bytes")


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the word count of ``docs``, with cyclic source weights 3, 1, 2 and at most two epochs."""
    sizes_df = measure_documents(docs)
    return plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df, [3, 1, 2]), budget=1.5, max_epochs=2
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")
