"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, mix and tokenize.

Each stage takes the session, the previous stage's output and the corpus directory. Every stage but
the last preserves its input columns. See each stage's operator in :mod:`obsflow.llm` for how it handles
null, empty and very long texts, ties, duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import bpe
from obsflow.llm.documents import (
    null_to_empty,
    pack_columns,
    read_corpus_table,
    read_training_labels,
    unpack_columns,
)
from obsflow.llm.jaccard_join import JaccardJoinConfig, drop_near_duplicates
from obsflow.llm.line_dedup import clean_and_filter_documents
from obsflow.llm.quality_classifier import drop_low_quality, fit_quality_model
from obsflow.llm.queries import plan_standard_mix
from obsflow.llm.staging import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all documents with no words."""
    model = fit_quality_model(
        docs, read_training_labels(spark, sf_dir).where("quality = 1")
    )
    return drop_low_quality(docs, model)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows (keeping the first), drop documents left empty, and recompute ``n_chars``."""
    return clean_and_filter_documents(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, JaccardJoinConfig(width=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents according to the source mix, emitting each zero, one or two times."""
    return plan_standard_mix(docs).whole_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decodes_exactly``, which flags a lossless encode/decode round trip."""
    return unpack_columns(
        bpe.round_trip(
            pack_columns(docs, text=null_to_empty("text")), bpe.Vocabulary.load()
        ),
        token_ids=F.col("token_ids"),
        n_tokens=F.size("token_ids").cast("long"),
        decodes_exactly=F.col("decoded") == F.col("text"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
