"""Shared helpers for document tables, which have an integer ``doc_id``, a ``text`` and any other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.columns import as_column, alias_columns

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

NUM_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out("doc_id"))


def is_held_out(doc_id: Column | str) -> Column:
    """Check whether a document is in the 20% evaluation split. Null ids are never held out."""
    return (F.crc32(as_column(doc_id).cast("string")) % NUM_FOLDS).eqNullSafe(0)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def text_digest(text: Column | str) -> Column:
    """Hash text to a 16-byte join key. Null is treated as an empty string."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def pack_columns(docs: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``doc`` struct to avoid name collisions, and add ``temp_columns``."""
    return docs.select(F.struct("*").alias("doc"), *alias_columns(temp_columns))


def unpack_columns(rows: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_columns` and add ``result_columns``, overwriting matching names."""
    names = rows.schema["doc"].dataType.names
    columns = {name.lower(): F.col("doc").getField(name).alias(name) for name in names}
    columns.update(
        (name.lower(), column.alias(name)) for name, column in result_columns.items()
    )
    return rows.select(*columns.values())
