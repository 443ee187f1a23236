"""Corpus-wide line deduplication using sliding windows.

Every window of three consecutive lines is hashed. The first occurrence of each window, ordered by
``doc_id`` and then position, is kept; later occurrences are merged into spans and removed. Only hashes
are grouped, with partial aggregation, so a window that appears in every document costs one row per
task. The document text is shuffled once, for the join with the spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.documents import WORD_PATTERN, pack_columns, unpack_columns
from obsflow.llm.expressions import let, indexes_where
from obsflow.llm.staging import staged

_WHITESPACE_CHARS = " \t\v\f\r"
_SPANS_SCHEMA = "array<struct<first: int, last: int>>"


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text`` and add ``removed_spans`` and ``n_removed_lines``.

    Each span holds its zero-based ``first`` and ``last`` line. Lines are compared exactly after trimming
    whitespace. Windows skip blank lines, which are removed only when they fall inside a span. Duplicates
    within a single document also count. The first occurrence of a line is never removed.

    Every input row is returned. Null text stays null, text with fewer than ``window_size`` lines
    (including empty text) is unchanged, and fully duplicated text becomes empty. Long texts are not
    truncated. A null ``doc_id`` sorts last, and ties on id are broken by text hash. Rows with the same
    id and text are treated as one document and get the same result. Empty input produces empty output.
    Other columns are preserved unless their names collide with an output column.
    """
    removed_spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    n_lines = F.aggregate(
        removed_spans,
        F.lit(0),
        lambda acc, span: acc + span["last"] - span["first"] + 1,
    )
    return unpack_columns(
        _remove_duplicate_spans(docs, window_size),
        text=F.col("text"),
        removed_spans=removed_spans,
        n_removed_lines=n_lines,
    )


def clean_and_filter_documents(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but add no columns and drop rows that lose all their words."""
    cleaned_df = _remove_duplicate_spans(docs, window_size).where(
        F.col("spans").isNull() | F.col("text").rlike(WORD_PATTERN)
    )
    return unpack_columns(cleaned_df, text=F.col("text"))


def _remove_duplicate_spans(docs: DataFrame, window_size: int) -> DataFrame:
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    packed_df = pack_columns(docs, place=_document_key())
    windows_df = staged(
        packed_df.select(
            "place", F.inline(_hash_line_windows(F.col("doc.text"), window_size))
        )
    )
    spans_df = (
        _find_duplicate_windows(windows_df)
        .groupBy("place")
        .agg(F.collect_set(F.struct("first", "last")).alias("covered"))
    )
    spans_df = staged(
        spans_df.select("place", _merge_spans(F.col("covered")).alias("spans"))
    )
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(
        _remove_spans(F.col("doc.text"), F.col("spans"))
    )
    # The spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the text.
    return packed_df.join(spans_df.hint("shuffle_hash"), "place", "left").withColumn(
        "text", text
    )


def _document_key() -> Column:
    """Build a key that identifies a document and defines the corpus sort order."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        F.zeroifnull(doc_id).alias("id"),
        F.xxhash64("text").alias("tie"),
    )


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return each window's hash and first and last line. The hash is 128 bits to make collisions negligible."""

    def hash_window(lines: Column, nonblank_indexes: Column, index: Column) -> Column:
        window_lines = [
            lines[nonblank_indexes[index + offset]] for offset in range(window_size)
        ]
        return F.struct(
            F.xxhash64(*window_lines).alias("high"),
            F.xxhash64(F.lit("low"), *window_lines).alias("low"),
            nonblank_indexes[index].alias("first"),
            nonblank_indexes[index + window_size - 1].alias("last"),
        )

    def hash_all_windows(lines: Column, nonblank_indexes: Column) -> Column:
        starts = F.slice(
            nonblank_indexes,
            1,
            F.greatest(F.size(nonblank_indexes) - window_size + 1, F.lit(0)),
        )
        return F.transform(
            starts, lambda _, index: hash_window(lines, nonblank_indexes, index)
        )

    def hash_nonblank_windows(lines: Column) -> Column:
        return let(
            indexes_where(lines, lambda line, _: line != ""),
            lambda indexes: hash_all_windows(lines, indexes),
        )

    return let(
        F.transform(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS))
        ),
        hash_nonblank_windows,
    )


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    occurrence = F.struct("place", "first")
    counts_df = windows_df.groupBy("high", "low").agg(
        F.min(occurrence).alias("original"), F.count("*").alias("copies")
    )
    # Staging this side gives it a plain shuffle, which lets Spark split skewed join partitions for hot keys.
    duplicates_df = staged(counts_df.where("copies > 1").drop("copies"))
    return windows_df.join(duplicates_df, ["high", "low"]).where(
        occurrence != F.col("original")
    )


def _merge_spans(duplicate_windows: Column) -> Column:
    """Merge overlapping or adjacent windows into spans. Sorting windows by first line also sorts them by last line."""

    def build_spans(windows: Column, start_indexes: Column) -> Column:
        def build_span(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(start_indexes, index + 1), F.size(windows)) - 1
            return F.struct(
                windows[start]["first"].alias("first"),
                windows[end]["last"].alias("last"),
            )

        return F.transform(start_indexes, build_span)

    def merge_sorted(windows: Column) -> Column:
        def starts_new_span(window: Column, index: Column) -> Column:
            return (index == 0) | (
                window["first"] > F.get(windows, index - 1)["last"] + 1
            )

        return let(
            indexes_where(windows, starts_new_span),
            lambda start_indexes: build_spans(windows, start_indexes),
        )

    return let(F.sort_array(duplicate_windows), merge_sorted)


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_gap_indexes(lines: Column, index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["last"] + 1, F.lit(0))
        end = F.coalesce(F.get(spans, index)["first"], F.size(lines))
        return F.when(start < end, F.sequence(start, end - 1))

    def get_remaining_lines(lines: Column) -> Column:
        gaps = F.transform(
            F.sequence(F.lit(0), F.size(spans)),
            lambda index: get_gap_indexes(lines, index),
        )
        return F.transform(
            F.flatten(F.array_compact(gaps)), lambda position: lines[position]
        )

    return F.array_join(let(F.split(text, "\n"), get_remaining_lines), "\n")
