"""Language-independent text counts and ratios, used by both quality filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.batches import (
    TextSegments,
    to_byte_buffer,
    split_lines,
    split_words,
    slice_texts,
)
from obsflow.llm.documents import null_to_empty

_SLICE_BYTES = 1 << 20
_SHORT_WORD, _LONG_WORD = 3, 20

# ASCII character classes, counted at any position in the text.
_CHAR_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_digits": b"0123456789",
    "n_stops": b".",
    "n_commas": b",;:",
    "n_exclamations": b"!?",
}

# Maps each count to the name of the feature obtained by dividing it by the word count.
_PER_WORD_FEATURES = {
    "word_chars": "mean_word_length",
    "n_symbols": "symbols_per_word",
    "n_digits": "digits_per_word",
    "n_stops": "stops_per_word",
    "n_commas": "commas_per_word",
    "n_exclamations": "exclamations_per_word",
    "n_repeat_words": "repeat_word_share",
    "n_stutters": "stutter_share",
    "n_distinct_words": "distinct_word_share",
    "n_upper_words": "upper_word_share",
    "n_letter_words": "letter_word_share",
    "n_short_words": "short_word_share",
    "n_long_words": "long_word_share",
}

COUNT_FIELDS = ("n_words", "n_lines", "n_dup_lines", *_PER_WORD_FEATURES)
FEATURES = (
    *_PER_WORD_FEATURES.values(),
    "dup_line_share",
    "log_words_per_line",
    "log_words",
)


def text_counts(text: Column | str) -> Column:
    """Return a struct of exact :data:`COUNT_FIELDS` for the full text; all are 0 for a null or empty text.

    ``word_chars`` counts the code points in words. Only lines containing a word are counted, and
    ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts words within a
    trigram that occurs at least twice in the text. ``n_stutters`` counts words equal to the previous word.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def count_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for counts in map(_compute_text_counts, slice_texts(batch, _SLICE_BYTES)):
                yield pa.StructArray.from_arrays(
                    [counts[name].astype(np.int64) for name in COUNT_FIELDS],
                    COUNT_FIELDS,
                )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each use of its result.
    return count_text.asNondeterministic()(F.make_valid_utf8(null_to_empty(text)))


def compute_features(counts: Column) -> dict[str, Column]:
    """Compute :data:`FEATURES` from a :func:`text_counts` struct. Features are never null."""
    n_words = F.greatest(counts["n_words"], F.lit(1))
    n_lines = F.greatest(counts["n_lines"], F.lit(1))
    return {
        **{
            feature: counts[field] / n_words
            for field, feature in _PER_WORD_FEATURES.items()
        },
        "dup_line_share": counts["n_dup_lines"] / n_lines,
        "log_words_per_line": F.log(n_words / n_lines),
        "log_words": F.log1p(counts["n_words"]),
    }


def sample_features(
    df: DataFrame, size: int, seed: int, *extra_cols: str
) -> np.ndarray:
    """Sample up to ``size`` rows and return a matrix of their features followed by ``extra_cols``.

    ``df`` must have ``doc_id`` and ``counts``. The rows with the lowest hashes are returned in hash
    order, so the sample does not depend on partitioning.
    """
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "counts"), F.lit(1 << 40)) / (
        1 << 40
    )
    # Pre-filter so that each task does not emit a full sample of its own.
    sampled = (
        df.where(sample_key * df.count() < 2 * size)
        .orderBy(sample_key, "counts", *extra_cols)
        .limit(size)
    )
    table = (
        sampled.select(*compute_features(F.col("counts")).values(), *extra_cols)
        .toDF(*FEATURES, *extra_cols)
        .toArrow()
    )
    return np.column_stack(
        [column.to_numpy().astype(np.float64) for column in table.columns]
    )


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = split_lines(texts)

    def count_per_text(
        segments: TextSegments, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(segments.owners, weights, minlength=len(texts))

    def sum_over_words(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return count_per_text(words, np.asarray(vocab_values)[words.ids])

    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    word_codes = _factorize_pairs(words.owners, words.ids)
    return {
        **_count_char_classes(texts),
        "n_words": count_per_text(words),
        "n_lines": count_per_text(lines),
        "n_dup_lines": count_per_text(
            lines, ~_is_first_occurrence(_factorize_pairs(lines.owners, lines.ids))
        ),
        "word_chars": sum_over_words(word_lengths),
        "n_repeat_words": count_per_text(words, _in_repeated_window(word_codes)),
        "n_stutters": count_per_text(words, np.diff(word_codes, prepend=-1) == 0),
        "n_distinct_words": count_per_text(words, _is_first_occurrence(word_codes)),
        "n_upper_words": sum_over_words(pc.utf8_is_upper(words.distinct)),
        "n_letter_words": sum_over_words(pc.utf8_is_alpha(words.distinct)),
        "n_short_words": sum_over_words(word_lengths <= _SHORT_WORD),
        "n_long_words": sum_over_words(word_lengths >= _LONG_WORD),
    }


def _count_char_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    class_lookup = bytearray(256)
    for class_id, chars in enumerate(_CHAR_CLASSES.values(), 1):
        for char in chars:
            class_lookup[char] = class_id
    data, offsets = to_byte_buffer(texts)
    class_ids = np.frombuffer(data.tobytes().translate(class_lookup), np.uint8)
    positions = np.flatnonzero(class_ids != 0)
    matched_ids = class_ids[positions]
    return {
        name: np.diff(np.searchsorted(positions[matched_ids == class_id], offsets))
        for class_id, name in enumerate(_CHAR_CLASSES, 1)
    }


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode pairs of 31-bit values as zero-based integer codes, in order of first appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a repeated trigram.

    Word codes are not shared between texts, so a trigram that spans a text boundary is never repeated.
    """
    trigrams = _factorize_pairs(
        _factorize_pairs(word_codes[:-2], word_codes[1:-1]), word_codes[2:]
    )
    is_repeated = np.bincount(trigrams)[trigrams] > 1
    mask = np.zeros(len(word_codes), bool)
    for offset in range(3):
        mask[offset : offset + len(is_repeated)] |= is_repeated
    return mask
