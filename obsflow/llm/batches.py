"""Helpers for processing Arrow text batches in size-bounded slices within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(
    values: pa.Array, sizes: pa.Array, target_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose ``sizes`` sum to about ``target_size``. Oversized values are never split."""
    if len(values):
        split_points = (
            np.flatnonzero(
                np.diff(
                    sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // target_size
                )
            )
            + 1
        )
        for start, end in pairwise([0, *split_points, len(values)]):
            yield values.slice(start, end - start)


def slice_texts(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    return slice_by_size(texts, pc.binary_length(texts), target_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous items to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TextSegments(NamedTuple):
    """Dictionary-encoded words or lines from a batch of texts, in their original order."""

    distinct: pa.Array
    ids: np.ndarray  # each segment's index in ``distinct``
    owners: np.ndarray  # index of each segment's source text


def split_words(texts: pa.Array) -> TextSegments:
    return _encode_nonblank_segments(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextSegments:
    return _encode_nonblank_segments(pc.split_pattern(texts, "\n"))


def _encode_nonblank_segments(segment_lists: pa.Array) -> TextSegments:
    encoded = segment_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.int64)
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[ids]
    return TextSegments(
        encoded.dictionary,
        ids[is_nonblank],
        pc.list_parent_indices(segment_lists).to_numpy()[is_nonblank],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
