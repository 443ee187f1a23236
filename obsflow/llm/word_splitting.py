r"""Vectorised word splitting (pre-tokenization) for a byte-level tokenizer.

Word boundaries match those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed from character classes for a whole batch at once, which avoids allocating a Python
object per word.
"""

from __future__ import annotations

import numpy as np
from tokenizers import NormalizedString, Regex

# Maps each character class to a representative character.
_CHAR_CLASSES = {r"\p{L}": "a", r"\p{N}": "1", r"\s": " ", r"[^a1 ]": "."}
# English contraction suffixes, which form one word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def word_offsets(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return the word offsets in UTF-8 ``data``. Words never cross ``boundaries``, which must include both ends."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    char_classes = _classify_bytes(data)
    is_split = is_boundary.copy()
    is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. If it is a space, attach it to the next word.
    is_whitespace = char_classes == ord(" ")
    after_whitespace = (
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]) + 1
    )
    last_whitespace = after_whitespace - 1
    for _ in range(2):
        last_whitespace -= _is_continuation_byte(data[last_whitespace])
    is_split[last_whitespace] = True
    is_split[after_whitespace[data[last_whitespace] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_split)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _classify_code_points(code_points: list[int]) -> np.ndarray:
    """Classify code points using the Unicode tables of the ``tokenizers`` library.

    Other Unicode versions disagree on recently added letters.
    """
    characters = NormalizedString("".join(map(chr, code_points)))
    for pattern, char_class in _CHAR_CLASSES.items():
        characters.replace(Regex(pattern), char_class)
    return np.frombuffer(characters.normalized.encode(), np.uint8)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    char_classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(list(range(256))).tobytes()),
        np.uint8,
    )
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_idx]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_classes[non_ascii_idx] = _classify_code_points(distinct.tolist())[inverse][
        np.cumsum(~_is_continuation_byte(non_ascii_bytes)) - 1
    ]
    return char_classes
