"""Byte-pair encoding (BPE) and decoding with contiguous rank arrays.

Each word is stored as its subword boundaries plus the merge rank of each adjacent pair. Each step
scans for the lowest rank, removes that boundary and recomputes the two neighbouring ranks, until no
merges remain. Steps are vectorized: a batch's distinct words with the same number of subwords form
the rows of one matrix. Because scanning is quadratic, rare very long words use a heap instead, which
produces the same merges.

Encoding runs within each input partition and requires no shuffle.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.batches import (
    to_binary_array,
    slice_by_size,
    to_byte_buffer,
    sizes_to_offsets,
    slice_texts,
)
from obsflow.llm.documents import null_to_empty, pack_columns, unpack_columns
from obsflow.llm.word_splitting import word_offsets

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
# Bytes of text a task encodes at a time. Larger slices deduplicate more words but use more memory.
SLICE_BYTES = 4 << 20

_SLICE_TOKENS = 1 << 20
_SHORT_WORD_BYTES = 256
_NO_TOKEN = -1
_NO_MERGE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary."""

    spellings: pa.Array  # token bytes, indexed by token id
    byte_ids: np.ndarray  # token id for each byte value
    pairs: pd.Index  # merge pairs packed as ``left << 32 | right``, indexed by rank
    merged_ids: np.ndarray  # token id produced by each merge, indexed by rank
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
            ).read_text(encoding="utf-8")
        )
        _validate_byte_level_bpe(config)
        token_to_id = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {token_id: content for content, token_id in special_ids.items()}
        for token, token_id in token_to_id.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        return cls(
            spellings=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.large_binary(),
            ),
            byte_ids=np.array([token_to_id[char] for char in byte_chars], np.int32),
            pairs=pd.Index(
                [
                    token_to_id[left] << 32 | token_to_id[right]
                    for left, right in merges
                ],
                dtype=np.int64,
            ),
            merged_ids=np.array(
                [token_to_id[left + right] for left, right in merges], np.int32
            ),
            special_ids=special_ids,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` into a flat array of token ids and each text's offsets into that array."""
        data, text_offsets = to_byte_buffer(texts)
        offsets = self._word_offsets(data, text_offsets)
        words = to_binary_array(data, offsets).dictionary_encode()
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return (
            tokens.values.to_numpy(),
            tokens.offsets.to_numpy()[np.searchsorted(offsets, text_offsets)],
        )

    def decode(self, token_lists: pa.Array) -> pa.Array:
        ids = token_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        data, offsets = to_byte_buffer(
            self.spellings.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
            )
        )
        text_offsets = offsets[
            sizes_to_offsets(pc.list_value_length(token_lists).fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in pairwise(text_offsets)
            ],
            pa.string(),
        )

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find word boundaries, keeping special tokens whole and splitting the text on each side independently."""
        special_pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
        )
        text_spans = pairwise(text_offsets.tolist()) if self.special_ids else ()
        special_offsets = np.array(
            [
                match.span()
                for span in text_spans
                for match in special_pattern.finditer(data, *span)
            ],
            np.int64,
        ).ravel()
        offsets = word_offsets(data, np.concatenate([text_offsets, special_offsets]))
        if not len(special_offsets):
            return offsets
        return np.union1d(
            special_offsets, offsets[np.searchsorted(special_offsets, offsets) % 2 == 0]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words. ``ids`` has one slot per byte: a subword's first holds its id, the rest ``_NO_TOKEN``."""
        data, offsets = to_byte_buffer(words)
        ids = np.append(self.byte_ids[data], np.int32(_NO_TOKEN))
        starts, lengths = offsets[:-1], np.diff(offsets)
        for word_index in np.flatnonzero(
            pc.is_in(words, pa.array(self.special_ids.keys(), words.type))
        ):
            ids[offsets[word_index] : offsets[word_index + 1]] = _NO_TOKEN
            ids[offsets[word_index]] = self.special_ids[words[word_index].as_py()]
            lengths[word_index] = 1

        is_short = lengths <= _SHORT_WORD_BYTES
        self._merge_by_scanning(ids, starts[is_short], lengths[is_short])
        if not is_short.all():
            merge_ranks = dict(zip(self.pairs.tolist(), range(len(self.pairs))))
            for start, end in zip(starts[~is_short], offsets[1:][~is_short]):
                ids[start:end] = self._merge_by_heap(
                    ids[start:end].tolist(), merge_ranks
                )
        token_positions = np.flatnonzero(ids != _NO_TOKEN)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_positions, offsets), ids[token_positions]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _merge_by_scanning(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place. Each ``bounds`` row ends at the last slot of ``ids``, a sentinel that never merges."""
        max_length = lengths.max(initial=0)
        bounds = np.empty((0, max_length + 1), np.int64)
        ranks = np.empty((0, max_length + 1), np.uint32)
        for n_subwords in range(max_length, 1, -1):
            new_bounds = starts[lengths == n_subwords, None] + np.arange(n_subwords + 1)
            new_bounds[:, -1] = len(ids) - 1
            bounds = np.concatenate([bounds, new_bounds])
            ranks = np.concatenate(
                [
                    ranks,
                    self._ranks(ids[new_bounds], np.roll(ids[new_bounds], -1, axis=1)),
                ]
            )

            merge_pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(ranks)), merge_pos] != _NO_MERGE
            bounds = bounds[can_merge]
            ranks = ranks[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = np.arange(len(bounds))
            ids[bounds[rows, merge_pos]] = self.merged_ids[ranks[rows, merge_pos]]
            ids[bounds[rows, merge_pos + 1]] = _NO_TOKEN

            keep_mask = np.arange(n_subwords + 1) != merge_pos[:, None] + 1
            bounds = bounds[keep_mask].reshape(-1, n_subwords)
            ranks = ranks[keep_mask].reshape(-1, n_subwords)
            for pos in (merge_pos - 1, merge_pos):
                ranks[rows, pos] = self._ranks(
                    ids[bounds[rows, pos]], ids[bounds[rows, pos + 1]]
                )

    def _merge_by_heap(self, ids: list[int], merge_ranks: dict[int, int]) -> list[int]:
        ids.append(_NO_TOKEN)
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = [*range(1, len(ids)), 0]

        def get_rank(pos: int) -> int | None:
            return merge_ranks.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self.merged_ids[rank]), _NO_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return ids[:-1]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` by encoding ``text`` as ``tokenizers`` does, without truncation or extra tokens.

    Special token strings in the text map to their ids. Null or empty text produces no tokens, and
    invalid UTF-8 is treated as U+FFFD. Rows are encoded independently, so duplicates are preserved and
    empty input gives empty output. An existing ``token_ids`` column is replaced; others pass through.
    """

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary)

    # Mark the UDF nondeterministic so the optimizer does not repeat the call for each use of its result.
    return docs.withColumn(
        "token_ids", bpe_encode.asNondeterministic()(sanitize_text("text"))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column by decoding ``token_ids``, including special tokens.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 sequences are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                vocabulary.decode,
                slice_by_size(batch, pc.list_value_length(batch), _SLICE_TOKENS),
            )

    return df.withColumn("decoded", bpe_decode("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using one Python worker per task instead of two."""

    @F.arrow_udf("token_ids array<int>, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in _encode_batches(batches, vocabulary):
            chunks = slice_by_size(tokens, pc.list_value_length(tokens), _SLICE_TOKENS)
            decoded = pa.concat_arrays([vocabulary.decode(chunk) for chunk in chunks])
            yield pa.StructArray.from_arrays(
                [tokens, decoded], ["token_ids", "decoded"]
            )

    packed_docs = pack_columns(
        docs, both=bpe_round_trip.asNondeterministic()(sanitize_text("text"))
    )
    return unpack_columns(
        packed_docs, token_ids=F.col("both.token_ids"), decoded=F.col("both.decoded")
    )


def sanitize_text(text: Column | str) -> Column:
    """Convert text to non-null, valid UTF-8, as required by :meth:`Vocabulary.encode`."""
    return F.make_valid_utf8(null_to_empty(text))


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    for batch in batches:
        for texts in slice_texts(batch, SLICE_BYTES):
            ids, offsets = vocabulary.encode(texts)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(0x100)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if "merges" not in model or not is_byte_level or any(unsupported_options):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
