"""Write token shards to disk in training order.

The documents' tokens are concatenated into one stream ordered by ``doc_id``, with a separator after
each document. The stream is split into fixed-length sequences, and a keyed Feistel permutation assigns
each sequence a *slot*, its position in the training order. Each range of slots is one partition, which
writes one headerless file of little-endian token ids. A trainer reads the files sequentially and can
resume from any slot with a single seek.

    <path>/shard-000000.bin ...   token sequences
    <path>/index/                 Parquet index, one row per sequence
    <path>/layout.json            written last, so it doubles as the completion marker

Tasks open the files through PyArrow, which must support the path's file system.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from obsflow.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    slice_texts,
)
from obsflow.llm.bpe import SLICE_BYTES, Vocabulary, sanitize_text
from obsflow.llm.permutation import permute
from obsflow.llm.staging import staged, staging_settings
from obsflow.sources.files import list_entry_names, to_qualified_uri, make_folder

SEPARATOR_TOKEN = "<|endoftext|>"

_INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence": pa.int64(),
        "shard": pa.int64(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "sha256": pa.string(),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot on disk."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    separator_id: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes


def write_training_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 0,
    waves: int = 2,
) -> ShardLayout:
    """Tokenise each document in full and write the shards to ``path``, a new or empty directory.

    The shards are written in ``waves`` passes. Each pass reads all tokens but shuffles only those of its
    own shards, so more waves need less executor disk. The output is deterministic for the same rows and key.

    A null or empty text contributes only its separator, a long text spans multiple sequences, and the
    stream's last sequence is padded with separators. Null ids sort last, ties on id are broken by text
    hash, and duplicate rows are kept. Empty input produces a layout with no shards. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError("lengths and counts must be positive")
    spark = docs.sparkSession
    if list_entry_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    make_folder(spark, f"{path}/index")
    uri = to_qualified_uri(spark, path)

    dtype = "<u2" if len(vocabulary.spellings) <= 1 << 16 else "<u4"
    separator_id = vocabulary.special_ids[SEPARATOR_TOKEN.encode()]
    stream_df = staged(_build_token_stream(docs, vocabulary, dtype, separator_id))
    # Collects only one token count per range partition.
    partition_sizes = dict(stream_df.groupBy("part").agg(F.max("end")).collect())
    partition_offsets = sizes_to_offsets(
        np.array(
            [
                partition_sizes.get(part, 0)
                for part in range(max(partition_sizes, default=0) + 1)
            ]
        )
    )
    layout = ShardLayout(
        int(partition_offsets[-1]),
        sequence_length,
        sequences_per_shard,
        dtype,
        separator_id,
        key,
    )

    for start_shard, end_shard in pairwise(
        sorted({layout.n_shards * wave // waves for wave in range(waves + 1)})
    ):
        segments_df = _split_into_slots(
            stream_df, partition_offsets, layout, range(start_shard, end_shard)
        )
        partition_id = F.expr(f"slot DIV {sequences_per_shard} - {start_shard}").cast(
            "int"
        )
        sorted_df = segments_df.repartitionById(
            end_shard - start_shard, partition_id
        ).sortWithinPartitions("slot", "position")
        index_df = sorted_df.mapInArrow(
            lambda batches: _write_shards(batches, uri, layout),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        with staging_settings(spark):
            index_df.write.mode("append").parquet(f"{path}/index")

    fs, base_dir = FileSystem.from_uri(uri)
    with fs.open_output_stream(f"{base_dir}/layout.json") as file:
        file.write(json.dumps(asdict(layout)).encode())
    return layout


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: one row per sequence with its ``slot``, sequence number, location and content metadata."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_sequences(path: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``start_slot``. Does not require a Spark session."""
    fs, base_dir = FileSystem.from_uri(path)
    with fs.open_input_stream(f"{base_dir}/layout.json") as file:
        layout = ShardLayout(**json.loads(file.read()))
    start_shard, start_row = divmod(
        min(start_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(start_shard, layout.n_shards):
        with fs.open_input_file(_shard_path(base_dir, shard)) as file:
            file.seek(start_row * layout.stride if shard == start_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)


def _shard_path(base_dir: str, shard: int) -> str:
    return f"{base_dir}/shard-{shard:06d}.bin"


def _build_token_stream(
    docs: DataFrame, vocabulary: Vocabulary, dtype: str, separator_id: int
) -> DataFrame:
    """Return each document's packed ``tokens`` and their ``end`` offset within range partition ``part``."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for texts in slice_texts(batch["text"], SLICE_BYTES):
                ids, offsets = vocabulary.encode(texts)
                ids = np.insert(ids.astype(dtype), offsets[1:], separator_id)
                offsets = offsets + np.arange(len(offsets))
                rows = batch.slice(row_offset, len(texts)).drop_columns("text")
                tokens = to_binary_array(ids, offsets * ids.itemsize).cast(pa.binary())
                yield rows.append_column(
                    "end", pa.array(token_offset + offsets[1:])
                ).append_column("tokens", tokens)
                token_offset = token_offset + len(ids)
                row_offset = row_offset + len(texts)

    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
        F.xxhash64("text").alias("tie"),
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    ).mapInArrow(tokenise, "part int, doc_id long, end long, tokens binary")


def _split_into_slots(
    stream_df: DataFrame,
    partition_offsets: np.ndarray,
    layout: ShardLayout,
    shards: range,
) -> DataFrame:
    """Split documents at sequence boundaries and return the segments in ``shards``, each with its ``slot``."""
    seq_len = layout.sequence_length
    token_bytes = layout.token_bytes

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = to_byte_buffer(batch["tokens"])
            ends = partition_offsets[batch["part"].to_numpy()] + batch["end"].to_numpy()
            starts = ends - np.diff(offsets) // token_bytes
            segment_counts = (ends - 1) // seq_len - starts // seq_len + 1
            doc_idx = np.repeat(np.arange(len(batch)), segment_counts)
            sequence_ids = (
                starts[doc_idx] // seq_len
                + np.arange(len(doc_idx))
                - sizes_to_offsets(segment_counts)[doc_idx]
            )
            positions = np.maximum(sequence_ids * seq_len, starts[doc_idx])
            tokens = to_binary_array(
                data,
                np.append(
                    offsets[doc_idx] + (positions - starts[doc_idx]) * token_bytes,
                    len(data),
                ),
            )
            slots = permute(sequence_ids, layout.n_sequences, layout.key)
            segments = {
                "slot": slots,
                "position": positions,
                "doc_id": batch["doc_id"].take(doc_idx),
            }
            shard_ids = slots // layout.sequences_per_shard
            in_range = (shards.start <= shard_ids) & (shard_ids < shards.stop)
            yield pa.record_batch(
                {**segments, "tokens": tokens.cast(pa.binary())}
            ).filter(in_range)

    return stream_df.mapInArrow(
        split_documents, "slot long, position long, doc_id long, tokens binary"
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write shard files and yield their index rows.

    Each shard is written to a temporary file and renamed once complete. Task retries are idempotent.
    """
    fs, base_dir = FileSystem.from_uri(uri)
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for shard, shard_segments in groupby(
        segments, key=lambda segment: segment["slot"] // layout.sequences_per_shard
    ):
        temp_path = f"{base_dir}/_unfinished-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            index_rows = [
                _write_sequence(file, group, layout)
                for _, group in groupby(shard_segments, key=itemgetter("slot"))
            ]
        fs.move(temp_path, _shard_path(base_dir, shard))
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def _write_sequence(
    file: pa.NativeFile, segments: Iterable[dict], layout: ShardLayout
) -> dict:
    segments = list(segments)
    tokens = b"".join(segment["tokens"] for segment in segments)
    n_tokens = len(tokens) // layout.token_bytes
    tokens += layout.separator_id.to_bytes(layout.token_bytes, "little") * (
        layout.sequence_length - n_tokens
    )
    file.write(tokens)
    shard, row = divmod(segments[0]["slot"], layout.sequences_per_shard)
    return {
        "slot": segments[0]["slot"],
        "sequence": segments[0]["position"] // layout.sequence_length,
        "shard": shard,
        "byte_offset": row * layout.stride,
        "n_tokens": n_tokens,
        "doc_ids": [segment["doc_id"] for segment in segments],
        "sha256": hashlib.sha256(tokens).hexdigest(),
    }
