"""Read every file in a folder, regardless of name or size.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore, and
cannot open names containing a colon. This module lists and reads files on the executors with PyArrow,
which must support the folder's file system.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from obsflow.sources.files import to_qualified_uri
from obsflow.sources.literals import create_local_df
from obsflow.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})
_FILE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "body": pa.binary(),
    }
)


def read_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Return one row per file, recursively, with its relative ``path``, ``size_bytes``, ``modified_at`` and ``body``.

    Only top-level files ending in ``suffix`` are opened; the others have a null body. ``path`` may
    also be a single file or not exist. Each subfolder is listed by one task, and the file paths
    are then repartitioned to be read in parallel.
    """
    file_system, root = FileSystem.from_uri(to_qualified_uri(spark, path))
    file_type = file_system.get_file_info(root).type
    root, _, name = (
        root.rpartition("/") if file_type == FileType.File else (root, "", "")
    )
    root_entries = (
        [] if file_type == FileType.NotFound else [(name, file_type != FileType.File)]
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            {"path": f"{folder}{name}{'/' * is_folder}", "is_folder": is_folder}
            for folder in _iter_paths(batches)
            for name, is_folder in _list_entries(file_system, f"{root}/{folder}")
        )
        return _to_record_batches(entries, _ENTRY_SCHEMA, 10_000)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                _read_file(file_system, root, name, suffix)
                for name in _iter_paths(batches)
            ),
            _FILE_SCHEMA,
            64,
        )

    entries_df = level_df = create_local_df(
        spark, root_entries, "path string, is_folder boolean"
    )
    while not level_df.where("is_folder").isEmpty():
        level_df = materialize(
            level_df.where("is_folder")
            .repartition(num_partitions, "path")
            .mapInArrow(list_folders, level_df.schema)
        )
        entries_df = entries_df.union(level_df)
    files_df = (
        entries_df.where("NOT is_folder")
        .repartition(num_partitions, "path")
        .mapInArrow(read_partition, from_arrow_schema(_FILE_SCHEMA))
    )
    return files_df.withColumn("body", files_df["body"].cast("string"))


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, batch_size)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _list_entries(file_system: FileSystem, folder: str) -> Iterable[tuple[str, bool]]:
    """Return ``(name, is_folder)`` pairs. Local folders are listed lazily; other file systems list eagerly."""
    if isinstance(file_system, LocalFileSystem):
        return (
            (entry.name, entry.is_dir(follow_symlinks=False))
            for entry in os.scandir(folder)
        )
    return (
        (info.base_name, info.type == FileType.Directory)
        for info in file_system.get_file_info(FileSelector(folder))
    )


def _read_file(file_system: FileSystem, root: str, path: str, suffix: str) -> dict:
    info = file_system.get_file_info(f"{root}/{path}")
    body = None
    if info.is_file and path.endswith(suffix) and "/" not in path:
        with file_system.open_input_file(info.path) as file:
            body = file.read()
    return {
        "path": path,
        "size_bytes": info.size,
        "modified_at": info.mtime,
        "body": body,
    }
