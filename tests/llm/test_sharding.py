import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from obsflow.llm import queries, sharding
from obsflow.llm.documents import read_corpus_table
from obsflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_numbered_documents,
    uses_python_workers,
    with_conflicting_columns,
)


def split_recursively(rows, max_bytes, prefix=""):
    if len(rows) <= 1 or sum(size for _, _, size in rows) <= max_bytes:
        return {doc_id: f"h{prefix}" for doc_id, _, _ in rows}
    buckets = ([row for row in rows if row[1].startswith(prefix + bit)] for bit in "01")
    return split_recursively(
        next(buckets), max_bytes, prefix + "0"
    ) | split_recursively(next(buckets), max_bytes, prefix + "1")


def collect_shard_assignments(docs, max_bytes):
    return dict(assign_shards(docs, max_bytes).select("doc_id", "shard").collect())


@pytest.mark.parametrize(("limit", "broadcast_entries"), [(100, 1 << 20), (3000, 0)])
def test_only_oversized_buckets_split(
    spark, many_slices, monkeypatch, limit, broadcast_entries
):
    monkeypatch.setattr(sharding, "_BROADCAST_ENTRIES", broadcast_entries)
    rng = random.Random(1)
    docs = make_numbered_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "é" * 500_000,
            *["copy"] * 500,
            *("x" * rng.randrange(80) for _ in range(1000)),
        ],
    )
    hashed = docs.select("doc_id", F.xxhash64("doc_id", "text"), "text").collect()
    rows = [
        (doc_id, f"{row_hash % 2**64:064b}", len((text or "").encode()) + 8)
        for doc_id, row_hash, text in hashed
    ]
    assert collect_shard_assignments(docs, limit) == split_recursively(rows, limit)


def test_bucket_at_limit_is_not_split_and_growth_preserves_shard_prefixes(spark):
    at_limit, over_limit = (
        collect_shard_assignments(make_numbered_documents(spark, ["12"] * count), 1000)
        for count in (100, 101)
    )
    assert set(at_limit.values()) == {"h"} and set(over_limit.values()) == {"h0", "h1"}
    after_growth = collect_shard_assignments(
        make_numbered_documents(spark, ["12"] * 400), 1000
    )
    assert all(
        after_growth[doc_id].startswith(shard) for doc_id, shard in over_limit.items()
    )


def test_rows_with_identical_hashes_are_split_into_pages(spark, many_slices, tmp_path):
    rows = [
        *[(1, "same")] * 200,
        *[(None, None)] * 50,
        *[(2, "x" * 999)] * 2,
        *((None, str(n)) for n in range(100)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "hash", "depth", "page", "shard"
    )
    written = write_shards(docs, f"{tmp_path}/shards", 240).collect()
    assert Counter(row[:2] for row in written) == Counter(
        rows
    ) and preserves_conflicting_columns(written, "hash", "depth", "page")
    sizes_by_shard = defaultdict(list)
    for row in written:
        sizes_by_shard[row.shard].append(row.n_bytes)
    assert all(
        sum(sizes) <= 240 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(sizes_by_shard)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(make_numbered_documents(spark, []), f"{tmp_path}/shards").collect()
        == []
    )


def test_sample_corpus_is_sharded_without_python_workers(spark, sample_data):
    docs = read_corpus_table(spark, sample_data)
    assert sorted(
        row.doc_id for row in queries.document_shards(spark, sample_data).collect()
    ) == list(range(docs.count()))
    assert not uses_python_workers(assign_shards(docs))
