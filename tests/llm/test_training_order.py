import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from obsflow.llm import bpe, queries
from obsflow.llm.permutation import permute
from obsflow.llm.training_order import read_index, read_sequences, write_training_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, 7)) == list(range(size))


def test_permutations_are_uncorrelated_across_keys_and_support_large_sizes():
    orders = [
        np.arange(20_000),
        *(permute(np.arange(20_000), 20_000, key) for key in (0, 1, -1)),
    ]
    assert np.abs(np.corrcoef(orders) - np.eye(4)).max() < 0.03
    slots = permute(np.arange(1000), 2**61 + 5, 3)
    assert (
        len(set(slots)) == 1000 and 0 <= slots.min() and 2**60 < slots.max() < 2**61 + 5
    )
    with pytest.raises(ValueError):
        permute(np.array([5]), 5, 0)


def test_shards_contain_full_token_stream_in_permuted_order(
    spark, many_slices, tmp_path
):
    rng = random.Random(1)
    path = f"{tmp_path}/with space"
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randrange(60)) for _ in range(80)),
        generate_prose(rng, 20_000),
    ]
    rows = [*enumerate(texts), (500, "twice"), (500, "twice"), (None, "last")]
    docs = with_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))), "part", "tie", "tokens"
    )
    layout = write_training_shards(
        docs, bpe.Vocabulary.load(), path, 32, sequences_per_shard=100, key=5, waves=3
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY_FILE)
    )
    doc_tokens = [
        (doc_id, token)
        for doc_id, text in rows
        for token in [*tokenizer.encode(text or "").ids, 50256]
    ]
    expected_stream = [token for _, token in doc_tokens] + [50256] * (
        -len(doc_tokens) % 32
    )
    sequences = list(read_sequences(path))
    index = sorted(read_index(spark, path).collect())
    slots = permute(np.arange(len(sequences)), len(sequences), 5)
    assert (
        np.concatenate([sequences[slot] for slot in slots]).tolist() == expected_stream
    )
    assert layout.n_tokens == len(doc_tokens) == sum(row.n_tokens for row in index)
    for row, sequence in zip(index, sequences, strict=True):
        assert (
            slots[row.sequence] == row.slot == row.shard * 100 + row.byte_offset // 64
        )
        assert row.sha256 == hashlib.sha256(sequence).hexdigest()
        assert set(row.doc_ids) == {
            doc_id for doc_id, _ in doc_tokens[32 * row.sequence :][:32]
        }

    sizes = [
        file.stat().st_size
        for file in sorted((tmp_path / "with space").glob("shard-*.bin"))
    ]
    assert len(sizes) == layout.n_shards > 3 and set(sizes[:-1]) == {6400}
    for start in (1, 100, 257, len(sequences), len(sequences) + 1):
        assert list(map(list, read_sequences(path, start))) == list(
            map(list, sequences[start:])
        )


def test_empty_input_produces_no_shards_and_existing_output_raises(spark, tmp_path):
    args = make_numbered_documents(spark, []), bpe.Vocabulary.load(), str(tmp_path)
    assert write_training_shards(*args).n_shards == 0
    assert (
        list(read_sequences(str(tmp_path))) == []
        and read_index(spark, str(tmp_path)).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_training_shards(*args)


def test_training_sequences_preserve_all_sample_corpus_tokens(spark, sample_data):
    counts = queries.token_round_trip(spark, sample_data).collect()
    index = queries.training_sequences(spark, sample_data).collect()
    assert sum(row.n_tokens for row in index) == sum(row.n_tokens + 1 for row in counts)
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row.doc_id for row in counts
    }
