import hashlib
import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from obsflow.llm import bpe, queries
from obsflow.llm.documents import read_corpus_table
from obsflow.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_numbered_documents,
    generate_prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"'sltrevmd aZ7.!\n\té٣  \x85\x1c😀՘",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY_FILE)
    )


def assert_encodes_like(reference_tokenizer, vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_reference_tokenizer(library, vocabulary, texts):
    assert_encodes_like(library, vocabulary, texts)


def test_encode_handles_long_words_and_tied_merge_ranks(library, vocabulary):
    rng = random.Random(1)
    repeated_chars = [
        char * length for char in "a 0.é\n" for length in (2, 3, 255, 256, 257, 5001)
    ]
    assert_encodes_like(
        library,
        vocabulary,
        [*repeated_chars, "".join(rng.choices("theringas", k=200_000))],
    )


@settings(max_examples=200, deadline=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_decode_matches_reference_tokenizer(library, vocabulary, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (99, generate_prose(random.Random(2), 3000) * 300),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "token_ids")
    two_step_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    round_trip_df = bpe.round_trip(docs, vocabulary)
    two_step_rows, round_trip_rows = (
        df.withColumn("token_ids", F.xxhash64("token_ids")).collect()
        for df in (two_step_df, round_trip_df)
    )
    assert two_step_rows == round_trip_rows
    assert [(row.doc_id, row.decoded) for row in two_step_rows] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert preserves_conflicting_columns(two_step_rows, "ids")
    assert (
        bpe.decode(
            bpe.encode(make_numbered_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    token_ids_df = create_local_df(
        spark, [(None,), ([],), ([None, -5, 64, 10**6],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(token_ids_df, vocabulary).collect()] == [
        "",
        "",
        "a",
    ]


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    # The input is deliberately invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
        .select("decoded")
        .first()[0]
        == "a�b"
    )


def test_load_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_corpus_digests_match_reference_without_shuffle(
    spark, sample_data, library
):
    def build_expected_row(row):
        ids = library.encode(row.text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row.text)
        )
        return row.doc_id, len(ids), *digests

    result = queries.token_round_trip(spark, sample_data)
    assert sorted(result.collect()) == sorted(
        map(build_expected_row, read_corpus_table(spark, sample_data).collect())
    )
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
