import random

import pytest

from obsflow.llm import queries
from obsflow.llm.documents import read_corpus_table
from obsflow.llm.line_dedup import remove_repeated_lines, clean_and_filter_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_numbered_documents,
    with_conflicting_columns,
)


def reference_line_dedup(rows, window_size=3):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\v\f\r")
        ]
        removed_indices = set()
        for start in range(len(non_blank_indices) - window_size + 1):
            window_indices = non_blank_indices[start : start + window_size]
            window = tuple(lines[i].strip(" \t\v\f\r") for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        cleaned[doc_id] = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)
    return cleaned


def collect_by_id(df):
    return {row.doc_id: (row.text, row.n_removed_lines) for row in df.collect()}


def test_overlapping_windows_merge_into_spans(spark):
    texts = [
        "a\nb\nc\nd\nx\ny\nz",
        "new\na\n b\r\n\nc\nd\nkept\nx\ny\nz",
        "a\nb\nother\nc\nd",
        "x\ny\nz\na\nb\nc",
    ]
    rows = sorted(
        remove_repeated_lines(make_numbered_documents(spark, texts)).collect()
    )
    assert [(row.text, row.removed_spans, row.n_removed_lines) for row in rows] == [
        (texts[0], [], 0),
        ("new\nkept", [(1, 5), (7, 9)], 8),
        (texts[2], [], 0),
        ("", [(0, 5)], 6),
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_matches_reference_with_skewed_windows_and_long_text(spark, many_slices, size):
    rng = random.Random(size)
    texts = [
        "\n".join(
            rng.choices(["a", "b ", "b", "c", "", " ", "d", "e"], k=rng.randrange(14))
        )
        for _ in range(200)
    ]
    texts += [f"own {i}\nall\nrights\nreserved" for i in range(100)]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(str(rng.randrange(30)) for _ in range(60_000)),
    ]
    assert collect_by_id(
        remove_repeated_lines(make_numbered_documents(spark, texts), size)
    ) == reference_line_dedup(enumerate(texts), size)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "a\nb\nc\nd"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (8, "x\ny\nz\n1"),
        (8, "x\ny\nz\n2"),
        (None, None),
    ]
    result = remove_repeated_lines(documents(spark, rows)).collect()
    assert [row.text for row in result if row.doc_id == 7] == ["a\nb\nc"] * 2
    assert {row.text for row in result if row.doc_id is None} == {"d", None}
    assert sorted(row.n_removed_lines for row in result if row.doc_id == 8) == [0, 3]


def test_drops_only_documents_emptied_by_dedup_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        make_numbered_documents(spark, ["a\nb\nc", "a\nb\nc\n", "", None]),
        "place",
        "spans",
        "removed_spans",
    )
    result = clean_and_filter_documents(docs)
    assert result.columns == docs.columns and preserves_conflicting_columns(
        result.collect(), "place", "spans", "removed_spans"
    )
    assert sorted(row.doc_id for row in result.collect()) == [0, 2, 3]
    assert remove_repeated_lines(make_numbered_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_data):
    expected = reference_line_dedup(
        read_corpus_table(spark, sample_data).select("doc_id", "text").collect()
    )
    assert collect_by_id(queries.deduplicated_lines(spark, sample_data)) == expected
    assert any(n_removed for _, n_removed in expected.values())
