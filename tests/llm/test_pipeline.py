from collections import Counter

import pytest

import corpus_pipeline
from obsflow.llm import bpe
from obsflow.llm.documents import read_corpus_table
from obsflow.llm.jaccard_join import JaccardJoinConfig
from obsflow.llm.staging import staged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_jaccard_join import expected_groups
from tests.llm.test_line_dedup import reference_line_dedup


def run_stages_separately(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    return results[1:]


def test_each_stage_processes_full_output_of_previous_stage(spark, sample_data):
    *intermediate_dfs, encoded_df = run_stages_separately(
        spark, read_corpus_table(spark, sample_data), sample_data
    )
    filtered, cleaned, deduped, mixed = (
        sorted(df.collect()) for df in intermediate_dfs
    )

    labels = read_corpus_table(spark, sample_data, "labels").collect()
    filtered_ids = {row.doc_id for row in filtered}
    assert sum(
        (label.doc_id in filtered_ids) == label.quality for label in labels
    ) > 0.98 * len(labels)

    expected = reference_line_dedup(row[:2] for row in filtered)
    assert [row[:2] for row in cleaned] == [
        (doc_id, text) for doc_id, (text, _) in expected.items() if split_words(text)
    ]
    assert all(row.n_chars == len(row.text) for row in cleaned)

    groups = expected_groups([row.text for row in cleaned], JaccardJoinConfig())
    assert (
        deduped
        == [cleaned[i] for i, _, component_id, _ in groups if i == component_id]
        != cleaned
    )

    assert set(mixed) < set(deduped) and set(Counter(mixed).values()) == {1, 2}
    n_input_words, n_output_words = (
        sum(len(split_words(row.text)) for row in rows) for rows in (deduped, mixed)
    )
    assert n_output_words == pytest.approx(1.5 * n_input_words, rel=0.05)

    decoded_df = bpe.decode(encoded_df, bpe.Vocabulary.load()).select(
        "doc_id", "decoded"
    )
    assert sorted(decoded_df.collect()) == [row[:2] for row in mixed]
    assert encoded_df.where(
        "decodes_exactly AND n_tokens = size(token_ids)"
    ).count() == len(mixed)


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, sample_data):
    sample = read_corpus_table(spark, sample_data).orderBy("doc_id").take(150)
    long_text = " ".join(row.text.replace("\n", " ") for row in sample)
    rows = [
        *sample,
        *sample[:20],
        *(
            (None, text, None, None, None)
            for text in [*EDGE_CASE_TEXTS, long_text, sample[0].text]
        ),
    ]
    column_names = (
        "score",
        "predicted",
        "removed_spans",
        "component_id",
        "size",
        "taken",
    )
    docs = with_conflicting_columns(
        documents(spark, rows, ", lang string, source string, n_chars long"),
        *column_names,
    )
    _, _, deduped_df, _, encoded_df = run_stages_separately(spark, docs, sample_data)
    assert 0 < deduped_df.count() == deduped_df.select("text").distinct().count()
    assert encoded_df.count() > 100 and preserves_conflicting_columns(
        encoded_df.collect(), *column_names
    )


def test_empty_corpus_produces_empty_output(spark, sample_data, tmp_path):
    for table_name in ("documents", "labels"):
        read_corpus_table(spark, sample_data, table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
