import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsflow.llm import queries
from obsflow.llm.documents import read_corpus_table
from obsflow.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_documents,
)
from obsflow.llm.quality_rules import (
    BASE_COUNTS,
    Condition,
    DecisionList,
    apply_quality_rules,
    fit_sequential_covering,
    learn_decision_list,
)
from obsflow.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_numbered_documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)


def make_noisy_corpus(size, noise_fraction):
    """Return synthetic texts and quality labels, with a fraction corrupted in ways absent from the sample corpus."""
    rng = random.Random(size)
    corruptions = [
        lambda text: " ".join(str(rng.randrange(10**6)) for _ in text.split()),
        lambda text: text.replace(" ", "\n"),
        lambda text: text.replace(" ", "").replace(".", " "),
    ]
    labels = [rng.random() >= noise_fraction for _ in range(size)]
    texts = [generate_prose(rng, rng.randrange(60, 300)) for _ in labels]
    return [
        text if is_clean else rng.choice(corruptions)(text)
        for text, is_clean in zip(texts, labels)
    ], labels


def held_out_accuracy(spark, sample_data, rows, prediction_col):
    labels = dict(
        read_corpus_table(spark, sample_data, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    held_out = [
        row
        for row in rows
        if row.doc_id in labels and zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    ]
    return np.mean([row[prediction_col] == labels[row.doc_id] for row in held_out])


@pytest.mark.parametrize("junk_share", [0.15, 0.6])
def test_classifier_learns_prior_and_quality_from_positive_labels_only(
    spark, junk_share
):
    texts, labels = make_noisy_corpus(1500, junk_share)
    docs = make_numbered_documents(spark, texts)
    positives_df = create_local_df(
        spark, [(n,) for n in range(0, 1500, 3) if labels[n]], "doc_id long"
    )
    model = fit_quality_model(docs, positives_df, sample_rows=1000)
    assert model.prior == pytest.approx(np.mean(labels), abs=0.06)
    held_out_correct = [
        row.predicted == labels[row.doc_id]
        for row in score_documents(docs, model).collect()
        if row.doc_id % 3
    ]
    assert np.mean(held_out_correct) > 0.98


def test_classifier_handles_edge_case_rows(spark):
    texts, labels = make_noisy_corpus(120, 0.2)
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, texts[0] * 2000]),
        (None, texts[1]),
        (1, texts[1]),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "counts", "score")
    positives_df = create_local_df(
        spark, [(None,), *[(n,) for n in range(120) if labels[n]] * 2], "doc_id long"
    )
    model = fit_quality_model(docs, positives_df)
    scored = score_documents(docs, model).collect()
    assert [row[:2] for row in scored] == rows and preserves_conflicting_columns(
        scored, "counts"
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert {row.score for row in scored if not split_words(row.text)} == {0}
    assert len({row.score for row in scored if row.text == texts[1]}) == 1
    filtered = drop_low_quality(docs, model).collect()
    assert len(filtered) == sum(
        row.predicted for row in scored
    ) and preserves_conflicting_columns(filtered, "counts", "score")


def test_classifier_without_training_data_keeps_texts_with_words(spark):
    empty_df = make_numbered_documents(spark, [])
    model = fit_quality_model(empty_df, empty_df)
    assert score_documents(empty_df, model).collect() == []
    assert [
        row.score
        for row in score_documents(
            make_numbered_documents(spark, ["word", ""]), model
        ).collect()
    ] == [0.5, 0]


def test_held_out_scores_are_accurate_without_label_leakage(
    spark, sample_data, tmp_path
):
    scores = sorted(queries.quality_scores(spark, sample_data).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert held_out_accuracy(spark, sample_data, scores, "predicted") > 0.97

    is_held_out = F.col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_quality = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    docs, labels_df = (
        read_corpus_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scores


def test_base_counts_match_brute_force(spark):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        "".join(
            rng.choices(["a", "b", " ", " ", "\n", "\r", "é#"], k=rng.randrange(60))
        )
        for _ in range(300)
    ]
    # Boundary cases: the minimum word count, one word below it, exactly 50% repeated, and one word over 50%.
    boundary_cases = [
        unique_words,
        unique_words[1:],
        ["x"] * 25 + unique_words[:25],
        ["x"] * 26 + unique_words[:24],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        generate_prose(rng, 300_000),
        "a b",
        "a b",
    ]
    docs = with_conflicting_columns(
        make_numbered_documents(spark, texts), "counts", "n_words"
    )
    result = apply_quality_rules(docs, DecisionList(())).collect()
    actual = [
        tuple(row[name] for name in (*BASE_COUNTS, "base_failed")) for row in result
    ]
    assert actual == list(map(base_counts, texts))
    assert all(
        row.kept != row.base_failed for row in result
    ) and preserves_conflicting_columns(result, "counts")


def test_sequential_covering_recovers_known_rules_despite_label_noise():
    rng = np.random.default_rng(2)
    features = rng.random((4000, 4))
    is_low_quality = (features[:, 0] > 0.6) & (features[:, 1] <= 0.5) | (
        features[:, 2] > 0.9
    )
    model = fit_sequential_covering(
        features[:3000],
        (is_low_quality ^ (rng.random(4000) < 0.02))[:3000],
        "abcd",
        min_support=10,
    )
    held_out = dict(zip("abcd", features[3000:].T))
    rejected = np.any(
        [
            np.all([c.holds(held_out[c.feature]) for c in rule], axis=0)
            for rule in model.rules
        ],
        axis=0,
    )
    assert np.mean(rejected == is_low_quality[3000:]) > 0.99
    assert {frozenset(c[:2] for c in rule) for rule in model.rules[:2]} == {
        frozenset({("a", True), ("b", False)}),
        frozenset({("c", True)}),
    }


def test_first_matching_rule_applies_and_greater_than_is_strict(spark):
    rules = DecisionList(
        (
            (Condition("mean_word_length", True, 2.0),),
            (Condition("digits_per_word", True, 0.5),),
        )
    )
    result = apply_quality_rules(
        make_numbered_documents(spark, ["123", "12", "ab"]), rules
    ).collect()
    assert [row.rule for row in result] == [
        "mean_word_length > 2.0",
        "digits_per_word > 0.5",
        None,
    ]


def test_rule_learning_handles_null_duplicate_and_conflicting_labels(spark):
    texts, labels = make_noisy_corpus(600, 0.3)
    docs = documents(spark, [*enumerate(texts), (None, None)])
    rows = [(n, int(labels[n])) for n in range(300)] * 2 + [
        (0, 0),
        (0, 1),
        (None, 0),
        (301, None),
    ]
    labels_df = create_local_df(spark, rows, "doc_id long, quality int")
    held_out = (
        apply_quality_rules(docs, learn_decision_list(docs, labels_df))
        .where("doc_id >= 300")
        .collect()
    )
    assert (
        np.mean([(row.rule is None) == labels[row.doc_id] for row in held_out]) > 0.97
    )
    assert learn_decision_list(docs, labels_df.where("quality = 1")) == DecisionList(())
    assert (
        apply_quality_rules(
            docs.limit(0), learn_decision_list(docs.limit(0), labels_df)
        ).collect()
        == []
    )


def test_quality_verdicts_on_sample_corpus(spark, sample_data):
    texts = dict(
        read_corpus_table(spark, sample_data).select("doc_id", "text").collect()
    )
    verdicts = queries.quality_verdicts(spark, sample_data).collect()
    assert len(verdicts) == len(texts) and all(
        row[1:7] == base_counts(texts[row.doc_id]) for row in verdicts
    )
    assert (
        held_out_accuracy(
            spark, sample_data, [row for row in verdicts if not row.base_failed], "kept"
        )
        > 0.97
    )
