import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from obsflow.llm import queries
from obsflow.llm.documents import read_corpus_table
from obsflow.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from obsflow.llm.prefixes import PrefixScheme
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    make_numbered_documents,
    generate_prose,
    get_shingles,
    with_conflicting_columns,
)


def brute_force_similar_pairs(texts, config):
    shingle_sets, (numerator, denominator) = [
        get_shingles(text, config.width) for text in texts
    ], config.scheme.threshold.as_integer_ratio()
    return {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if 0
        < max(len(left), len(right)) * numerator
        <= min(len(left), len(right)) * denominator
        and len(left & right) * (numerator + denominator)
        >= (len(left) + len(right)) * numerator
    }


def expected_groups(texts, config):
    labels = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(texts, config):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    component_sizes = Counter(labels)
    return [
        (
            doc_id,
            len(get_shingles(texts[doc_id], config.width)),
            label,
            component_sizes[label],
        )
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_texts(seed):
    """Generate near-duplicates around each threshold, variants of an omitted original, and texts sharing a footer."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\nC",
        "a b c d",
        "a b c d e",
    ]
    footer = generate_prose(rng, 40)
    for n_words, n_copies in [(6, 5), (12, 8), (30, 10), (70, 90), (400, 12)]:
        original = generate_prose(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + n_words // 25))
            for _ in range(n_copies)
        ]
        texts += [
            original[: len(original) * twentieths // 20] for twentieths in (15, 17, 19)
        ]
    omitted_original = generate_prose(rng, 90)
    texts += [apply_random_edits(rng, omitted_original, 2) for _ in range(40)] + [
        f"{generate_prose(rng, rng.randrange(9))} {footer}" for _ in range(40)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", ["1/10", "1/2", "4/5", "17/20", "1"])
def test_similar_sets_share_signature_within_size_bounds(threshold):
    rng = np.random.default_rng(3)
    scheme = PrefixScheme(Fraction(threshold), (3, 6))
    n_similar = 0
    for _ in range(1500):
        tokens = np.sort(rng.integers(-(2**63), 2**63, rng.integers(1, 140)))
        masks = rng.random((2, len(tokens))) >= rng.random((2, 1)) * (
            1 - scheme.threshold
        )
        frequencies = np.maximum(
            rng.integers(rng.integers(1, 9), 10, len(tokens)), masks.sum(axis=0)
        )
        if masks.all(axis=0).any() and scheme.reached(
            masks.all(axis=0).sum(), masks.sum()
        ):
            left, right = (
                scheme.signatures(tokens[mask], frequencies[mask]) for mask in masks
            )
            assert any(
                left[key] >= masks[1].sum() and right[key] >= masks[0].sum()
                for key in left.keys() & right
            )
            n_similar += 1
    assert n_similar > 500


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.sort(np.random.default_rng(4).integers(0, 2**63, 20_000))
    scheme = PrefixScheme(Fraction(4, 5))
    rare, frequent = (
        scheme.signatures(tokens, np.full(len(tokens), frequency))
        for frequency in (2, 10**6)
    )
    assert list(rare) == tokens[:4001].tolist()
    assert not frequent.keys() & set(tokens.tolist()) and len(frequent) < 3 * len(
        tokens
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(4, 0.85, (2, 20), block_shingles=1500),
        JaccardJoinConfig(1, 0.9, (3, 9), 4000, 6000),
    ],
)
def test_groups_match_brute_force(spark, many_slices, join):
    texts = make_near_duplicate_texts(join.width)
    assert sorted(
        group_near_duplicates(make_numbered_documents(spark, texts), join).collect()
    ) == expected_groups(texts, join)


def test_similar_pairs_match_brute_force(spark):
    texts = make_near_duplicate_texts(7)
    config = JaccardJoinConfig(4, 0.7, (2, 20), block_shingles=3000)
    members, edges = (
        df.collect()
        for df in find_similar_pairs(make_numbered_documents(spark, texts), config)
    )
    node_by_doc = dict(members)
    expected = {
        tuple(sorted((node_by_doc[a], node_by_doc[b])))
        for a, b in brute_force_similar_pairs(texts, config)
        if texts[a] != texts[b]
    }
    assert sorted(edges) == sorted(expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(23)]
    long_text = generate_prose(random.Random(5), 150_000)
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        long_text,
        long_text + " end",
        long_text[: len(long_text) // 2],
    ]
    groups = sorted(
        group_near_duplicates(
            make_numbered_documents(spark, texts), JaccardJoinConfig(4, 0.85)
        ).collect()
    )
    assert [(row.n_shingles, row.component_id) for row in groups[:3]] == [
        (20, 0),
        (17, 0),
        (16, 2),
    ]
    assert [row.component_id for row in groups[3:]] == [3, 3, 5]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (None, "same text"),
        (4, "Same text"),
        (4, "Same text"),
        (9, "same  text"),
        (None, "alone"),
        (9, "other"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (1, None), (2, None)]), "rank", "digest", "first"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and preserves_conflicting_columns(
        deduped_df.collect(), "rank", "digest", "first"
    )
    expected = [(4, "Same text"), (None, "alone"), (9, "other"), (1, None), (2, None)]
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)
    assert group_near_duplicates(make_numbered_documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, sample_data):
    texts = [
        row.text
        for row in read_corpus_table(spark, sample_data).orderBy("doc_id").collect()
    ]
    assert sorted(
        queries.near_duplicate_groups(spark, sample_data).collect()
    ) == expected_groups(texts, JaccardJoinConfig(4, 0.85))
