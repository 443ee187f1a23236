import random
from itertools import combinations, pairwise

import pytest
import regex
from pyspark.sql import functions as F

from obsflow.llm.spot_signatures import (
    SpotSignatureConfig,
    signatures_to_hex,
    likeness,
    match_fingerprints,
    with_signatures,
)
from obsflow.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    make_numbered_documents,
    generate_prose,
    uses_python_workers,
    with_conflicting_columns,
)


def reference_spot_signatures(text, config):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    if not words:
        return {text or ""}
    content_positions = [
        position
        for position, word in enumerate(words)
        if word not in {*config.anchors, *config.fillers}
    ]

    def build_chain(anchor, after_position):
        following = [
            words[position]
            for position in content_positions
            if position > after_position
        ]
        return (
            anchor,
            *following[config.distance - 1 :: config.distance][: config.chain],
        )

    anchors = [
        position for position, word in enumerate(words) if word in config.anchors
    ]
    gaps = [
        range(left + 1, right) for left, right in pairwise([-1, *anchors, len(words)])
    ]
    fallback_anchors = {
        position
        for gap in gaps
        if len(gap) >= config.stretch or not anchors
        for position in gap
    } & {*content_positions}
    return {
        build_chain(words[0], -1),
        *(
            build_chain(words[position], position)
            for position in [*anchors, *fallback_anchors]
        ),
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def make_varied_texts():
    rng = random.Random(1)
    originals = [generate_prose(rng, length) for length in (3, 20, 60, 150, 400)]
    near_duplicates = [
        apply_random_edits(rng, text, rng.randrange(8))[
            : rng.randint(len(text) // 2, 2 * len(text))
        ]
        for text in originals * 12
    ]
    return [
        *EDGE_CASE_TEXTS,
        "the the a",
        "of and",
        "!!!",
        "no anchors anywhere here",
        "no anchors anywhere there",
        *near_duplicates,
    ]


def test_signature_hashes_anchor_and_following_content_words(spark):
    chains = [
        ("rain", "rain", "falls"),
        ("the", "hills", "coast"),
        ("the", "coast", "dry"),
        ("is", "dry"),
    ]
    expected_col = F.sort_array(
        F.array(*(F.xxhash64(*map(F.lit, chain)) for chain in chains))
    )
    signatures_df = with_signatures(
        make_numbered_documents(
            spark, ["Rain falls on THE hills, and the coast is dry."]
        )
    )
    actual, expected, actual_hex = signatures_df.select(
        "signatures", expected_col, signatures_to_hex(F.col("signatures"))
    ).first()
    assert actual == expected and actual_hex == "".join(
        f"{value % 2**64:016X}" for value in expected
    )


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig(chain=3, distance=2),
        SpotSignatureConfig(stretch=3),
    ],
)
def test_signature_similarity_matches_unhashed_reference(spark, spots):
    rows = with_signatures(
        make_numbered_documents(spark, make_varied_texts()), spots
    ).collect()
    pairs = [
        (set(row.signatures), reference_spot_signatures(row.text, spots))
        for row in rows
    ]
    assert all(len(hashes) == len(chains) for hashes, chains in pairs)
    assert all(
        jaccard(a, b) == jaccard(chains_a, chains_b)
        for (a, chains_a), (b, chains_b) in combinations(pairs, 2)
    )


def test_inserting_one_anchor_into_long_list_preserves_similarity(spark):
    items = [f"item{i}" for i in range(400)]
    texts = [
        " ".join(items),
        *(
            " ".join([*items[:position], "the", *items[position:]])
            for position in (0, 200, 400)
        ),
    ]
    original, *variants = (
        set(row.signatures)
        for row in sorted(
            with_signatures(make_numbered_documents(spark, texts)).collect()
        )
    )
    assert min(jaccard(original, signatures) for signatures in variants) > 0.99


def test_similarity_is_pruned_only_below_threshold(spark):
    rows = [
        (list(range(10)), list(range(start, stop)))
        for start, stop in [(0, 10), (0, 5), (0, 4), (5, 15), (0, 20)]
    ]
    pairs = create_local_df(spark, rows, "a array<long>, b array<long>")
    assert [
        row[0] for row in pairs.select(likeness(F.col("a"), F.col("b"), 0.5)).collect()
    ] == [1, 0.5, 0, 1 / 3, 0.5]


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_fingerprint_links_match_brute_force(spark, threshold):
    texts = make_varied_texts()
    members, links = match_fingerprints(
        make_numbered_documents(spark, texts), threshold
    )
    signatures = {
        row.fingerprint_id: reference_spot_signatures(
            texts[row.doc_id], SpotSignatureConfig()
        )
        for row in members.collect()
    }
    expected = {
        (a, b): jaccard(signatures[a], signatures[b])
        for a, b in combinations(sorted(signatures), 2)
    }
    actual = sorted((tuple(sorted(row[:2])), row.likeness) for row in links.collect())
    assert actual and actual == [
        (pair, similarity)
        for pair, similarity in expected.items()
        if similarity >= threshold
    ]
    assert not uses_python_workers(links)


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(random.Random(2), 200_000)
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, long_text),
        (3, long_text + " the very end"),
    ]
    signatures_df = with_signatures(
        with_conflicting_columns(documents(spark, rows), "signatures", "words")
    )
    result = signatures_df.collect()
    assert result[0].signatures == result[1].signatures == result[
        2
    ].signatures and preserves_conflicting_columns(result, "words")
    assert result[3].signatures != result[4].signatures and not uses_python_workers(
        signatures_df
    )
    assert [
        df.collect() for df in match_fingerprints(make_numbered_documents(spark, []))
    ] == [[], []]
