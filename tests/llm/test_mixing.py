import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from obsflow.llm import queries
from obsflow.llm.mixing import measure_documents, plan_mix
from obsflow.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)


def make_source_documents(spark, rows):
    return documents(spark, rows, ", source string")


def make_weights_df(spark, **weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def standard_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return {**targets, **allocations}
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_the_standard_targets(usage):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in usage:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = standard_targets(source_sizes)
    assert all(
        0 <= row.taken <= 2 * row.size and row.source_size == source_sizes[row.source]
        for row in usage
    )
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=0.501)


def test_allocates_blocks_by_highest_quotient_across_shards(spark, many_slices):
    docs = make_source_documents(
        spark, [(i, "w " * 7, "abc"[i % 3]) for i in range(30)]
    )
    # Quotients in descending order: a 53, b 24, c 23, a 17.7, a 10.6, b 8, c 7.7, a 7.6. Targets: 37.1, 16.8 and 16.1.
    mix = plan_mix(
        measure_documents(docs),
        make_weights_df(spark, a=53.0, b=24.0, c=23.0),
        1 / 3,
        1,
        10,
        blocks_per_shard=4,
    )
    assert (
        "".join(row.source for row in mix.seats.orderBy("seat").collect()) == "abcaabca"
    )
    assert sorted(mix.quotas().collect()) == [
        (0, "a", 2),
        (0, "b", 1),
        (0, "c", 1),
        (1, "a", 2),
        (1, "b", 1),
        (1, "c", 1),
    ]
    tokens = [
        (row.seat, row.doc_id, offset)
        for row in mix.passages().collect()
        for offset in range(row.start, row.end)
    ]
    assert Counter(block for block, _, _ in tokens) == dict(
        enumerate([10, 10, 10, 10, 10, 7, 6, 7])
    )
    assert len({token[1:] for token in tokens}) == 70


def test_plan_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(1)
    docs = make_source_documents(
        spark, [(i, "w " * rng.randrange(40), rng.choice("aaabc")) for i in range(300)]
    )

    def collect_usage(df, seed):
        return sorted(
            plan_mix(
                measure_documents(df),
                make_weights_df(spark, a=1.0, b=1.0),
                0.6,
                3,
                seed=seed,
            )
            .usage()
            .collect()
        )

    baseline = collect_usage(docs, 0)
    assert baseline == collect_usage(docs.repartition(5), 0) != collect_usage(docs, 1)
    assert {(row.target, row.taken) for row in baseline if row.source == "c"} == {
        (0, 0)
    }
    # Each epoch is fully consumed before the next one starts.
    assert all(
        row.size <= row.taken <= 2 * row.size for row in baseline if row.source == "b"
    )
    assert all(row.taken <= row.size for row in baseline if row.source == "a")


def test_handles_edge_case_rows_and_sources(spark, many_slices):
    rows = [(i, text, "Z") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "same words here", None)
    ] * 400
    rows += [
        (50, "w " * 9000, "a"),
        (51, "", "b"),
        (52, "w " * 2000, "é"),
        (52, "w " * 4000, ""),
        (53, "w", "null"),
    ]
    docs = with_conflicting_columns(
        make_source_documents(spark, rows), "size", "content", "key"
    )
    mix = queries.plan_standard_mix(docs)
    usage = mix.usage().collect()
    assert Counter(row[:2] for row in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert_meets_the_standard_targets(usage)

    mixed_df = mix.whole_documents(docs)
    assert mixed_df.columns == docs.columns and preserves_conflicting_columns(
        mixed_df.collect(), "size", "content", "key"
    )
    assert 3 * mixed_df.where("source IS NULL").count() == sum(
        row.taken for row in usage if row.source is None
    )


def test_long_document_spans_multiple_blocks(spark):
    sizes_df = measure_documents(
        make_source_documents(spark, [(1, "long", "a")]), size=F.lit(50_000_000)
    )
    (row,) = (
        plan_mix(sizes_df, make_weights_df(spark, a=1.0), budget=0.5).usage().collect()
    )
    assert row.taken == 25_000_000


def test_small_sources_meet_targets_with_skewed_source_sizes(spark):
    docs = make_source_documents(
        spark,
        [
            (0, "w", "huge"),
            (1, "w", "tiny"),
            *((i, "w", "abcd"[i % 4]) for i in range(2, 42)),
        ],
    )
    sizes_df = measure_documents(
        docs, size=F.when(F.col("source") == "huge", 3_000_000_000).otherwise(400)
    )
    weights = make_weights_df(
        spark, huge=2_999_999_600.0, tiny=800.0, **dict.fromkeys("abcd", 4000.0)
    )
    mix = plan_mix(sizes_df, weights, max_epochs=2)
    # Sources a to d are sampled for exactly one epoch, which ends partway through their second block.
    sampled_sizes = [row.taken for row in sorted(mix.usage().collect())]
    assert mix.block_size == 2048 and sampled_sizes == [2_999_999_600, 800, *[400] * 40]
    assert sorted(
        row.doc_id for row in mix.whole_documents(docs).collect() if row.doc_id
    ) == [1, *range(1, 42)]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = queries.plan_standard_mix(make_source_documents(spark, rows))
    assert (
        mix.usage().collect() == [(1, 0, 0, 0.0, 0, None)] * len(rows)
        and mix.seats.isEmpty()
    )


def test_sample_corpus_meets_standard_targets(spark, sample_data):
    assert_meets_the_standard_targets(queries.source_mix(spark, sample_data).collect())
