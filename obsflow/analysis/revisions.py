"""Revision analysis for readings delivered more than once, often with provisional values at first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.clock import date_of
from obsflow.functions.columns import sum_columns
from obsflow.operators.enrich import with_finite_measures
from obsflow.operators.sieve import split_by_bloom_filter
from obsflow.operators.skew import GROUP_LIMIT, reduce_per_key, split_skewed_keys
from obsflow.schemas import MEASURES, READING_KEY
from obsflow.workspace import materialize


def _clean_deliveries(fetched: DataFrame) -> DataFrame:
    return with_finite_measures(
        fetched.select(*READING_KEY, "reading_id", *MEASURES).dropna(subset=READING_KEY)
    )


def _aggregate_by_reading_key(
    deliveries: DataFrame, row_count: int, *aggregates: Column
) -> DataFrame:
    return reduce_per_key(
        deliveries,
        READING_KEY,
        lambda df: df.groupBy(*READING_KEY).agg(*aggregates),
        row_count,
    )


def corrected_readings(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the stored readings updated by later deliveries, with a ``changed_measures`` count.

    Each measure takes its latest non-null value; a null never overwrites an existing value.
    """
    latest_non_null = [
        F.max_by(
            measure, F.when(F.col(measure).isNotNull(), F.col("reading_id"))
        ).alias(f"new_{measure}")
        for measure in MEASURES
    ]
    city_date_key = ["city", date_of("time")]
    candidates, _ = split_by_bloom_filter(stored, fetched, city_date_key)
    deliveries, _ = split_by_bloom_filter(
        _clean_deliveries(fetched), candidates, city_date_key
    )
    latest = _aggregate_by_reading_key(deliveries, fetched.count(), *latest_non_null)
    merged = {measure: F.coalesce(f"new_{measure}", measure) for measure in MEASURES}
    change_count = sum_columns(
        (~value.eqNullSafe(F.col(measure))).cast("int")
        for measure, value in merged.items()
    )
    return (
        with_finite_measures(candidates)
        .join(latest.hint("merge"), list(READING_KEY))
        .withColumns({**merged, "changed_measures": change_count})
        .where("changed_measures > 0")
        .select(*stored.columns, "changed_measures")
    )


def revision_impact(fetched: DataFrame) -> DataFrame:
    """Report per measure how often and by how much a reading's last delivery differs from its first."""
    first_last_values = [
        F.min_by(measure, "reading_id").alias(f"first_{measure}")
        for measure in MEASURES
    ]
    first_last_values += [
        F.max_by(measure, "reading_id").alias(f"last_{measure}") for measure in MEASURES
    ]
    is_revised = (F.min("reading_id") < F.max("reading_id")).alias("is_revised")
    revised = _aggregate_by_reading_key(
        _clean_deliveries(fetched), fetched.count(), is_revised, *first_last_values
    ).where("is_revised")

    def aggregate_impact(measure: str) -> Column:
        first = F.col(f"first_{measure}")
        last = F.col(f"last_{measure}")
        abs_change = F.when(first != last, F.abs(last - first))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("compared"),
            F.count_if(first.isNull() & last.isNotNull()).alias("filled"),
            F.count_if(first.isNotNull() & last.isNull()).alias("lost"),
            F.count(abs_change).alias("changed"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )

    return revised.agg(
        F.array(*map(aggregate_impact, MEASURES)).alias("impacts")
    ).select(F.inline("impacts"))


def reading_versions(fetched: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Build an SCD Type 2 history: one version per run of equal values, with its ``reading_id`` range.

    Skewed keys are split into ``reading_id`` ranges, which are versioned independently and then
    merged.
    """
    non_skewed, skewed = split_skewed_keys(
        _clean_deliveries(fetched), READING_KEY, group_limit
    )
    versions = _build_versions(non_skewed, READING_KEY)
    if skewed is None:
        return versions
    bucketed = skewed.distinct().withColumn(
        "id_range", F.floor(F.col("reading_id") / group_limit)
    )
    return versions.unionByName(
        _merge_version_ranges(
            materialize(_build_versions(bucketed, [*READING_KEY, "id_range"]))
        )
    )


def _build_versions(
    deliveries: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    key_window = Window.partitionBy(*partition_columns)
    arrival_window = key_window.orderBy("reading_id")
    values = F.struct(*MEASURES)
    version_starts = (
        deliveries.withColumns(
            {
                "delivery": F.dense_rank().over(arrival_window),
                "is_start": ~values.eqNullSafe(F.lag(values).over(arrival_window)),
            }
        )
        .withColumn("after_last", F.max("delivery").over(key_window) + 1)
        .where("is_start")
    )
    next_delivery = F.coalesce(F.lead("delivery").over(arrival_window), "after_last")
    return version_starts.select(
        *partition_columns,
        F.row_number().over(arrival_window).alias("version"),
        F.col("reading_id").alias("from_reading_id"),
        F.lead("reading_id").over(arrival_window).alias("to_reading_id"),
        (next_delivery - F.col("delivery")).cast("bigint").alias("deliveries"),
        *MEASURES,
    )


def _merge_version_ranges(partial_versions: DataFrame) -> DataFrame:
    """Renumber versions across ID ranges, merging those that span a range boundary."""
    values = F.struct(*MEASURES)
    ranges = partial_versions.groupBy(*READING_KEY, "id_range").agg(
        F.max("version").alias("versions"),
        F.min("from_reading_id").alias("first_id"),
        F.min_by(values, "version").alias("opening"),
        F.max_by(values, "version").alias("closing"),
    )
    range_window = Window.partitionBy(*READING_KEY).orderBy("id_range")
    continues_previous = (
        F.col("opening").eqNullSafe(F.lag("closing").over(range_window)).cast("int")
    )
    range_offsets = ranges.withColumn(
        "new_versions", F.col("versions") - continues_previous
    ).select(
        *READING_KEY,
        "id_range",
        (F.sum("new_versions").over(range_window) - F.col("versions")).alias("offset"),
        F.lead("first_id").over(range_window).alias("next_id"),
    )
    return (
        partial_versions.join(range_offsets, [*READING_KEY, "id_range"])
        .groupBy(
            *READING_KEY,
            (F.col("version") + F.col("offset")).cast("int").alias("version"),
            *MEASURES,
        )
        .agg(
            F.min("from_reading_id").alias("from_reading_id"),
            F.max_by(F.coalesce("to_reading_id", "next_id"), "id_range").alias(
                "to_reading_id"
            ),
            F.sum("deliveries").alias("deliveries"),
        )
    )
