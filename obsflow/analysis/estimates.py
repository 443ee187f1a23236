"""Fixed-size summaries: sketches, top-N counts and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.analysis.temperature import PERCENTS
from obsflow.functions.clock import date_of
from obsflow.operators.arrivals import top_n_per_key
from obsflow.operators.enrich import with_finite_measures
from obsflow.schemas import MEASURES, READING_KEY

# This size gives the quantile sketch a rank error of about 0.15%.
_QUANTILE_SKETCH_SIZE = 2000
# Log2 of the number of sketch entries; gives a distinct-count error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14


def _sketch_salt() -> Column:
    """Return a salt column so that a hot key's sketches, one per map task, merge in two stages."""
    return (F.spark_partition_id() % 256).alias("lane")


def measure_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of each measure per country using KLL sketches."""

    def build_sketch(measure: str) -> Column:
        fields = F.count(measure).alias("readings"), F.kll_sketch_agg_double(
            measure, _QUANTILE_SKETCH_SIZE
        ).alias("kll")
        return F.struct(*fields).alias(measure)

    merged = (
        with_finite_measures(readings)
        .select("country", _sketch_salt(), *MEASURES)
        .groupBy("country", "lane")
        .agg(*map(build_sketch, MEASURES))
        .unpivot("country", list(MEASURES), "measure", "part")
        .where("part.readings > 0")
        .groupBy("country", "measure")
        .agg(
            F.sum("part.readings").alias("readings"),
            F.kll_merge_agg_double("part.kll", _QUANTILE_SKETCH_SIZE).alias("kll"),
        )
    )
    estimates = F.kll_sketch_get_quantile_double(
        "kll", F.lit([percentile / 100 for percentile in percentiles])
    )
    pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("percent"), estimates.alias("estimate")
    )
    return merged.select("*", F.inline(pairs)).select(
        "country", "measure", "percent", "readings", "estimate"
    )


def distinct_readings(fetched: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct reading counts by fetch date.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect the estimates.
    The cumulative union processes only one sketch per calendar day.
    """
    keyed = fetched.dropna(subset=READING_KEY).select(
        date_of("fetched_at").alias("fetch_date"),
        _sketch_salt(),
        F.xxhash64(*READING_KEY).alias("reading"),
    )
    sketch_union = F.theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
    daily_sketches = (
        keyed.groupBy("fetch_date", "lane")
        .agg(
            F.count("*").alias("received"),
            F.theta_sketch_agg("reading", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("fetch_date")
        .agg(F.sum("received").alias("received"), sketch_union.alias("sketch"))
    )
    return daily_sketches.select(
        "fetch_date",
        "received",
        F.theta_sketch_estimate("sketch").alias("distinct_readings"),
        F.theta_sketch_estimate(sketch_union.over(Window.orderBy("fetch_date"))).alias(
            "distinct_so_far"
        ),
    )


def most_fetched_cities(fetched: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cities by fetched row count.

    Counts are exact. Rows from one fetch are co-located, so map-side aggregation reduces them about 100x,
    and unlike a frequent-items sketch, this does not merge all partial results in a single task.
    """
    counts = (
        fetched.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count("*").alias("estimated_rows"))
    )
    sort_cols = F.desc("estimated_rows"), "city"
    return (
        counts.orderBy(*sort_cols)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("position"),
            "city",
            "estimated_rows",
            counts.agg(F.sum("estimated_rows")).scalar().alias("total_rows"),
        )
    )


def sample_per_city(
    readings: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample each city's readings uniformly by lowest ID hash, so the result is independent of partitioning."""
    projected = readings.select("city", "id", "time", "temperature_2m")
    sampled = top_n_per_key(
        projected, ["city"], [F.xxhash64("id", F.lit(seed)), "id"], sample_size, "draw"
    )
    sample_no = F.row_number().over(Window.partitionBy("city").orderBy("time", "id"))
    return sampled.select(
        "city", sample_no.alias("sample_no"), "id", "time", "temperature_2m"
    )
