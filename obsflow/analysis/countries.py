"""Country-level aggregates. Data can be heavily skewed by country, so no single task processes a whole country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.clock import trunc_to_month
from obsflow.functions.numbers import finite_or_null
from obsflow.operators.daily import daily_temperatures
from obsflow.workspace import checkpoint, materialize

# Indexed by the grouping id of a cube over country and month.
_GROUPING_LEVELS = ["country_month", "country", "month", "total"]


def country_month_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate readings by country and month, with subtotals for each and a grand total; ``*`` means "all".

    Readings are pre-aggregated by city and month, so the cube expands only those rows.
    """
    temperature = finite_or_null("temperature_2m")
    precipitation = finite_or_null("precipitation")
    city_months = readings.groupBy(
        "country", trunc_to_month("time").alias("month"), "city"
    ).agg(
        F.count("*").alias("readings"),
        F.count(temperature).alias("temperatures"),
        F.sum(temperature).alias("temperature_sum"),
        F.min(temperature).alias("low"),
        F.max(temperature).alias("high"),
        F.count(precipitation).alias("gauged"),
        F.count_if(precipitation > 0).alias("wet"),
    )
    cubed = (
        city_months.withColumn(
            "month", F.substring(F.col("month").cast("string"), 1, 7)
        )
        .cube("country", "month")
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("city").alias("cities"),
            F.try_divide(F.sum("temperature_sum"), F.sum("temperatures")).alias(
                "avg_temperature"
            ),
            F.min("low").alias("min_temperature"),
            F.max("high").alias("max_temperature"),
            F.try_divide(F.sum("wet"), F.sum("gauged")).alias("wet_share"),
            F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
        )
    )
    return cubed.select("level", *cubed.columns[:-1]).fillna("*", ["country", "month"])


def balanced_temperature(readings: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each country's daily mean temperature, adjusted for changes in the set of reporting cities.

    Daily means follow a two-way fixed effects model (city level plus date effect), fitted by alternating means.
    The fit is linear, so cities that report on the same dates collapse into one *panel* with their mean level.
    Each iteration uses only panel and date aggregates and never rescans the observations.
    """
    observations = checkpoint(
        daily_temperatures(readings, "avg_temperature", by=("country", "city"))
    )
    raw_means = materialize(
        observations.groupBy("country", "date").agg(
            F.count("*").alias("cities"), F.avg("avg_temperature").alias("plain_mean")
        )
    )
    panels = materialize(
        observations.groupBy("country", "city")
        .agg(
            F.sort_array(F.collect_list("date")).alias("dates"),
            F.avg("avg_temperature").alias("mean"),
        )
        .groupBy("country", "dates")
        .agg(
            F.min("city").alias("panel"),
            F.count("*").alias("weight"),
            F.avg("mean").alias("mean"),
        )
        .select("country", "panel", "weight", "mean", F.explode("dates").alias("date"))
        .join(raw_means, ["country", "date"])
    )

    levels = panels.withColumn("level", F.col("mean"))
    effects = _date_effects(levels)
    for _ in range(iterations - 1):
        mean_effect = F.avg("effect").over(Window.partitionBy("country", "panel"))
        levels = panels.join(effects, ["country", "date"]).withColumn(
            "level", F.col("mean") - mean_effect
        )
        effects = _date_effects(levels)

    panel_levels = levels.groupBy("country", "panel", "weight").agg(
        F.max("level").alias("level")
    )
    country_levels = panel_levels.groupBy("country").agg(
        _weighted_mean_level().alias("level")
    )
    balanced_mean = (F.col("effect") + F.col("level")).alias("balanced_mean")
    return (
        raw_means.join(effects, ["country", "date"])
        .join(country_levels, "country")
        .select(*raw_means.columns, balanced_mean)
    )


def _weighted_mean_level() -> Column:
    return F.sum(F.col("level") * F.col("weight")) / F.sum("weight")


def _date_effects(levels: DataFrame) -> DataFrame:
    """Compute each date's effect: its unadjusted mean minus the mean level of the cities reporting that day."""
    return materialize(
        levels.groupBy("country", "date").agg(
            (F.max("plain_mean") - _weighted_mean_level()).alias("effect")
        )
    )
