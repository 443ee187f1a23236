"""The analytics job."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators.trends import compute_city_analytics
from obsflow.sources.tables import Table
from obsflow.workspace import observed

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalyticsResult:
    rows_read: int
    rows_written: int


def rebuild_analytics(readings: DataFrame, analytics_table: Table) -> AnalyticsResult:
    """Overwrite the analytics table using a single scan of the readings.

    This is always a full refresh: new days change a city's statistics and therefore its past anomaly flags.
    """
    return write_analytics(compute_city_analytics(readings), analytics_table)


def write_analytics(df: DataFrame, analytics_table: Table) -> AnalyticsResult:
    df, observation = observed(df, readings=F.sum("readings"))
    rows_written = analytics_table.replace(df)
    result = AnalyticsResult(
        observation.get["readings"] if rows_written else 0, rows_written
    )
    logger.info("%s", result)
    return result
