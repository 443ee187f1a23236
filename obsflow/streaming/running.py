"""Helpers for running streaming queries and writing micro-batches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from obsflow.sources.tables import Batch, Table


def foreach_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        handler(batch_df)

    return stream_df.writeStream.foreachBatch(process_batch)


def upsert_changes(aggregated_df: DataFrame, table: Table) -> DataStreamWriter:
    """Keep ``table`` in sync with a streaming aggregation by upserting the updated groups."""
    writer = foreach_batch(
        aggregated_df,
        lambda batch_df: table.upsert(Batch.of(batch_df, table.layout.dated_by)),
    )
    return writer.outputMode("update")


def run_available_now(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Process all data available since the last checkpoint, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def expand_dates(
    dates: Iterable[dt.date], before: int = 0, after: int = 0
) -> set[dt.date]:
    ordinals = {
        date.toordinal() + offset
        for date in dates
        for offset in range(-before, after + 1)
    }
    return {
        dt.date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= dt.date.max.toordinal()
    }
