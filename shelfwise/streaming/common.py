"""Shared helpers for starting streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def table_folder(folder: str) -> str:
    """Return the output table path within a job's folder."""
    return f"{folder}/table"


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a checkpointed query that triggers every `interval`, such as '1 minute'.

    Without an interval, the query processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
