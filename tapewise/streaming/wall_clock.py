"""Helpers for processing-time (wall-clock) windows."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tapewise.functions.clock import EPOCH
from tapewise.streaming.jobs import Stream, stop_between_batches

_HEARTBEATS_PER_BATCH = 1
_POLL_SECONDS = 0.1


def with_processing_time(df: DataFrame, time_col: str = "arrived_at") -> Stream:
    """Set ``time_col`` to the micro-batch timestamp, and add a heartbeat to every micro-batch.

    No row is ever late, and windows close within two triggers of their end even if the source is idle.
    """
    heartbeats = df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=_HEARTBEATS_PER_BATCH, numPartitions=1
    )
    return Stream(
        df.withColumn(time_col, current_timestamp()),
        heartbeats.select(current_timestamp()),
    )


def stop_when_drained(query: StreamingQuery, size: timedelta) -> None:
    """Stop the main processing-time query once its input is drained and all its windows of ``size`` are emitted."""
    last_input_time = datetime.now(timezone.utc)
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            batches = query.recentProgress
            # Rows are timestamped slightly after their trigger fires, which may already be in the next window.
            timestamps = (
                batch.eventTime["max"]
                for batch in batches
                if batch.numInputRows > _HEARTBEATS_PER_BATCH
            )
            last_input_time = max(
                [last_input_time, *map(datetime.fromisoformat, timestamps)]
            )
            last_window_end = last_input_time - (last_input_time - EPOCH) % size + size
            if (
                batches
                and datetime.fromisoformat(batches[-1].eventTime["watermark"])
                >= last_window_end
            ):
                return
    finally:
        stop_between_batches(query)
