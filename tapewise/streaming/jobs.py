"""Streams with heartbeats, and jobs that run with a processing-time or available-now trigger."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapewise.functions.clock import SECOND, to_interval_string
from tapewise.sources.files import is_local, make_folder

Sink = Callable[[DataFrame, int], None]

NO_DELAY = timedelta(0)
_STOP_POLL_SECONDS = 0.002

# Streaming query defaults, under the "spark.sql.streaming." prefix. Explicit session settings take precedence.
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_COMMON_SETTINGS = {"sessionWindow.merge.sessions.in.local.partition": "true"}
# Use RocksDB because state may not fit in executor heap memory.
_CLUSTER_SETTINGS = {
    "stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The local file system has its own checksums, and the default checkpoint file manager spawns a process per rename.
_LOCAL_SETTINGS = {
    "checkpoint.fileChecksum.enabled": "false",
    "checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
}


def stream_settings(local: bool, cores: int) -> dict[str, str]:
    """Return the default Spark settings for streaming jobs. Explicit session settings override them."""
    settings = _COMMON_SETTINGS | (_LOCAL_SETTINGS if local else _CLUSTER_SETTINGS)
    # AQE cannot coalesce state partitions, so Spark's default of 200 is too many for local mode.
    # The checkpoint fixes the partition count on the first run, so clusters get at least 200 to allow scaling out.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(cores if local else max(cores, 200))
    }
    return shuffle_settings | {
        f"spark.sql.streaming.{key}": value for key, value in settings.items()
    }


@dataclass(frozen=True)
class Stream:
    """Streaming ``rows`` with optional ``heartbeats``, a timestamp-only stream that advances the watermark.

    A watermark advances only with input. Without heartbeats, the last windows stay open when the source is idle.
    """

    rows: DataFrame
    heartbeats: DataFrame | None = None

    def transform(self, func: Callable[..., DataFrame], *args) -> "Stream":
        """Return a copy of the stream with ``func(rows, *args)`` as its rows."""
        return replace(self, rows=func(self.rows, *args))

    def with_heartbeats(self, time_col: str) -> DataFrame:
        """Union the rows with the heartbeats. Heartbeat rows are null in every column except ``time_col``."""
        if self.heartbeats is None:
            return self.rows
        return self.rows.unionByName(
            self.heartbeats.toDF(time_col), allowMissingColumns=True
        )


class Heartbeats:
    """A file-backed heartbeat source, exposed as ``stream``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        make_folder(spark, folder)
        self._spark, self._folder = spark, folder
        self.stream = spark.readStream.schema("time timestamp").parquet(folder)

    def send(self, timestamp_ms: int) -> None:
        """Emit a heartbeat with the given timestamp, in epoch milliseconds."""
        heartbeat = self._spark.range(1, numPartitions=1).select(
            timestamp_millis(lit(timestamp_ms)).alias("time")
        )
        heartbeat.write.parquet(self._folder, mode="append")


@dataclass(frozen=True)
class Job:
    """A configured streaming query. Each run resumes from the checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter

    @classmethod
    def into_table(cls, df: DataFrame, path: str, checkpoint: str) -> "Job":
        """Create a job that appends to a Parquet table with exactly-once semantics."""
        writer = df.writeStream.format("parquet").options(
            path=path, checkpointLocation=checkpoint
        )
        return cls(df.sparkSession, writer)

    @classmethod
    def into_sink(cls, df: DataFrame, sink: Sink, checkpoint: str) -> "Job":
        """Create a job that calls ``sink`` with each micro-batch and its ID. A failed batch is retried on restart."""
        return cls(
            df.sparkSession,
            df.writeStream.foreachBatch(sink).options(checkpointLocation=checkpoint),
        )

    def start(self, every: timedelta = SECOND) -> StreamingQuery:
        """Run live until the returned query is stopped, best with ``stop_between_batches``."""
        return self._start(processingTime=to_interval_string(every))

    def catch_up(self) -> StreamingQuery:
        """Process all currently available input and return the terminated query."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def _start(self, **trigger) -> StreamingQuery:
        with _temporary_defaults(
            self.spark,
            stream_settings(
                is_local(self.spark), self.spark.sparkContext.defaultParallelism
            ),
        ):
            return self.writer.trigger(**trigger).start()


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop the query gracefully, after the current micro-batch commits and before the next reaches its sinks."""

    def get_last_batch_id() -> int | None:
        # The Python lastProgress property copies the whole report, which can take longer than the gap between batches.
        progress = query._jsq.lastProgress()
        return None if progress is None else progress.batchId()

    last_batch_id = get_last_batch_id()
    try:
        while query.status["isTriggerActive"] and get_last_batch_id() == last_batch_id:
            if query.awaitTermination(_STOP_POLL_SECONDS):
                break
    finally:
        query.stop()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
