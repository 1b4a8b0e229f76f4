"""Replay recorded tables through streaming jobs."""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime, timezone

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tapewise.functions.clock import to_epoch_ms
from tapewise.sources import files
from tapewise.sources.batch_log import get_batch_bytes
from tapewise.sources.tables import Table
from tapewise.streaming.jobs import NO_DELAY, Heartbeats, Job, Stream

# Target micro-batch size in bytes when replaying a table. Defaults to one full input split per core.
BATCH_BYTES_SETTING = "spark.tapewise.replay.batchBytes"
# Once this limit is reached, chunks grow in size rather than in number.
_MAX_CHUNKS = 1000
_MAX_TIMESTAMP_MS = to_epoch_ms(datetime(9999, 12, 31, tzinfo=timezone.utc))


def stream_files(spark: SparkSession, table: Table, data_dir: str) -> DataFrame:
    """Read a recorded table as a file stream, for jobs that do not depend on row order."""
    stream_df = _read_stream_in_place(
        spark,
        table,
        data_dir,
        maxBytesPerTrigger=get_batch_bytes(spark, BATCH_BYTES_SETTING),
    )
    return table.spread(stream_df, data_dir)


class Replay:
    """Replays a recorded table as a ``stream`` in arrival order.

    A table that fits in one micro-batch is read in place. A larger one is first split by arrival time into
    chunks of about one batch each, so that windows close and evict their state as they would on a live stream.

    Args:
        columns: The columns that the jobs read. No others are copied.
        held_back: Condition selecting rows to defer until after a pause. These are also replayed in arrival order.
        min_stretches: Approximate minimum number of chunks, even for a small table.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        data_dir: str,
        columns: Sequence[str] = ("*",),
        held_back: Column | None = None,
        min_stretches: int = 1,
    ) -> None:
        scratch_dir = files.create_scratch_folder(spark, "replay")
        self._spark = spark
        self._inbox = f"{scratch_dir}/inbox"
        self._waiting = f"{scratch_dir}/stretches"
        self._heartbeats = Heartbeats(spark, f"{scratch_dir}/heartbeats")

        boundaries_us = _compute_chunk_boundaries_us(
            spark, table, data_dir, min_stretches
        )
        if boundaries_us or held_back is not None:
            source_df = table.read(spark, data_dir).select(*columns)
            _write_chunks(
                source_df,
                table.arrival,
                boundaries_us,
                lit(False) if held_back is None else held_back,
                self._waiting,
            )
            files.make_folder(spark, self._inbox)
            stream_df = spark.readStream.schema(table.schema).parquet(
                self._inbox, recursiveFileLookup=True
            )
        else:
            stream_df = _read_stream_in_place(spark, table, data_dir)
        self.stream = Stream(
            table.spread(stream_df.select(*columns), data_dir), self._heartbeats.stream
        )

    def run_until_pause(self, *jobs: Job) -> None:
        """Replay the rows not selected by ``held_back``, then stop the jobs with their windows still open."""
        self._play(
            jobs,
            [chunk_id for chunk_id in self._stretches() if chunk_id < _MAX_CHUNKS],
            close_windows=False,
        )

    def run(self, *jobs: Job, close_windows: bool = True) -> None:
        """Replay all remaining rows through the jobs, each of which reads ``stream`` or an earlier job's output.

        Each job is started once. With ``close_windows``, a far-future heartbeat is sent after the last rows to
        advance the watermark and flush all open windows.
        """
        self._play(jobs, self._stretches(), close_windows)

    def _play(
        self, jobs: Sequence[Job], chunk_ids: Sequence[int], close_windows: bool
    ) -> None:
        with ExitStack() as stack:
            queries = []
            # A single chunk needs no pacing, so the jobs can process it and its heartbeat in one catch-up run.
            for job in jobs if len(chunk_ids) > 1 else ():
                queries.append(job.start(every=NO_DELAY))
                stack.callback(queries[-1].stop)
            for chunk_id in chunk_ids:
                files.rename(
                    self._spark,
                    f"{self._waiting}/stretch={chunk_id}",
                    f"{self._inbox}/{chunk_id}",
                )
                _drain(queries)
            if close_windows:
                self._heartbeats.send(_MAX_TIMESTAMP_MS)
                _drain(queries)
        if not queries:
            for job in jobs:
                job.catch_up()

    def _stretches(self) -> list[int]:
        chunk_dirs = files.glob_paths(self._spark, f"{self._waiting}/stretch=*")
        return sorted(int(chunk_dir.rpartition("=")[2]) for chunk_dir in chunk_dirs)


def _drain(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        # Call twice: the first call may return after a trigger that listed the directory before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()


def _read_stream_in_place(
    spark: SparkSession, table: Table, data_dir: str, **options
) -> DataFrame:
    # The file source only accepts a single file if its path is a glob pattern.
    parent_dir, _, name = table.path(data_dir).rpartition("/")
    return (
        spark.readStream.schema(table.schema)
        .options(**options)
        .parquet(f"{parent_dir}/{{{name}}}")
    )


def _compute_chunk_boundaries_us(
    spark: SparkSession, table: Table, data_dir: str, min_stretches: int
) -> list[int]:
    required_chunks = math.ceil(
        files.size_in_bytes(spark, table.path(data_dir))
        / get_batch_bytes(spark, BATCH_BYTES_SETTING)
    )
    num_chunks = min(max(required_chunks, min_stretches), _MAX_CHUNKS)
    if num_chunks <= 1:
        return []
    boundaries = percentile_approx(
        unix_micros(table.arrival),
        [index / num_chunks for index in range(1, num_chunks)],
    )
    return sorted(set(table.read(spark, data_dir).agg(boundaries).first()[0] or ()))


def _write_chunks(
    df: DataFrame,
    time_col: str,
    boundaries_us: Sequence[int],
    held_back: Column,
    path: str,
) -> None:
    """Bucket rows by the time boundaries and write one partition per chunk. ``held_back`` rows get higher chunk IDs."""
    if boundaries_us:
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries_us, math.inf],
            inputCol="_time_us",
            outputCol="stretch",
        )
        bucketed = bucketizer.transform(
            df.withColumn("_time_us", unix_micros(time_col))
        )
    else:
        bucketed = df.withColumn("stretch", lit(0))
    chunk_id = (col("stretch").cast("int") + _MAX_CHUNKS * held_back.cast("int")).alias(
        "stretch"
    )
    bucketed.select(*df.columns, chunk_id).hint(
        "rebalance", "stretch"
    ).write.partitionBy("stretch").parquet(path)
