"""Merge-on-read upserts: batches are appended, so write cost is proportional to the size of the changes."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tapewise import schemas
from tapewise.sources import files
from tapewise.sources.batch_log import empty_dataframe

_MAX_RUNS = 64


class _BatchRange(NamedTuple):
    """Identifies a run: a directory containing batches ``first`` through ``last``, inclusive."""

    first: int
    last: int


class MergingTable:
    """A merge-on-read table that applies ``merge`` to all stored changes. Concurrent writers are not supported.

    ``merge`` reduces rows to one per key and must give the same result on partially merged input. The oldest
    run is compacted only once the newer runs together reach its size, which keeps write amplification at about
    3x regardless of the number of batches.
    """

    def __init__(
        self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.path = path
        self.schema = schema
        self._merge = merge
        self._folders = files.OwnedFolders()
        self._row_counts: dict[_BatchRange, int] = {}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._merge(self._read(spark, self._current(spark)))

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes, skipping it if this batch or a later one is already committed."""
        spark = changes.sparkSession
        previous_runs = self._current(spark)
        if previous_runs and batch_id <= previous_runs[-1].last:
            return
        self._write(changes, _BatchRange(batch_id, batch_id))
        if runs_to_compact := self._due(spark, self._current(spark)):
            self._write(
                self._read(spark, runs_to_compact),
                _BatchRange(runs_to_compact[0].first, batch_id),
            )
        # Retain superseded runs for one more write, since in-flight readers may have already listed them.
        self._folders.keep_only(
            spark, {*previous_runs, *runs_to_compact, *self._current(spark)}
        )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List superseded directories. A writer deletes its own, but not those left by earlier writers."""
        return [
            self._folder(run)
            for run in sorted({*self._stored(spark)} - {*self._current(spark)})
        ]

    def _due(self, spark: SparkSession, runs: list[_BatchRange]) -> list[_BatchRange]:
        """Select the runs to compact, starting at the first that is no larger than all newer runs combined.

        Compaction must start at the oldest run unless there are more than ``_MAX_RUNS`` runs.
        """
        if len(runs) < 2:
            return []
        cache = self._row_counts
        self._row_counts = {
            run: cache[run] if run in cache else self._read(spark, [run]).count()
            for run in runs
        }
        sizes = list(self._row_counts.values())
        start_indices = range(len(runs) - 1) if len(runs) > _MAX_RUNS else [0]
        return next(
            (runs[i:] for i in start_indices if sizes[i] <= sum(sizes[i + 1 :])), []
        )

    def _stored(self, spark: SparkSession) -> list[_BatchRange]:
        id_ranges = (
            path.rpartition("=")[2]
            for path in files.glob_paths(spark, f"{self.path}/batches=*")
        )
        return [_BatchRange(*map(int, id_range.split("-"))) for id_range in id_ranges]

    def _current(self, spark: SparkSession) -> list[_BatchRange]:
        """Return the active runs (those not covered by a wider batch range), oldest first."""
        active_runs: list[_BatchRange] = []
        for run in sorted(self._stored(spark), key=lambda run: (run.first, -run.last)):
            if not active_runs or run.last > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def _read(self, spark: SparkSession, runs: Sequence[_BatchRange]) -> DataFrame:
        if not runs:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*map(self._folder, runs))

    def _write(self, rows: DataFrame, run: _BatchRange) -> None:
        writer = (
            self._merge(rows).select(schemas.names(self.schema)).write.format("parquet")
        )
        self._folders.write(rows.sparkSession, writer, self._folder(run), run)

    def _folder(self, run: _BatchRange) -> str:
        return f"{self.path}/batches={run.first}-{run.last}"
