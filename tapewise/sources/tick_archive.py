"""Archive of all accepted ticks, partitioned by UTC event date."""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    row_number,
    struct,
    unix_date,
)

from tapewise import schemas
from tapewise.sources import files
from tapewise.sources.batch_log import BatchLog, empty_dataframe

_SCHEMA = f"{schemas.PARSED_TICK}, trade_date date"
_FILE_ORDER = ["symbol", "tick_time", "partition_id", "msg_offset"]


class TickArchive:
    """A tick table with small streaming appends under ``batch=<n>`` and compacted partitions under ``compacted=<n>``.

    Once committed, a compacted partition supersedes all files for that date up to batch n. Files are never
    modified in place, so compaction can safely fail at any point and can run concurrently with the stream.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self._log = BatchLog(path, _SCHEMA, split_by=("trade_date",))

    def append(self, ticks: DataFrame, batch_id: int) -> None:
        """Append a batch of ticks, skipping it if it has already been written."""
        self._log.append(ticks, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all archived ticks, excluding superseded files."""
        return _read(
            spark, self.path, (path for paths in self._current(spark) for path in paths)
        )

    def compact(self, spark: SparkSession, max_file_ticks: int) -> None:
        """Compact partitions with new ticks into files of at most ``max_file_ticks`` rows, sorted by symbol and time.

        Raises:
            RuntimeError: If a partition's row count differs after compaction. The original files remain active.
        """
        input_paths = [
            path
            for paths in self._current(spark)
            if not _parse_batch_info(paths[-1])[1]
            for path in paths
        ]
        if not input_paths:
            return
        ticks = _read(spark, self.path, input_paths)
        counts = _count_by_date(ticks)

        def verify_counts(path: str) -> None:
            if (
                _count_by_date(
                    _read(spark, path, files.glob_paths(spark, f"{path}/trade_date=*"))
                )
                != counts
            ):
                raise RuntimeError(
                    f"the compacted files in {path} do not hold the archive's ticks"
                )

        # Each task's last file is only partly full. Two files' worth of rows per task keeps these under half the total.
        num_partitions = max(1, sum(counts.values()) // (2 * max_file_ticks))
        sort_cols = ["trade_date", *_FILE_ORDER]
        writer = (
            ticks.repartitionByRange(num_partitions, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .write.format("parquet")
        )
        writer = writer.partitionBy("trade_date").option(
            "maxRecordsPerFile", max_file_ticks
        )
        files.write_whole(
            spark,
            writer,
            f"{self.path}/compacted={max(map(_parse_batch_info, input_paths))[0]}",
            verify_counts,
        )

    def file_report(self, spark: SparkSession) -> DataFrame:
        """Return each active file's number within its date, tick count, total volume, and first and last tick."""
        sort_key = struct(*_FILE_ORDER)
        file_stats = (
            self.read(spark)
            .withColumn("file", input_file_name())
            .groupBy("trade_date", "file")
            .agg(
                count("*").alias("tick_count"),
                F.sum("volume").alias("total_volume"),
                F.min(sort_key).alias("first"),
                F.max(sort_key).alias("last"),
            )
        )
        file_number = (
            row_number()
            .over(Window.partitionBy("trade_date").orderBy("first"))
            .cast("bigint")
        )
        bounds = (
            col(bound)[name].alias(f"{bound}_{name}")
            for bound in ("first", "last")
            for name in _FILE_ORDER[:2]
        )
        return file_stats.select(
            "trade_date",
            file_number.alias("file_number"),
            "tick_count",
            "total_volume",
            *bounds,
        )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the partition directories superseded by compaction, for retention cleanup."""
        return sorted(set(self._stored(spark)).difference(*self._current(spark)))

    def _stored(self, spark: SparkSession) -> list[str]:
        return sorted(
            files.glob_paths(spark, f"{self.path}/{{batch,compacted}}=*/trade_date=*"),
            key=_parse_batch_info,
        )

    def _current(self, spark: SparkSession) -> list[list[str]]:
        """Return the active paths for each date: its latest compacted directory and any later batches."""
        paths_by_date = defaultdict(list)
        for path in self._stored(spark):
            paths = paths_by_date[path.rpartition("/")[2]]
            if _parse_batch_info(path)[1]:
                paths.clear()
            paths.append(path)
        return list(paths_by_date.values())


def _parse_batch_info(date_folder: str) -> tuple[int, bool]:
    """Return the last batch ID that a partition directory covers and whether it is compacted."""
    prefix, _, batch_id = date_folder.split("/")[-2].partition("=")
    return int(batch_id), prefix == "compacted"


def _read(
    spark: SparkSession, base_path: str, partition_paths: Iterable[str]
) -> DataFrame:
    # Partition discovery needs consistent column names, so read batch= and compacted= paths separately.
    paths_by_prefix = defaultdict(list)
    for path in partition_paths:
        paths_by_prefix[path.split("/")[-2].partition("=")[0]].append(path)
    dfs = (
        spark.read.schema(_SCHEMA).option("basePath", base_path).parquet(*paths)
        for paths in paths_by_prefix.values()
    )
    return reduce(
        DataFrame.union,
        (df.select(schemas.names(_SCHEMA)) for df in dfs),
        empty_dataframe(spark, _SCHEMA),
    )


def _count_by_date(ticks: DataFrame) -> dict[int, int]:
    return dict(ticks.groupBy(unix_date("trade_date")).count().collect())
