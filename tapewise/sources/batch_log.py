"""Idempotent ``foreachBatch`` storage that tolerates micro-batch retries.

Batches are identified by batch ID, so each directory must belong to a single job and checkpoint.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tapewise import schemas
from tapewise.sources import files

# Config key for the maximum input bytes per micro-batch of a live job.
LIVE_BATCH_BYTES_SETTING = "spark.tapewise.live.batchBytes"
_BYTES_PER_CORE = 128 * 2**20


def get_batch_bytes(
    spark: SparkSession, config_key: str = LIVE_BATCH_BYTES_SETTING
) -> int:
    """Return the configured micro-batch size in bytes, defaulting to one full input split per core."""
    return int(
        spark.conf.get(config_key, None)
        or spark.sparkContext.defaultParallelism * _BYTES_PER_CORE
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(StructType.fromDDL(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one subdirectory per micro-batch, each written atomically and exactly once."""

    path: str
    schema: str
    format: str = "parquet"
    split_by: tuple[str, ...] = ()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if it has already been written."""
        batch_path = f"{self.path}/batch={batch_id}"
        if not files.exists(rows.sparkSession, batch_path):
            writer = rows.select(schemas.names(self.schema)).write.format(self.format)
            files.write_whole(
                rows.sparkSession, writer.partitionBy(*self.split_by), batch_path
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed batches."""
        if not files.exists(spark, self.path):
            return empty_dataframe(spark, self.schema)
        return spark.read.load(self.path, self.format, self.schema).select(
            schemas.names(self.schema)
        )

    def read_stream(
        self, spark: SparkSession, max_bytes: int | None = None
    ) -> DataFrame:
        """Read an unpartitioned log as a stream, starting from the first batch.

        Files beyond ``max_bytes`` are deferred to the next micro-batch. Without a limit, batches are never split.
        """
        files.make_folder(spark, self.path)
        options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        return spark.readStream.load(
            self.path, self.format, self.schema, recursiveFileLookup=True, **options
        )


class BatchStateStore:
    """State persisted between micro-batches as Parquet snapshots.

    Intended for jobs that process individual ticks. Spark's keyed state would shuffle all ticks for a symbol to
    one task, whereas a snapshot can be combined with a batch using ordinary DataFrame operations.
    """

    def __init__(self, path: str, schema: str) -> None:
        self.path = path
        self.schema = schema
        self._folders = files.OwnedFolders()

    def load(self, spark: SparkSession, before: float = math.inf) -> DataFrame:
        """Load the latest snapshot, optionally restricted to batch IDs less than ``before``."""
        latest_batch_id = self._newest(spark, before)
        if latest_batch_id is None:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            f"{self.path}/batch={latest_batch_id}"
        )

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Save a batch's state, retaining the previous snapshot in case the batch is retried."""
        spark = rows.sparkSession
        batch_path = f"{self.path}/batch={batch_id}"
        if not files.exists(spark, batch_path):
            writer = rows.select(schemas.names(self.schema)).write.format("parquet")
            self._folders.write(spark, writer, batch_path, batch_id)
        self._folders.keep_only(spark, {batch_id, self._newest(spark, before=batch_id)})

    def _newest(self, spark: SparkSession, before: float) -> int | None:
        batch_ids = (
            int(path.rpartition("=")[2])
            for path in files.glob_paths(spark, f"{self.path}/batch=*")
        )
        return max(
            (batch_id for batch_id in batch_ids if batch_id < before), default=None
        )
