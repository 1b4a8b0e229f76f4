"""Source tables in a data directory, each stored as a Parquet file or directory named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapewise import schemas
from tapewise.sources.files import size_in_bytes

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Table:
    """A source table of recorded data.

    Attributes:
        arrival: The arrival timestamp column, if any.
        spread_by: An evenly distributed column to repartition by, for tables that are expensive to parse.
    """

    name: str
    schema: str
    arrival: str | None = None
    spread_by: str | None = None

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table, repartitioning it across cores if needed (see ``spread``)."""
        return self.spread(self.read(spark, data_dir), data_dir)

    def spread(self, df: DataFrame, data_dir: str) -> DataFrame:
        """Repartition for parallel parsing if the table is too small to give every core an input split."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        is_small = (
            size_in_bytes(df.sparkSession, self.path(data_dir))
            < parallelism * _MIN_SPLIT_BYTES
        )
        return (
            df.repartition(parallelism, self.spread_by)
            if is_small and self.spread_by
            else df
        )


FEED_TICKS = Table("feed_ticks", schemas.FEED_TICK, arrival="received_at")
TICK_MESSAGES = Table(
    "tick_messages", schemas.MESSAGE, arrival="arrived_at", spread_by="msg_offset"
)
TREND_MESSAGES = Table(
    "trend_messages",
    schemas.KEYLESS_MESSAGE,
    arrival="arrived_at",
    spread_by="msg_offset",
)
TICK_RETURNS = Table("tick_returns", schemas.STEP_RETURN)
INSTRUMENTS = Table("instruments", schemas.INSTRUMENT)
