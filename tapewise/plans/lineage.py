"""Materialize and cache intermediate results in ways that tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapewise.sources.files import OwnedFolders, create_scratch_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch folder and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'rows')}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationTable:
    """Checkpoints a DataFrame between loop iterations, retaining only the latest version."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark, "loop")
        self._own, self._passes = OwnedFolders(), 0

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the previous version, and then delete that version."""
        self._passes += 1
        path = f"{self._folder}/{self._passes}"
        self._own.write(self._spark, rows.write.format("parquet"), path, self._passes)
        self._own.keep_only(self._spark, {self._passes})
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
