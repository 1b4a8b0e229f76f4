"""Upserts and partition overwrites on plain Parquet."""

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tapewise import schemas
from tapewise.plans.lineage import cached
from tapewise.sources import files
from tapewise.sources.batch_log import empty_dataframe

# Retain a superseded partition for one more write, since in-flight readers may have already listed it.
_RETAINED_VERSIONS = 2


class VersionedTable:
    """A copy-on-write table in which each write atomically overwrites only the affected partitions.

    A write adds a ``version=<n>`` directory containing only the changed partitions, and readers load the latest
    version of each partition. Files are never modified in place, so a failed write leaves the table unchanged.
    Concurrent writers are not supported.
    """

    def __init__(self, path: str, schema: str, partition: str) -> None:
        self.path = path
        self.schema = schema
        self.partition = partition
        self._folders = files.OwnedFolders()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot of the table."""
        versions = self._versions(spark)
        return self._read(spark, versions, versions)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._write(rows, self._next_version(rows.sparkSession))

    def upsert(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge(existing_rows, changes)``.

        Versions up to the latest committed one are skipped, so a streaming job passes its batch ID for idempotency.
        Affected partition values are collected to the driver, so the partition column must have bounded cardinality.
        """
        spark = changes.sparkSession
        if version < self._next_version(spark):
            return
        versions = self._versions(spark)
        if not versions:
            self._write(merge(empty_dataframe(spark, self.schema), changes), version)
            return
        with cached(changes):
            affected = {
                f"{self.partition}={value}"
                for (value,) in changes.select(self.partition).distinct().collect()
            }
            self._write(
                merge(self._read(spark, versions, affected & versions.keys()), changes),
                version,
            )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List expired version directories. A writer deletes its own, but not those left by earlier writers."""
        retained = self._in_use(spark)
        return [
            path
            for path in files.glob_paths(spark, f"{self.path}/version=*")
            if _parse_version(path) not in retained
        ]

    def _in_use(self, spark: SparkSession) -> set[int]:
        retained = {
            version
            for versions in self._versions(spark).values()
            for version in versions[-_RETAINED_VERSIONS:]
        }
        return retained | {self._next_version(spark) - 1}

    def _versions(self, spark: SparkSession) -> dict[str, list[int]]:
        """Map each partition directory name to the versions that contain it, oldest first."""
        versions_by_partition = defaultdict(list)
        for path in files.glob_paths(
            spark, f"{self.path}/version=*/{self.partition}=*"
        ):
            version_folder, partition = path.split("/")[-2:]
            versions_by_partition[partition].append(_parse_version(version_folder))
        return {
            partition: sorted(versions)
            for partition, versions in versions_by_partition.items()
        }

    def _next_version(self, spark: SparkSession) -> int:
        return (
            max(
                map(_parse_version, files.glob_paths(spark, f"{self.path}/version=*")),
                default=-1,
            )
            + 1
        )

    def _read(
        self,
        spark: SparkSession,
        versions: dict[str, list[int]],
        partitions: Iterable[str],
    ) -> DataFrame:
        paths = [
            f"{self.path}/version={versions[partition][-1]}/{partition}"
            for partition in partitions
        ]
        if not paths:
            return empty_dataframe(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(schemas.names(self.schema))

    def _write(self, rows: DataFrame, version: int) -> None:
        spark = rows.sparkSession
        rebalanced = rows.select(schemas.names(self.schema)).hint(
            "rebalance", self.partition
        )
        writer = rebalanced.write.format("parquet").partitionBy(self.partition)
        self._folders.write(spark, writer, f"{self.path}/version={version}", version)
        self._folders.keep_only(spark, self._in_use(spark))


def _parse_version(version_folder: str) -> int:
    return int(version_folder.rpartition("=")[2])
