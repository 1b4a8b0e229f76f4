"""Directory utilities for Hadoop-compatible file systems."""

import tempfile
import uuid
from collections.abc import Callable, Hashable, Set

from pyspark.sql import DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique temporary directory accessible to all executors.

    The directory is created under ``spark.checkpoint.dir`` and deleted when the application exits.
    """
    folder = f"{_get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if the target already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def write_whole(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    verify: Callable[[str], None] | None = None,
) -> None:
    """Write a new directory atomically via a staging path. The write is not committed if ``verify`` raises.

    Like Spark's own checkpoints, this requires a file system with atomic directory renames.
    """
    staging_path = f"{folder.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
    writer.save(staging_path)
    if verify:
        verify(staging_path)
    rename(spark, staging_path, folder)


class OwnedFolders:
    """Tracks the directories created by one writer instance, so that cleanup deletes only those."""

    def __init__(self) -> None:
        self._made: dict[Hashable, str] = {}

    def write(
        self, spark: SparkSession, writer: DataFrameWriter, folder: str, label: Hashable
    ) -> None:
        """Write a new directory atomically and track it under ``label``."""
        write_whole(spark, writer, folder)
        self._made[label] = folder

    def keep_only(self, spark: SparkSession, labels: Set[Hashable]) -> None:
        """Delete the tracked directories whose labels are not in ``labels``."""
        for label in self._made.keys() - labels:
            fs, path = _get_filesystem_and_path(spark, self._made.pop(label))
            fs.delete(path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
