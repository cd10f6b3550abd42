"""Scratch storage in the directory shared by all executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from custweave.sinks.folders import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on a single machine may leave it unset."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="custweave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark_context.setCheckpointDir(temp_dir)
    return spark_context.getCheckpointDir()


class ScratchFolder:
    """A uniquely named folder, by default under the shared folder. The library deletes no other kind of folder."""

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self._spark = spark
        self._path = f"{parent or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)


_active_scratch_folders: list[ScratchFolder] = []


def allocate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate output, which is retained until `cleanup_scratch` is called."""
    folder = ScratchFolder(spark, prefix)
    _active_scratch_folders.append(folder)
    return folder.path


def cleanup_scratch() -> None:
    """Delete the data this process stored via `allocate_scratch_path` and `materialize`.

    DataFrames that read this data become invalid.
    """
    while _active_scratch_folders:
        _active_scratch_folders.pop().remove()


def _write_and_read_back(
    rows: DataFrame, path: str, target_session: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(path)
    return (target_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Write the rows to Parquet in the shared folder and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    The result is bound to `target_session` if one is given.
    """
    return _write_and_read_back(
        rows, allocate_scratch_path(rows.sparkSession, "step"), target_session
    )


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows for the duration of a `with` block, e.g. to reuse them across several writes."""
    folder = ScratchFolder(rows.sparkSession, "step")
    try:
        yield _write_and_read_back(rows, folder.path)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
