"""File utilities built on the Hadoop FileSystem API, so that they work on any URI that Spark can read."""

import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def require_safe_path_segment(name: str, description: str) -> str:
    """Return `name` if it is a safe path segment, otherwise raise `ValueError` to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(
            f"{description} must be letters and digits, with dots, dashes or underscores in between"
        )
    return name


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a `_SUCCESS` marker, meaning that a Spark job finished writing it."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder to `new_path`, which must not already exist."""
    (file_system, source), (_, target) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"{path} could not be renamed to {new_path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker or a run report."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
