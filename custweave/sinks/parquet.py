"""Parquet folders that are fully replaced on each run.

New rows are written once to a staging folder, which is then swapped in by a rename. The previous version is archived
in `_versions/<folder name>/`, next to the target folder, and is available for rollback until a retention policy expires it.
"""

import logging
import posixpath
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from custweave.concurrency import run_concurrently
from custweave.sinks.folders import (
    exists,
    list_entry_names,
    resolve_hadoop_path,
    rename,
)
from custweave.sinks.scratch import ScratchFolder

log = logging.getLogger(__name__)

# Filename prefixes of Spark's data files, markers and checksums.
_SPARK_FILE_PREFIXES = ("part-", "_", ".")
_VERSIONS_DIR = "_versions"
# Holds the current version between the two renames of a swap.
_OUTGOING_DIR = "outgoing"


def overwrite_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a folder in place and return the written rows. A failure leaves the folder incomplete."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(folder, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def get_versions_folder(spark: SparkSession, folder: str) -> str:
    """Return the path that holds a folder's archived versions and any staged output left by a killed run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    parent, name = posixpath.split(file_system.makeQualified(hadoop_path).toString())
    return f"{parent}/{_VERSIONS_DIR}/{name}"


def resolve_current_version(spark: SparkSession, folder: str) -> str:
    """Return `folder`, or the path of its outgoing version if a swap was interrupted between its two renames."""
    if exists(spark, folder):
        return folder
    outgoing = f"{get_versions_folder(spark, folder)}/{_OUTGOING_DIR}"
    return outgoing if exists(spark, outgoing) else folder


def require_job_output(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` if the folder contains anything but Spark output, to guard against a mistyped path."""
    if not all(
        name.startswith(_SPARK_FILE_PREFIXES)
        for name in list_entry_names(spark, folder)
    ):
        raise FileExistsError(
            f"{folder} holds more than an earlier job's output and is left as it is"
        )


def _new_archive_name() -> str:
    return f"replaced-{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"


def archive_folder(spark: SparkSession, folder: str) -> None:
    """Archive a stale folder as a previous version, so that no job reads it as current."""
    require_job_output(spark, folder)
    if exists(spark, folder):
        rename(
            spark, folder, f"{get_versions_folder(spark, folder)}/{_new_archive_name()}"
        )


def _swap_in_version(
    spark: SparkSession, incoming: str, folder: str, versions: str
) -> None:
    outgoing = f"{versions}/{_OUTGOING_DIR}"

    def archive_outgoing() -> None:
        if exists(spark, outgoing):
            rename(spark, outgoing, f"{versions}/{_new_archive_name()}")

    if exists(spark, folder):
        archive_outgoing()
        rename(spark, folder, outgoing)
    try:
        rename(spark, incoming, folder)
    except Exception:
        if exists(spark, outgoing):
            rename(spark, outgoing, folder)
        raise
    try:
        archive_outgoing()
    except Exception:
        log.warning(
            "%s is replaced, but its earlier version stays in %s until the next run",
            folder,
            outgoing,
        )


def replace_parquet(
    rows: DataFrame, folder: str, *side_outputs: Callable[[], object]
) -> DataFrame:
    """Replace a folder with `rows`, which may be derived from that folder, and return the written rows.

    `side_outputs`, such as report writers, run concurrently with the write. The swap happens last, so the folder is
    unchanged if the write or any side output fails. Assumes a single writer per folder.
    """
    spark = rows.sparkSession
    require_job_output(spark, folder)
    versions = get_versions_folder(spark, folder)
    incoming = ScratchFolder(spark, "incoming", versions)
    try:
        run_concurrently(
            spark, lambda: overwrite_parquet(rows, incoming.path), *side_outputs
        )
        _swap_in_version(spark, incoming.path, folder, versions)
    finally:
        incoming.remove()
    return spark.read.schema(rows.schema).parquet(folder)


def set_aside(rows: DataFrame, folder: str, description: str) -> DataFrame:
    """Replace a quarantine or report folder and return its rows. Log the row count if nonzero, but never row contents."""
    written_df = replace_parquet(rows, folder)
    if count := written_df.count():
        log.warning("%d %s; see %s", count, description, folder)
    return written_df
