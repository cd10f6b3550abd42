"""Helpers for reading a folder as a stream and running a query with the `availableNow` trigger."""

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from custweave.settings import session_settings

# Applied unless overridden in the session. State grows with key cardinality, so it is stored off-heap in RocksDB.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_STREAM_START_LOCK = threading.Lock()


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a folder, oldest first, reading each once. Files must not change after landing.

    `max_files_per_batch` limits the work that is repeated after an interruption. It does not affect any job's result.
    """
    # By default Spark ignores files over a week older than the newest, which could skip files moved in from elsewhere.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with `STREAM_DEFAULTS`. It copies the session config on start, so they are only set briefly."""
    with _STREAM_START_LOCK:
        defaults = {
            name: value
            for name, value in STREAM_DEFAULTS.items()
            if spark.conf.get(name, None) is None
        }
        with session_settings(spark, defaults):
            return writer.start()


def run_available_now(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on all available micro-batches. An interrupted batch is replayed on the next run."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    query = _start_query(
        stream.sparkSession,
        writer.foreachBatch(process_batch).trigger(availableNow=True),
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_first_occurrence() -> Column:
    """Return an update-mode aggregate that is true if the key is new in this micro-batch. Requires `with_batch_time`.

    `dropDuplicates` would shuffle every duplicate of a row to one task. An aggregate combines them before the shuffle.
    """
    return F.min("batch_time") == F.max("batch_time")


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add `batch_time`, the micro-batch's start time. It is stored in the checkpoint, so it is stable on replay."""
    return stream.withColumn("batch_time", current_timestamp())
