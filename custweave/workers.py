"""Utilities for the few functions that run in Python workers."""

import sys
from contextlib import AbstractContextManager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from custweave.settings import session_settings

SMALL_BATCH_BYTES = 1 << 20


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need this package installed.

    Those functions may only use other registered modules and the package's dependencies. Registering a package
    covers all of its modules.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches at 1 MB. By default, long texts fill 64 MB batches."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SMALL_BATCH_BYTES)}
    )
