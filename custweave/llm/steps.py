"""Materialize intermediate results of multi-pass operators without accumulating disk usage across passes."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from custweave.settings import session_settings
from custweave.sinks.scratch import materialize, temporary_table

# A step's shuffle files are unused once its table is written, but by default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that an operator's result depends on to the shared directory."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


class TempTableScope(ExitStack):
    """Context manager that deletes its intermediate tables on exit."""

    def store(self, df: DataFrame) -> DataFrame:
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return self.enter_context(temporary_table(df))
