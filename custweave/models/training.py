"""Shared utilities for model training."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

SEED = 7
_MIN_TASKS = 8
_ROWS_PER_TASK = 200_000


def to_feature_vector(array: Column | str) -> Column:
    """Convert an array of doubles to the `features` vector column expected by MLlib estimators."""
    return array_to_vector(col(array) if isinstance(array, str) else array).alias(
        "features"
    )


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort a materialized DataFrame with unique keys so that its layout depends only on the data.

    MLlib samples initial points by position, so with a seed alone the model would change with the input file layout.
    """
    return df.repartition(
        max(_MIN_TASKS, df.count() // _ROWS_PER_TASK), key
    ).sortWithinPartitions(key)
