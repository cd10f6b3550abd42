"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and nothing
downstream relies on its partitioning. Joins with an aggregate and chained joins do not qualify, so hot keys are salted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import NumericType, StringType

from custweave.operators.columns import filter_not_null
from custweave.operators.hot_keys import MIN_HOT_KEY_ROWS, HotKeys
from custweave.operators.nested import quoted
from custweave.operators.sizing import fits_broadcast, get_shuffle_partitions

# Rows fan out in a many-to-many join, so a key becomes hot at a much lower row count.
_PAIRING_WEIGHT = 100
_SALT_SOURCE_TYPES = (NumericType, StringType)
_MAX_IN_LIST_VALUES = 200


def _assign_salt(salt_count_column: str, df: DataFrame, keys: Sequence[str]) -> Column:
    """Derive a row's salt from its input partition ID and up to two non-key columns.

    Unlike a random salt, this is stable across retries. Unlike a hash of the whole row, it spreads out duplicate rows
    and allows column pruning.
    """
    source_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _SALT_SOURCE_TYPES) and field.name not in keys
    ]
    return pmod(
        F.hash(spark_partition_id(), *map(quoted, source_columns[:2])),
        col(salt_count_column),
    )


def _explode_salts(salt_count_column: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_column) - 1))


def require_same_key_types(keys: Sequence[str], *tables: DataFrame) -> None:
    """Raise if join key types differ between tables. Hot keys are matched by hash, which depends on the data type."""
    key_types = {
        tuple(dtype for _, dtype in table.select(*keys).dtypes) for table in tables
    }
    if len(key_types) > 1:
        raise TypeError(
            f"the keys {', '.join(keys)} must have the same types on all sides, not {sorted(key_types)}"
        )


def join_lookups(
    base: DataFrame,
    lookups: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Join lookup tables with few rows per key, in order, to a base table that may be heavily skewed.

    Equivalent to `base.join(lookup, keys, how)` for each lookup: join keys come first, and null keys never match.
    Lookups are broadcast if they all fit the session's size limit. Otherwise the base's hot keys are salted, and only
    the lookup rows for those keys are replicated per salt. The base is shuffled once for all lookups.

    Hot key detection evaluates the base's join keys. If that is expensive, pass a cheaper table to sample as `like`.
    Keys with up to `min_hot_rows` rows are never salted.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with {how!r}")
    require_same_key_types(keys, base, *lookups)
    keys = list(keys)
    if all(map(fits_broadcast, lookups)):
        lookups = [broadcast(table) for table in lookups]
    elif hot_keys := HotKeys(
        base if like is None else like, keys, min_rows=min_hot_rows
    ):
        base = hot_keys.with_slices(base, "_slice").withColumn(
            "_slice", _assign_salt("_slice", base, keys)
        )
        lookups = [
            hot_keys.with_slices(table, "_slice").withColumn(
                "_slice", _explode_salts("_slice")
            )
            for table in lookups
        ]
        keys.append("_slice")
    for lookup in lookups:
        base = base.join(lookup, keys, how)
    return base.drop("_slice")


def join_lookup(
    base: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a single lookup table. See `join_lookups`."""
    return join_lookups(base, [lookup], keys, how, like)


def left_join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left outer join two tables whose join keys may be skewed on either or both sides.

    Hot keys are salted on a two-dimensional grid. Each left row is replicated across one grid row and each right row
    across one grid column, so every pair matches in exactly one cell, and the cells are distributed across the cluster.
    """
    require_same_key_types(keys, left, right)
    right = filter_not_null(right, *keys)
    right_hot_keys = HotKeys(right, keys, _PAIRING_WEIGHT)
    if not right_hot_keys:
        return join_lookup(left, right, keys)
    left_hot_keys = HotKeys(left, keys, _PAIRING_WEIGHT)

    def add_grid_salts(
        df: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        salt_counts_df = right_hot_keys.with_slices(
            left_hot_keys.with_slices(df, "_rows"), "_columns"
        )
        salted_df = salt_counts_df.withColumn(
            salted_axis, _assign_salt(f"{salted_axis}s", df, keys)
        )
        return salted_df.withColumn(
            replicated_axis, _explode_salts(f"{replicated_axis}s")
        )

    salted_right = (
        add_grid_salts(right, "_column", "_row")
        .drop("_rows", "_columns")
        .withColumn("_matched", lit(True))
    )
    salted_keys = [*keys, "_row", "_column"]
    # Repartition explicitly: AQE would size partitions by their input, which is a poor predictor of join output size.
    salted_left = add_grid_salts(left, "_row", "_column").repartition(
        get_shuffle_partitions(left.sparkSession), *salted_keys
    )
    joined_df = salted_left.join(salted_right.hint("merge"), salted_keys, "left")
    # A key with several grid columns always has right-side matches, so drop the unmatched rows from its empty cells.
    result_df = joined_df.filter(col("_matched").isNotNull() | (col("_columns") == 1))
    return result_df.drop("_row", "_column", "_rows", "_columns", "_matched")


def build_semi_join_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows matching a non-null value of the single-column `keys_df` on that column.

    Small value sets become an IN filter, which is pushed down to the Parquet scan. Larger sets use a left semi join.
    """
    (key,), distinct_keys_df = keys_df.columns, keys_df.dropna().distinct()
    key_values = [value for (value,) in distinct_keys_df.head(_MAX_IN_LIST_VALUES + 1)]
    if len(key_values) <= _MAX_IN_LIST_VALUES:
        return lambda df: df.filter(col(key).isin(key_values))
    return lambda df: join_lookup(df, distinct_keys_df, [key], "left_semi").select(
        *df.columns
    )


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of `left` whose key is not in `right`, treating nulls as equal. Assumes neither side is skewed."""
    right_keys_df = right.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return left.join(
        right_keys_df,
        [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys],
        "left_anti",
    )
