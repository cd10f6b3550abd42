"""Previews, column statistics and validation rules for the flattened profile table before it is joined."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    size,
    when,
)

from custweave.operators.aggregates import count_rows, union_by_name
from custweave.operators.columns import preview
from custweave.operators.nested import quoted
from custweave.sinks.parquet import replace_parquet, set_aside
from custweave.sinks.scratch import allocate_scratch_path
from custweave.sources.tables import read_profiles

PREVIEW_COLUMNS = (
    "profile_id",
    "username",
    "nationality",
    "first",
    "last",
    "email",
    "city",
    "fetched_at",
)
HASH_LENGTHS = {"md5": 32, "sha1": 40, "sha256": 64}


def get_latest_profiles(profiles: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` most recently fetched profiles, excluding credential columns."""
    return preview(
        profiles.select(*PREVIEW_COLUMNS), n, [desc("fetched_at"), desc("profile_id")]
    )


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, empty string and exact distinct counts and min/max string length per column, in a single scan."""
    unpivoted_df = df.select(
        posexplode(array(*(col(quoted(name)).cast("string") for name in columns)))
    )
    value_counts = (
        unpivoted_df.toDF("place", "value")
        .groupBy("place", "value")
        .agg(count_rows().alias("n"))
    )
    zero_counts = df.sparkSession.range(0, len(columns), 1, 1).select(
        col("id").cast("int").alias("place"), lit(0).alias("n")
    )
    value, n = col("value"), col("n")
    grouped = union_by_name(value_counts, zero_counts).groupBy("place")
    return grouped.agg(
        get(lit(list(columns)), "place").alias("column_name"),
        F.sum(n).alias("n_rows"),
        F.sum(when(value.isNull(), n).otherwise(0)).alias("n_null"),
        F.sum(when(value == "", n).otherwise(0)).alias("n_empty"),
        count(value).alias("n_distinct"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
    ).drop("place")


def _rule_violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. A condition that evaluates to null is not a violation."""
    invalid_hash_conditions = [
        ~col(name).rlike(rf"\A[0-9a-fA-F]{{{length}}}\z")
        for name, length in HASH_LENGTHS.items()
    ]
    return {
        "no_join_key": col("username").isNull() | ~col("username").rlike("[^0-9]"),
        "bad_email": ~col("email").rlike(r"\A[^@ ]+@[^@ ]+\z"),
        "bad_hash": greatest(*invalid_hash_conditions),
        "bad_dates": col("registered") < col("dob"),
    }


def with_rule_violations(profiles: DataFrame) -> DataFrame:
    """Add a `broken_rules` column listing the rules that each profile violates."""
    violations = array(
        *(
            when(condition, name)
            for name, condition in _rule_violation_conditions().items()
        )
    )
    return profiles.withColumn("broken_rules", array_compact(violations))


def quarantine_invalid_profiles(
    profiles: DataFrame, valid_folder: str, quarantine_folder: str
) -> DataFrame:
    """Write valid profiles to `valid_folder`, quarantine the rest and return one row per profile and violated rule."""
    checked_df = with_rule_violations(profiles)
    is_valid = size("broken_rules") == 0
    valid_df = checked_df.filter(is_valid).drop("broken_rules")
    invalid_df = checked_df.filter(~is_valid)
    replace_parquet(
        valid_df,
        valid_folder,
        lambda: set_aside(invalid_df, quarantine_folder, "profiles break a rule"),
    )
    quarantined_df = profiles.sparkSession.read.schema(invalid_df.schema).parquet(
        quarantine_folder
    )
    return quarantined_df.select(
        "profile_id", explode("broken_rules").alias("rule_name")
    )


def query_preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most recently fetched profiles."""
    return get_latest_profiles(read_profiles(spark, tables))


def query_profile_column_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute statistics for every non-metadata column of the stored profiles."""
    profiles = read_profiles(spark, tables).drop("profile_id", "fetched_at")
    return compute_column_stats(profiles, profiles.columns)


def query_profile_rule_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine profiles with an invalid join key, email address, hash or date, and return the violations."""
    output_root = allocate_scratch_path(spark, "output")
    return quarantine_invalid_profiles(
        read_profiles(spark, tables),
        f"{output_root}/sound_profiles",
        f"{output_root}/quarantine/profiles",
    )


NEWEST_PROFILES_SQL = f"""
SELECT {", ".join(PREVIEW_COLUMNS)} FROM stored_profiles ORDER BY fetched_at DESC, profile_id DESC LIMIT 20
"""

PROFILE_COLUMN_STATS_SQL = """
SELECT column_name, count(*) AS n_rows, count(*) - count(text) AS n_null, count(*) FILTER (text = '') AS n_empty,
       count(DISTINCT text) AS n_distinct, min(length(text))::INT AS min_length, max(length(text))::INT AS max_length
FROM (SELECT COLUMNS(* EXCLUDE (profile_id, fetched_at))::VARCHAR FROM stored_profiles)
     UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""

BROKEN_RULES_SQL = """
SELECT profile_id, 'no_join_key' AS rule_name FROM stored_profiles
WHERE regexp_full_match(coalesce(username, ''), '[0-9]*')
UNION ALL
SELECT profile_id, 'bad_email' FROM stored_profiles
WHERE contains(email, ' ') OR len(string_split(email, '@')) <> 2 OR email NOT LIKE '_%@%_'
UNION ALL
SELECT profile_id, 'bad_hash' FROM stored_profiles
WHERE NOT regexp_full_match(md5, '[0-9a-fA-F]{32}') OR NOT regexp_full_match(sha1, '[0-9a-fA-F]{40}')
   OR NOT regexp_full_match(sha256, '[0-9a-fA-F]{64}')
UNION ALL
SELECT profile_id, 'bad_dates' FROM stored_profiles WHERE registered < dob
"""
