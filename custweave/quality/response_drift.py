"""Detect schema drift in the profile service's responses, which the declared schema would silently ignore."""

from pyspark.sql import DataFrame, SparkSession

from custweave.operators.json_leaves import collect_path_stats, extract_record_leaves
from custweave.operators.nested import leaf_paths
from custweave.operators.sizing import repartition_small_scan
from custweave.sources.responses import DOCUMENTS_SQL, RESULTS_SQL, build_user_schema
from custweave.sources.tables import read_responses


def response_schema(responses: DataFrame) -> DataFrame:
    """Return every populated JSON path in the responses, with its inferred type, value count and first-seen time."""
    return collect_path_stats(
        repartition_small_scan(responses, "response_id"), "body", "fetched_at"
    )


def extract_extra_fields(responses: DataFrame) -> DataFrame:
    """Return one row per user leaf value that is not covered by the 25 profile columns."""
    known_paths = leaf_paths(build_user_schema())
    leaves = extract_record_leaves(
        repartition_small_scan(responses, "response_id"),
        "response_id",
        "body",
        "results",
        "user",
        known_paths,
    )
    return leaves.toDF("response_id", "result_index", "path", "leaf_value")


def query_infer_response_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the schema of all responses and show when each field first appeared."""
    return response_schema(read_responses(spark, tables))


def query_flatten_extra_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the user fields that have no column in the profile table."""
    return extract_extra_fields(read_responses(spark, tables))


_CHILDREN_SQL = "json_extract(node, '$[*]') || json_extract(node, '$.*')"

RESPONSE_SCHEMA_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT fetched_at, '' AS trail, document AS node FROM ({DOCUMENTS_SQL})
    UNION ALL
    SELECT fetched_at, trail || coalesce('.' || name, '[]'), child
    FROM (SELECT fetched_at, trail, unnest(json_keys(node)) AS name, unnest({_CHILDREN_SQL}) AS child FROM nodes)
)
SELECT trail[2:] AS path,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' ELSE 'string' END AS inferred_type,
       count(*) AS n_values, min(fetched_at) AS first_seen
FROM (SELECT fetched_at, trail, json_type(node) AS kind FROM nodes)
WHERE kind NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY trail
"""

# DuckDB serializes numbers in their shortest form, so this query matches Spark only for documents that do the same.
EXTRA_FIELDS_SQL = rf"""
WITH RECURSIVE nodes AS (
    SELECT response_id, result_index, '' AS trail, json_extract(result, '$.user') AS node FROM ({RESULTS_SQL})
    UNION ALL
    SELECT response_id, result_index, trail || coalesce('.' || name, '[' || place || ']'), child
    FROM (SELECT response_id, result_index, trail, unnest(json_keys(node)) AS name,
                 unnest(range(len({_CHILDREN_SQL}))) AS place, unnest({_CHILDREN_SQL}) AS child
          FROM nodes)
)
SELECT response_id, result_index, trail[2:] AS path, node->>'$' AS leaf_value
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL') AND trail <> ''
  AND NOT regexp_full_match(path, 'cell|dob|email|gender|md5|password|phone|registered|salt|sha1|sha256|username')
  AND NOT regexp_full_match(path, 'location\.(city|state|street|zip)|name\.(first|last|title)')
  AND NOT regexp_full_match(path, 'picture\.(large|medium|thumbnail)')
"""
