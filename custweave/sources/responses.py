"""Parsing of profile service responses: one JSON document per request, with an array of nested users.

Response bodies contain passwords. They are parsed in a mode that never raises, so they cannot leak into error messages
or logs.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, posexplode_outer, struct, when
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from custweave.functions.json_text import variant_to_long, variant_to_string
from custweave.operators.nested import flatten, leaf_paths, parse_json
from custweave.operators.sizing import (
    estimate_size_bytes,
    get_shuffle_partitions,
    repartition_small_scan,
)
from custweave.sources.tables import read_responses

_SAMPLED_BYTES_PER_PARTITION = 4 << 20

# User fields stored in the profile table, in column order.
USER_SCHEMA = """
    cell string,
    dob bigint,
    email string,
    gender string,
    location struct<city: string, state: string, street: string, zip: string>,
    md5 string,
    name struct<first: string, last: string, title: string>,
    password string,
    phone string,
    picture struct<large: string, medium: string, thumbnail: string>,
    registered bigint,
    salt string,
    sha1 string,
    sha256 string,
    username string
"""


def _parse_bodies(responses: DataFrame, schema: StructType | str) -> DataFrame:
    return parse_json(
        repartition_small_scan(responses, "response_id"),
        "body",
        schema,
        name="document",
    )


def _classify_outcome() -> Column:
    return (
        when(col("body").isNull() | (col("body") == ""), "missing")
        .when(col("document").isNull(), "corrupt")
        .when(col("document.results").isNull(), "no_results")
        .when(array_size("document.results") == 0, "empty")
        .otherwise("ok")
    )


def build_user_schema(members: Collection[str] | None = None) -> StructType:
    """Return the user schema, optionally pruned to the top-level fields in `members`."""
    full_schema = StructType.fromDDL(USER_SCHEMA)
    return StructType(
        [field for field in full_schema if members is None or field.name in members]
    )


def _build_document_schema(user_schema: StructType) -> StructType:
    """Build the response body schema.

    Numeric fields are read as variants, since the service also sends dates in them and type mismatches parse slowly.
    """
    lenient = StructType(
        [
            StructField(f.name, VariantType()) if f.dataType == LongType() else f
            for f in user_schema
        ]
    )
    results = ArrayType(StructType().add("user", lenient))
    string = StringType()
    return (
        StructType()
        .add("nationality", string)
        .add("results", results)
        .add("seed", string)
        .add("version", string)
    )


def parse_responses(
    responses: DataFrame,
    keep_columns: Sequence[str] = (),
    members: Collection[str] | None = None,
) -> DataFrame:
    """Parse users and rejected responses in a single pass over the bodies.

    Split the result with `extract_users` and `extract_rejected_responses`. Catalyst does not prune nested JSON fields,
    so callers that need only some user fields should list them in `members`.
    """
    user_schema = build_user_schema(members)
    is_invalid = col("document.results").isNull()
    rejected = when(
        is_invalid, struct(*responses.columns, _classify_outcome().alias("reason"))
    ).alias("refused")
    documents = _parse_bodies(responses, _build_document_schema(user_schema)).filter(
        is_invalid | (array_size("document.results") > 0)
    )
    elements = posexplode_outer("results").alias("result_index", "result")
    results = documents.select("document.*", *keep_columns, rejected).select(
        "*", elements
    )
    user_paths = (
        ".".join(("result", "user", *path)) for path in leaf_paths(user_schema)
    )
    flat = flatten(
        results,
        [
            "refused",
            *keep_columns,
            "result_index",
            "nationality",
            *user_paths,
            "seed",
            "version",
        ],
    )
    return flat.withColumns(
        {
            f.name: variant_to_long(col(f.name))
            for f in user_schema
            if f.dataType == LongType()
        }
    )


def extract_users(parsed: DataFrame) -> DataFrame:
    """Return one flattened row per `results` element: `keep_columns`, `result_index` and the 25 profile columns."""
    return parsed.filter(col("result_index").isNotNull()).drop("refused")


def extract_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses that are not a complete JSON object with a `results` array, each with its `reason`."""
    return parsed.filter(col("result_index").isNull()).select("refused.*")


def parse_response_users(
    responses: DataFrame,
    keep_columns: Sequence[str] = (),
    members: Collection[str] | None = None,
) -> DataFrame:
    """Parse the responses and return only the users, dropping rejected responses."""
    return extract_users(parse_responses(responses, keep_columns, members))


def sample_usernames(responses: DataFrame) -> DataFrame:
    """Return usernames from a sample large enough to detect hot keys. Only the sampled responses are parsed."""
    sample_bytes = _SAMPLED_BYTES_PER_PARTITION * get_shuffle_partitions(
        responses.sparkSession
    )
    fraction = (
        min(1.0, sample_bytes / max(1, estimate_size_bytes(responses)))
        if responses.inputFiles()
        else 1.0
    )
    return parse_response_users(
        responses.sample(fraction, seed=0), members=["username"]
    ).select("username")


def with_rejection_reason(responses: DataFrame) -> DataFrame:
    """Add the `reason` that `extract_rejected_responses` would report, or null for a valid body."""
    reason = when(col("document.results").isNull(), _classify_outcome())
    return (
        _parse_bodies(responses, "results array<string>")
        .withColumn("reason", reason)
        .drop("document")
    )


def with_result_count(responses: DataFrame) -> DataFrame:
    """Add `n_results`: the length of the body's `results` array, or null if there is no such array."""
    parsed = _parse_bodies(responses, "results array<string>")
    return parsed.withColumn("n_results", array_size("document.results")).drop(
        "document"
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's envelope fields and `outcome`: `ok`, `empty`, `no_results`, `corrupt` or `missing`."""
    envelope_fields = ["nationality", "seed", "version", "error"]
    schema = ", ".join(
        ["results array<string>", *(f"{name} variant" for name in envelope_fields)]
    )
    return _parse_bodies(responses, schema).select(
        "response_id",
        "status",
        _classify_outcome().alias("outcome"),
        array_size("document.results").alias("n_results"),
        *(
            variant_to_string(col("document")[name]).alias(name)
            for name in envelope_fields
        ),
    )


def query_parse_json_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Distinguish usable responses from empty, failed and corrupt ones that yield no profiles."""
    return classify_responses(read_responses(spark, tables))


def query_explode_array(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each fetched username to its response and its index in that response's `results` array."""
    users = parse_response_users(
        read_responses(spark, tables), ["response_id"], members=["username"]
    )
    return users.select("response_id", "result_index", "seed", "username")


DOCUMENTS_SQL = """
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
FROM api_responses
"""

RESULTS_SQL = f"""
SELECT response_id, fetched_at, nationality, seed, version,
       unnest(range(len(results)))::INT AS result_index, unnest(results) AS result
FROM (SELECT response_id, fetched_at, document->>'nationality' AS nationality, document->>'seed' AS seed,
             document->>'version' AS version, json_extract(document, '$.results[*]') AS results
      FROM ({DOCUMENTS_SQL}))
"""

RESPONSE_USERS_SQL = f"""
SELECT response_id, fetched_at, result_index, nationality, u->>'cell' AS cell,
       CASE WHEN json_type(u, '$.dob') LIKE '%BIGINT' THEN try_cast(u->>'dob' AS BIGINT) END AS dob,
       u->>'email' AS email, u->>'gender' AS gender,
       u->>'$.location.city' AS city, u->>'$.location.state' AS state,
       u->>'$.location.street' AS street, u->>'$.location.zip' AS zip, u->>'md5' AS md5,
       u->>'$.name.first' AS first, u->>'$.name.last' AS last, u->>'$.name.title' AS title,
       u->>'password' AS password, u->>'phone' AS phone, u->>'$.picture.large' AS large,
       u->>'$.picture.medium' AS medium, u->>'$.picture.thumbnail' AS thumbnail,
       CASE WHEN json_type(u, '$.registered') LIKE '%BIGINT'
            THEN try_cast(u->>'registered' AS BIGINT) END AS registered,
       u->>'salt' AS salt, u->>'sha1' AS sha1, u->>'sha256' AS sha256, u->>'username' AS username, seed, version
FROM (SELECT *, json_extract(result, '$.user') AS u FROM ({RESULTS_SQL}))
"""

RESPONSE_OUTCOMES_SQL = f"""
SELECT response_id, status,
       CASE WHEN coalesce(body, '') = '' THEN 'missing' WHEN document IS NULL THEN 'corrupt'
            WHEN n_results IS NULL THEN 'no_results' WHEN n_results = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       n_results, document->>'nationality' AS nationality, document->>'seed' AS seed,
       document->>'version' AS version, document->>'error' AS error
FROM (SELECT *, CASE WHEN json_type(document, '$.results') = 'ARRAY'
                     THEN json_array_length(document, '$.results')::INT END AS n_results
      FROM ({DOCUMENTS_SQL}))
"""

USERNAME_ORIGINS_SQL = (
    f"SELECT response_id, result_index, seed, username FROM ({RESPONSE_USERS_SQL})"
)
