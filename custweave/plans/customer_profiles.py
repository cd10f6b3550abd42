"""Customer profiles job: flatten the profile service's nested responses into a 25-column table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from custweave.operators.columns import require_columns
from custweave.plans.layout import OutputFolders
from custweave.sinks.parquet import replace_parquet, set_aside
from custweave.sinks.scratch import cached
from custweave.sources.responses import (
    RESPONSE_USERS_SQL,
    parse_responses,
    extract_rejected_responses,
    extract_users,
)
from custweave.sources.tables import read_responses


def _validate_and_parse(responses: DataFrame) -> DataFrame:
    return parse_responses(
        require_columns(responses, ["response_id", "body"], "the responses table")
    )


def customer_profiles(responses: DataFrame) -> DataFrame:
    """Return one profile per element of each response's `results`, including null elements and duplicates."""
    return extract_users(_validate_and_parse(responses)).drop("result_index")


def publish_customer_profiles(
    responses: DataFrame, folders: OutputFolders
) -> DataFrame:
    """Overwrite the profiles folder and return its contents. Responses with no `results` array are quarantined first."""
    with cached(_validate_and_parse(responses)) as parsed:
        write_quarantine = partial(
            set_aside,
            extract_rejected_responses(parsed),
            folders.quarantine("responses"),
            "responses are unusable",
        )
        return replace_parquet(
            extract_users(parsed).drop("result_index"),
            folders.profiles,
            write_quarantine,
        )


def query_job_customer_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Run the customer profiles job on the landed responses."""
    return publish_customer_profiles(
        read_responses(spark, tables), OutputFolders.fresh(spark)
    )


CUSTOMER_PROFILES_SQL = f"SELECT * EXCLUDE (response_id, fetched_at, result_index) FROM ({RESPONSE_USERS_SQL})"
