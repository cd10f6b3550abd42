"""Retry profile service requests that failed or returned a corrupt response."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from custweave.operators.aggregates import latest_by, union_by_name
from custweave.operators.joins import join_lookup
from custweave.sinks.parquet import resolve_current_version, replace_parquet, set_aside
from custweave.sinks.scratch import cached, temporary_table
from custweave.sources.http import FetchPolicy, fetch_urls
from custweave.sources.responses import with_result_count
from custweave.sources.tables import read_parquet

_REPLACED_COLUMNS = ("fetched_at", "status", "body", "error")


def retry_failed_fetches(
    spark: SparkSession,
    responses_path: str,
    failures_path: str,
    policy: FetchPolicy = FetchPolicy(),
    max_attempts: int = 3,
    address: Callable[[Column, int], Column] = lambda url, attempt: url,
) -> DataFrame:
    """Refetch the invalid responses in `responses_path`, replace those that recover, and return the updated table.

    A body is valid if it is a complete JSON object with a `results` array. Each distinct URL with an invalid body is
    retried until it returns a valid one, up to `max_attempts` times. URLs that still fail are written to
    `failures_path`. `address` maps a URL and a 1-based attempt number to the URL to request, such as a mirror. Every
    row gets an `outcome` (`kept`, `recovered` or `failed`), its `n_attempts` and its body's `n_results`.
    """
    if max_attempts < 1:
        raise ValueError("at least one attempt is needed")
    is_invalid = col("n_results").isNull()
    no_retry_policy = replace(policy, retries=0)
    with ExitStack() as stack:
        stored_df = read_parquet(
            spark,
            resolve_current_version(spark, responses_path),
            ["response_id", "url", "body"],
        )
        landed_df = stack.enter_context(cached(with_result_count(stored_df)))
        pending_df, attempt_dfs = (
            landed_df.filter(is_invalid)
            .groupBy("url")
            .agg(F.min("response_id").alias("response_id")),
            [],
        )
        for attempt in range(1, max_attempts + 1):
            target_url = address(col("url"), attempt).alias("url")
            requests_df = pending_df.select(
                "response_id", col("url").alias("asked"), target_url
            )
            # Materialize the responses before anything reads them, so each URL is requested only once per attempt.
            fetched_df = stack.enter_context(
                temporary_table(fetch_urls(requests_df, no_retry_policy))
            )
            attempt_df = with_result_count(fetched_df).withColumns(
                {"url": col("asked"), "attempts": lit(attempt)}
            )
            attempt_dfs.append(stack.enter_context(cached(attempt_df)))
            if (pending_df := attempt_dfs[-1].filter(is_invalid)).isEmpty():
                break

        latest_df = latest_by(union_by_name(*attempt_dfs), ["url"], ["attempts"])
        failures_df = latest_df.filter(is_invalid).select(
            "url", "attempts", "status", "error"
        )
        lookup_df = latest_df.select(
            col("url").alias("_asked"), struct(*latest_df.columns).alias("_answer")
        )
        joined_df = join_lookup(
            landed_df.withColumn("_asked", when(is_invalid, col("url"))),
            lookup_df,
            ["_asked"],
        )
        response = col("_answer")
        is_recovered = response["n_results"].isNotNull()
        update_columns = [
            name
            for name in (*_REPLACED_COLUMNS, "n_results")
            if name in landed_df.columns
        ]
        merged_df = joined_df.withColumns(
            {
                **{
                    name: when(is_recovered, response[name]).otherwise(col(name))
                    for name in update_columns
                },
                "outcome": when(is_recovered, "recovered")
                .when(is_invalid, "failed")
                .otherwise("kept"),
                "n_attempts": coalesce(response["attempts"], lit(0)),
            }
        )
        write_failures = partial(
            set_aside, failures_df, failures_path, "URLs still fail"
        )
        return replace_parquet(
            merged_df.drop("_asked", "_answer"), responses_path, write_failures
        )
