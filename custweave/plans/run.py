"""Pipeline orchestration: run the three source jobs concurrently, then the enrichment job."""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from custweave.concurrency import run_concurrently
from custweave.functions.times import timestamp_literal
from custweave.plans.amount_totals import (
    AMOUNT_TOTALS_SQL,
    amount_totals,
    publish_amount_totals,
)
from custweave.plans.customer_profiles import (
    CUSTOMER_PROFILES_SQL,
    customer_profiles,
    publish_customer_profiles,
)
from custweave.plans.enrichment import JOIN_KEY_SQL, enrich_customers, publish_customers
from custweave.plans.layout import OutputFolders
from custweave.plans.site_counts import publish_site_counts, site_counts
from custweave.sinks.folders import (
    exists,
    is_complete,
    require_safe_path_segment,
    write_note,
)
from custweave.sources.responses import sample_usernames
from custweave.sources.tables import (
    read_responses,
    read_staged,
    read_transactions,
    read_visits,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sources:
    """Lazy readers for the three inputs. Each is called inside its own job, so a source outage fails only that job."""

    visits: Callable[[], DataFrame]
    responses: Callable[[], DataFrame]
    transactions: Callable[[], DataFrame]

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: str) -> "Sources":
        return cls(
            *(
                partial(reader, spark, tables)
                for reader in (read_visits, read_responses, read_transactions)
            )
        )

    def as_of(self, cutoff: datetime) -> "Sources":
        """Return the same sources filtered to rows that arrived at or before `cutoff`."""
        return Sources(
            visits=lambda: self.visits().filter(
                col("loaded_at") <= timestamp_literal(cutoff)
            ),
            responses=lambda: self.responses().filter(
                col("fetched_at") <= timestamp_literal(cutoff)
            ),
            transactions=lambda: self.transactions().filter(
                col("landed_at") <= timestamp_literal(cutoff)
            ),
        )


@dataclass(frozen=True)
class JobOutcome:
    """Result of a job. `status` is `succeeded`, `failed`, or `reused` if an earlier attempt of the run completed it."""

    job: str
    folder: str
    status: str
    error: Exception | None = field(default=None, repr=False)

    @property
    def cause(self) -> str | None:
        """The Spark error condition or exception type. The message is omitted as it may leak data or connection settings."""
        if self.error is None:
            return None
        condition = (
            self.error.getCondition()
            if isinstance(self.error, PySparkException)
            else None
        )
        return condition or type(self.error).__name__


@dataclass(frozen=True)
class RunReport:
    """Job outcomes for a run. `stale_folders` lists inputs to the final table that were written by an earlier run."""

    run_id: str
    outcomes: list[JobOutcome]
    stale_folders: list[str]

    @property
    def failures(self) -> list[JobOutcome]:
        return [outcome for outcome in self.outcomes if outcome.status == "failed"]

    def to_json(self) -> str:
        jobs = {
            outcome.job: {
                "status": outcome.status,
                "folder": outcome.folder,
                "cause": outcome.cause,
            }
            for outcome in self.outcomes
        }
        return json.dumps(
            {"run_id": self.run_id, "jobs": jobs, "stale_folders": self.stale_folders},
            indent=2,
        )


class RunFailedError(RuntimeError):
    """Raised when a run does not publish the final table."""

    def __init__(self, report: RunReport):
        causes = ", ".join(
            f"{failure.job} ({failure.cause})" for failure in report.failures
        )
        super().__init__(f"run {report.run_id} failed in {causes}")
        self.report = report


def _try_write_run_marker(spark: SparkSession, marker_path: str) -> None:
    """Write the run marker on a best-effort basis. Without it the output is still valid, but a restart reruns the job."""
    try:
        write_note(spark, marker_path)
    except Py4JError:
        log.warning("%s could not be written", marker_path)


def _run_job(
    spark: SparkSession,
    run_id: str,
    job: str,
    folder: str,
    publish: Callable[[], DataFrame],
    reusable: bool = True,
) -> JobOutcome:
    """Publish a folder and write a run marker inside it, so that overwriting the folder also removes the marker."""
    marker_path = f"{folder}/_RUN_{run_id}"
    try:
        if reusable and exists(spark, marker_path) and is_complete(spark, folder):
            outcome = JobOutcome(job, folder, "reused")
        else:
            publish()
            _try_write_run_marker(spark, marker_path)
            outcome = JobOutcome(job, folder, "succeeded")
        log.info("run %s: job %s %s", run_id, job, outcome.status)
    except Exception as error:
        outcome = JobOutcome(job, folder, "failed", error)
        log.error("run %s: job %s failed with %s", run_id, job, outcome.cause)
    return outcome


def run_all(
    spark: SparkSession,
    sources: Sources,
    folders: OutputFolders,
    run_id: str | None = None,
    continue_on_failure: bool = False,
    keep_counts: bool = False,
    on_overflow: str = "null",
) -> RunReport:
    """Run all four jobs, overwriting their output folders, and write a run report to the reports folder.

    To resume an interrupted run, call again with its `run_id`: completed source jobs are skipped, the others are
    rerun, and the enrichment job joins only complete folders.

    A failed job leaves its previous output unchanged. With `continue_on_failure` the enrichment job uses that output,
    and the report lists it as stale. `RunFailedError` is raised whenever the final table was not published.
    `on_overflow` is the `cast_sums_to_int` policy for totals that overflow 32 bits.
    """
    run_id = require_safe_path_segment(run_id or uuid.uuid4().hex, "a run id")
    log.info("run %s: starting", run_id)
    source_jobs = [
        (
            "site_counts",
            folders.site_counts,
            lambda: publish_site_counts(sources.visits(), folders),
        ),
        (
            "customer_profiles",
            folders.profiles,
            lambda: publish_customer_profiles(sources.responses(), folders),
        ),
        (
            "amount_totals",
            folders.amount_totals,
            lambda: publish_amount_totals(sources.transactions(), folders, on_overflow),
        ),
    ]
    outcomes = run_concurrently(
        spark, *(partial(_run_job, spark, run_id, *job) for job in source_jobs)
    )
    failed_folders = [
        outcome.folder for outcome in outcomes if outcome.status == "failed"
    ]

    published = False
    if continue_on_failure or not failed_folders:
        publish = partial(publish_customers, spark, folders, keep_counts=keep_counts)
        outcomes.append(
            _run_job(
                spark,
                run_id,
                "customer_enrichment",
                folders.customers,
                publish,
                reusable=False,
            )
        )
        published = outcomes[-1].status == "succeeded"

    report = RunReport(run_id, outcomes, failed_folders if published else [])
    write_note(spark, folders.report(f"run-{run_id}.json"), report.to_json())
    for folder in report.stale_folders:
        log.warning(
            "run %s: the final table was built on the stale folder %s", run_id, folder
        )
    if not published:
        raise RunFailedError(report) from report.failures[0].error
    return report


def build_customers_from_sources(
    visits: DataFrame, responses: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build the final table as a single plan, without staging, quarantine or report output.

    If the totals are too large to broadcast, a sample of the responses is parsed eagerly to detect hot usernames.
    """
    counts = site_counts(visits)
    totals = amount_totals(transactions)
    return enrich_customers(
        customer_profiles(responses), counts, totals, like=sample_usernames(responses)
    )


def query_job_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """Run all four jobs, from the three raw sources to the final customer table."""
    folders = OutputFolders.fresh(spark)
    run_all(spark, Sources.from_tables(spark, tables), folders)
    return read_staged(spark, folders.customers)


def query_customers_unstaged(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the final customer table directly from the three raw sources, without writing any output."""
    sources = Sources.from_tables(spark, tables)
    return build_customers_from_sources(
        sources.visits(), sources.responses(), sources.transactions()
    )


FINAL_CUSTOMERS_SQL = f"""
SELECT * FROM (SELECT {JOIN_KEY_SQL} AS username, * EXCLUDE (username) FROM ({CUSTOMER_PROFILES_SQL}))
LEFT JOIN ({AMOUNT_TOTALS_SQL}) USING (username)
"""
