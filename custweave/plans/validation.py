"""Validate a run's four output folders against its sources before the intermediate outputs are dropped."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, explode, lit

from custweave.operators.aggregates import count_rows, union_by_name
from custweave.plans import layout
from custweave.plans.amount_totals import AMOUNT_TOTALS_SQL
from custweave.plans.customer_profiles import CUSTOMER_PROFILES_SQL, customer_profiles
from custweave.plans.layout import OutputFolders
from custweave.plans.run import FINAL_CUSTOMERS_SQL, Sources, run_all
from custweave.plans.site_counts import SITE_COUNTS_SQL
from custweave.sinks.parquet import replace_parquet, require_job_output, archive_folder
from custweave.sinks.scratch import ScratchFolder
from custweave.sources.responses import with_result_count
from custweave.sources.tables import IncompleteFolderError, read_staged

log = logging.getLogger(__name__)


class ValidationError(RuntimeError):
    """Raised when an output folder is missing or has an unexpected schema or row count."""


def _read_with_schema_check(
    spark: SparkSession, folder: str, *allowed_schemas: list[tuple[str, str]]
) -> DataFrame:
    try:
        df = read_staged(spark, folder)
    except IncompleteFolderError as error:
        raise ValidationError(str(error)) from error
    if df.dtypes not in allowed_schemas:
        raise ValidationError(
            f"{folder} has the columns {df.dtypes}, not {allowed_schemas[0]}"
        )
    return df


def _compute_output_metrics(
    spark: SparkSession, folders: OutputFolders, profile_columns: list[tuple[str, str]]
) -> DataFrame:
    username = ("username", "string")
    count = ("cnt", "bigint")
    total = ("total", "int")
    base_columns = [
        username,
        *(column for column in profile_columns if column != username),
    ]
    outputs = [
        (layout.SITE_COUNTS, folders.site_counts, col("cnt"), [username, count]),
        (layout.AMOUNT_TOTALS, folders.amount_totals, col("total"), [username, total]),
        (layout.PROFILES, folders.profiles, lit(None), profile_columns),
        (
            layout.CUSTOMERS,
            folders.customers,
            col("total"),
            [*base_columns, total],
            [*base_columns, count, total],
        ),
    ]
    output_dfs = [
        _read_with_schema_check(spark, path, *schemas).select(
            lit(name).alias("folder"), "username", value.alias("value")
        )
        for name, path, value, *schemas in outputs
    ]
    return (
        union_by_name(*output_dfs)
        .groupBy("folder")
        .agg(
            count_rows().alias("n_rows"),
            count_if(col("username").isNull()).alias("null_usernames"),
            count_distinct("username").alias("distinct_usernames"),
            F.sum("value").alias("value_sum"),
        )
    )


def _compute_expected_row_counts(
    visits: DataFrame, responses: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each folder's expected row count, independently of the jobs' own aggregations and joins."""

    def label_count(count_df: DataFrame, *folder_names: str) -> DataFrame:
        return count_df.toDF("implied_rows").withColumn(
            "folder", explode(lit(list(folder_names)))
        )

    return union_by_name(
        label_count(
            visits.select("username").distinct().agg(count_rows()), layout.SITE_COUNTS
        ),
        label_count(
            transactions.select("username").distinct().agg(count_rows()),
            layout.AMOUNT_TOTALS,
        ),
        label_count(
            with_result_count(responses).agg(F.sum("n_results")),
            layout.PROFILES,
            layout.CUSTOMERS,
        ),
    )


def validate_outputs(
    spark: SparkSession, sources: Sources, folders: OutputFolders
) -> DataFrame:
    """Validate the four output folders, then write and return a report with one row per folder.

    Raises `ValidationError` for a missing folder, a schema mismatch or a row count mismatch.
    """
    responses = sources.responses()
    output_metrics = _compute_output_metrics(
        spark, folders, customer_profiles(responses).dtypes
    )
    comparison_df = (
        _compute_expected_row_counts(
            sources.visits(), responses, sources.transactions()
        )
        .join(output_metrics, "folder", "left")
        .fillna(0, ["implied_rows", "n_rows", "null_usernames", "distinct_usernames"])
        .withColumn("valid", col("n_rows") == col("implied_rows"))
    )
    report = replace_parquet(comparison_df, folders.report("validation"))
    errors = [
        f"{row.folder} has {row.n_rows} rows, but the sources imply {row.implied_rows}"
        for row in report.filter(~col("valid")).collect()
    ]
    if errors:
        raise ValidationError("; ".join(errors))
    return report.drop("implied_rows")


def archive_intermediates(spark: SparkSession, root: str) -> None:
    """Archive the three intermediate folders under `root` as previous versions, as a replacement would."""
    folders = OutputFolders(root)
    intermediates = folders.site_counts, folders.amount_totals, folders.profiles
    for folder in intermediates:
        require_job_output(spark, folder)
    for folder in intermediates:
        archive_folder(spark, folder)


def run_and_validate(
    spark: SparkSession,
    sources: Sources,
    root: str,
    drop_intermediates: bool = False,
    keep_counts: bool = False,
    on_overflow: str = "null",
) -> DataFrame:
    """Run all jobs, validate their outputs under `root` and return the validation report.

    With `drop_intermediates`, the three intermediate outputs are written to a new scratch folder and deleted once all
    four outputs pass validation. Intermediates left in `root` by a previous run are then archived, so that no later job
    joins stale data. On failure, everything is kept for inspection.
    """
    staging = ScratchFolder(spark, "intermediates") if drop_intermediates else None
    folders = OutputFolders(root, staging.path if staging else None)
    run_all(spark, sources, folders, keep_counts=keep_counts, on_overflow=on_overflow)
    report = validate_outputs(spark, sources, folders)
    if staging:
        archive_intermediates(spark, root)
        staging.remove()
        log.info(
            "all folders are valid; deleted the intermediate ones in %s", staging.path
        )
    return report


def query_job_validate_outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Run all four jobs and validate each output folder against the sources."""
    return run_and_validate(
        spark, Sources.from_tables(spark, tables), OutputFolders.fresh(spark).root
    )


OUTPUT_FIGURES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{folder}' AS folder, count(*) AS n_rows, count(*) - count(username) AS null_usernames,
           count(DISTINCT username) AS distinct_usernames, sum({value})::BIGINT AS value_sum, true AS valid
    FROM ({subquery})
    """
    for folder, value, subquery in [
        (layout.SITE_COUNTS, "cnt", SITE_COUNTS_SQL),
        (layout.AMOUNT_TOTALS, "total", AMOUNT_TOTALS_SQL),
        (layout.PROFILES, "NULL::INT", CUSTOMER_PROFILES_SQL),
        (layout.CUSTOMERS, "total", FINAL_CUSTOMERS_SQL),
    ]
)
