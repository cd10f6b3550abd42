"""Site counts job: count each username's site visits in the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from custweave.operators.aggregates import count_by
from custweave.operators.columns import require_columns
from custweave.plans.layout import OutputFolders
from custweave.sinks.parquet import replace_parquet
from custweave.sources.tables import table_path
from custweave.sources.warehouse import Warehouse


def site_counts(visits: DataFrame) -> DataFrame:
    """Count non-null sites per username as `cnt`, including duplicates. A username with only null sites gets 0."""
    require_columns(visits, ["username", "site"], "the visits table")
    return count_by(visits, ["username"], "site", "cnt")


def publish_site_counts(visits: DataFrame, folders: OutputFolders) -> DataFrame:
    """Overwrite the site counts folder and return its contents."""
    return replace_parquet(site_counts(visits), folders.site_counts)


def query_job_site_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Run the site counts job on the Parquet export of the visits table."""
    settings = {
        "WAREHOUSE_FORMAT": "parquet",
        "WAREHOUSE_URL": table_path(tables, "site_visits"),
    }
    return publish_site_counts(
        Warehouse.from_env(settings).read(spark), OutputFolders.fresh(spark)
    )


SITE_COUNTS_SQL = (
    "SELECT username, count(site) AS cnt FROM site_visits GROUP BY username"
)
