"""Output folder layout for the batch jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from custweave.sinks.scratch import allocate_scratch_path

# Downstream consumers depend on these folder names.
SITE_COUNTS = "sitecount"
AMOUNT_TOTALS = "total_amount_data"
PROFILES = "customer_api"
CUSTOMERS = "finalcustomer"


@dataclass(frozen=True)
class OutputFolders:
    """Output paths under `root`. The three intermediate outputs go under `staging_root` if it is set."""

    root: str
    staging_root: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession) -> "OutputFolders":
        """Return folders under a new scratch path, for runs whose output is temporary."""
        return cls(allocate_scratch_path(spark, "output"))

    @property
    def site_counts(self) -> str:
        return f"{self.staging_root or self.root}/{SITE_COUNTS}"

    @property
    def amount_totals(self) -> str:
        return f"{self.staging_root or self.root}/{AMOUNT_TOTALS}"

    @property
    def profiles(self) -> str:
        return f"{self.staging_root or self.root}/{PROFILES}"

    @property
    def customers(self) -> str:
        return f"{self.root}/{CUSTOMERS}"

    @property
    def responses(self) -> str:
        """Landing path for responses that the run fetches itself."""
        return f"{self.root}/responses"

    @property
    def typed_responses(self) -> str:
        return f"{self.root}/typed_responses"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"
