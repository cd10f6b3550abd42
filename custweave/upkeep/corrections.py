"""Totals computed from raw files, with invalid lines quarantined until their senders submit corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from custweave.functions.numbers import MONEY_SUM_TYPE, to_int
from custweave.functions.times import timestamp_literal
from custweave.operators.aggregates import union_by_name
from custweave.operators.joins import join_lookup
from custweave.sinks.batches import BatchTable
from custweave.sinks.parquet import overwrite_parquet
from custweave.sinks.scratch import allocate_scratch_path, temporary_table
from custweave.sources.tables import read_parquet, read_transaction_files, table_path
from custweave.sources.transaction_files import (
    filter_valid_records,
    explode_numbered_lines,
    parse_lines,
)

TOTALS_SCHEMA = f"username string, n_records bigint, n_replayed bigint, exact_sum {MONEY_SUM_TYPE}, total int"
QUARANTINE_SCHEMA = "object_key string, line_number int, file_format string, problem string, line string"
_LINE_KEY_COLUMNS = ["object_key", "line_number"]


class CorrectableTotals:
    """Totals per username, with a quarantine table for the invalid lines excluded from them.

    Each change writes a new version of both tables. The totals are written last and commit the version once complete,
    so after a failure every line is still either counted or quarantined.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._totals = BatchTable(spark, f"{path}/totals", TOTALS_SCHEMA)
        self._quarantine = BatchTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def read(self) -> DataFrame:
        return self._totals.read_newest()

    def quarantined(self) -> DataFrame:
        version = self._totals.newest()
        return self._quarantine.read([] if version is None else [version])

    def load(self, files: DataFrame) -> None:
        """Run the initial load from a table of raw files. A second load raises an error to prevent double counting."""
        if self._totals.newest() is not None:
            raise FileExistsError(f"{self._totals.path} is loaded already")
        with temporary_table(parse_lines(explode_numbered_lines(files))) as records:
            invalid_records = records.filter(col("problem").isNotNull()).select(
                *self.quarantined().columns
            )
            self._commit(filter_valid_records(records), invalid_records, replayed=False)

    def replay(self, corrections: DataFrame) -> None:
        """Add each quarantined line's earliest valid single-record correction to the totals, and release the line.

        Corrections have `correction_id`, `object_key`, `line_number`, `new_line` and `submitted_at`. Those that match no
        quarantined line are ignored, so replaying is idempotent.
        """
        quarantined = self.quarantined()
        submission_order = struct("submitted_at", "correction_id").alias("turn")
        candidates = corrections.select(
            *_LINE_KEY_COLUMNS, col("new_line").alias("line"), submission_order
        )
        single_lines = candidates.filter(~col("line").rlike(r"[\r\n]"))
        records = parse_lines(
            join_lookup(
                single_lines,
                quarantined.select(*_LINE_KEY_COLUMNS, "file_format"),
                _LINE_KEY_COLUMNS,
                "inner",
            )
        )
        earliest_record = min_by(struct("username", "amount"), "turn").alias("record")
        earliest_corrections = (
            filter_valid_records(records)
            .groupBy(*_LINE_KEY_COLUMNS)
            .agg(earliest_record)
        )
        with temporary_table(
            earliest_corrections.select(*_LINE_KEY_COLUMNS, "record.*")
        ) as corrected_records:
            if not corrected_records.isEmpty():
                self._commit(
                    corrected_records,
                    quarantined.join(corrected_records, _LINE_KEY_COLUMNS, "left_anti"),
                    replayed=True,
                )

    def _commit(
        self, records: DataFrame, quarantined: DataFrame, replayed: bool
    ) -> None:
        version = (self._totals.newest() or 0) + 1
        exact_sum = F.sum("exact_sum").cast(MONEY_SUM_TYPE)
        increments = records.select("username", lit(1), lit(int(replayed)), "amount")
        partial_totals = union_by_name(
            self.read(),
            increments.toDF("username", "n_records", "n_replayed", "exact_sum"),
        )
        count_exprs = (F.sum(name).alias(name) for name in ("n_records", "n_replayed"))
        totals = partial_totals.groupBy("username").agg(
            *count_exprs, exact_sum.alias("exact_sum"), to_int(exact_sum).alias("total")
        )
        overwrite_parquet(quarantined, self._quarantine.folder(version))
        self._totals.write(totals, version)


def query_replay_quarantine(
    spark: SparkSession, tables: str, first_replay: date = date(2024, 6, 1)
) -> DataFrame:
    """Compute totals from the raw files, replay the corrections submitted before `first_replay`, then replay them all."""
    corrections = read_parquet(spark, table_path(tables, "line_corrections"))
    totals = CorrectableTotals(spark, allocate_scratch_path(spark, "output"))
    totals.load(read_transaction_files(spark, tables))
    totals.replay(
        corrections.filter(col("submitted_at") < timestamp_literal(first_replay))
    )
    totals.replay(corrections)
    return totals.read()
