"""Parsing of raw transaction files in CSV or JSON Lines format, with one record per line.

Files from a table of file bodies or from a folder are first split into lines, which then go through the same parser.
A malformed line therefore never affects other lines, and its raw text remains available for quarantining.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    split,
    struct,
    when,
)

from custweave.functions.json_text import parse_json_object
from custweave.functions.times import to_utc_ntz
from custweave.operators.nested import with_column_computed_once
from custweave.operators.sizing import repartition_small_scan

TEXT_FORMATS = ("csv", "json")
RECORD_COLUMNS = ("txn_id", "username", "amount", "txn_at")

# Values are read as strings and cast afterwards to distinguish invalid values from missing ones. JSON amounts are read
# as variants to preserve full precision, whether they are sent as numbers or as strings.
TEXT_FIELDS = "txn_id string, username string, amount string, txn_at string"
CSV_SCHEMA = f"{TEXT_FIELDS}, malformed string"
CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
JSON_SCHEMA = "txn_id bigint, username string, amount variant, txn_at string"

_OPEN_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
# Spark's CSV parser implicitly closes an open quote at the end of a line, so it would accept a truncated line.
_ENDS_IN_OPEN_QUOTE = (
    rf'^(?:(?:{_OPEN_QUOTED_FIELD}"|[^",][^,]*+)?,)*+{_OPEN_QUOTED_FIELD}\z'
)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def explode_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode a table with one file per row into one row per record line, skipping unsupported file formats.

    `line_number` is 1-based and also counts the header and blank lines.
    """
    text_files = repartition_small_scan(
        files.filter(col("file_format").isin(*TEXT_FORMATS)), "object_key"
    )
    leading_blank_lines = regexp_count(regexp_extract("body", r"^\s*", 0), lit(r"\n"))
    header_index = when(col("file_format") == "csv", leading_blank_lines).otherwise(-1)
    all_lines = posexplode(split("body", r"\r?\n|\r\z")).alias("place", "line")
    lines = text_files.withColumn("header_place", header_index).select("*", all_lines)
    records = lines.filter(
        _is_non_blank(col("line")) & (col("place") != col("header_place"))
    )
    return records.select(
        "object_key",
        "file_format",
        "landed_at",
        (col("place") + 1).alias("line_number"),
        "line",
    )


def explode_body_lines(files: DataFrame) -> DataFrame:
    """Like `explode_numbered_lines`, but without `line_number`, so the columns match `read_folder_lines`."""
    return explode_numbered_lines(files).drop("line_number")


def read_folder_lines(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    """Recursively read the record lines of all files in a folder. Large files are split across tasks."""
    if file_format not in TEXT_FORMATS:
        raise ValueError(
            f"file_format must be one of {', '.join(TEXT_FORMATS)}, not {file_format!r}"
        )
    reader = spark.read.schema("line string").option("recursiveFileLookup", True)
    if file_format == "csv":
        # Disable quoting and use a delimiter that never occurs, so the reader returns whole lines but skips headers.
        lines = reader.csv(folder, header=True, quote="", sep="\uffff")
    else:
        lines = reader.text(folder)
    return lines.filter(_is_non_blank(col("line"))).select(
        col("_metadata.file_path").alias("object_key"),
        lit(file_format).alias("file_format"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("landed_at"),
        "line",
    )


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add a `fields` struct with the line's four values as strings, or null if the line is malformed."""
    line = col("line")
    is_csv = col("file_format") == "csv"
    is_truncated = line.contains('"') & line.rlike(_ENDS_IN_OPEN_QUOTE)
    parsed = struct(
        when(is_csv & ~is_truncated, from_csv(line, CSV_SCHEMA, CSV_OPTIONS)).alias(
            "csv"
        ),
        when(
            ~is_csv, parse_json_object(line, JSON_SCHEMA).cast(f"struct<{TEXT_FIELDS}>")
        ).alias("json"),
    )
    csv = when(
        col("fields.csv.malformed").isNull(), col("fields.csv").dropFields("malformed")
    )
    return with_column_computed_once(lines, "fields", parsed).withColumn(
        "fields", coalesce(csv, "fields.json")
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp to UTC, or null if invalid. A plain cast would accept a bare year and ignore offsets."""
    is_naive = text.rlike(rf"^{_DATE_PATTERN}({_TIME_PATTERN})?\z")
    has_offset = text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}(Z|[+-]\d\d(:?\d\d)?)\z")
    return when(is_naive, text.try_cast("timestamp_ntz")).when(
        has_offset, to_utc_ntz(text.try_cast("timestamp"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed record columns and `problem`, which is null for valid records. Only invalid ones retain `line`."""
    fields = col("fields")
    typed = _with_parsed_fields(lines).withColumns(
        {
            "txn_id": when(
                fields["txn_id"].rlike(r"^[+-]?\d+\z"),
                fields["txn_id"].try_cast("bigint"),
            ),
            "username": fields["username"],
            "amount": fields["amount"].try_cast("decimal(18,2)"),
            "txn_at": _parse_iso_timestamp(fields["txn_at"]),
        }
    )
    error_reason = (
        when(fields.isNull(), "malformed")
        .when(col("txn_id").isNull(), "bad_txn_id")
        .when(col("amount").isNull() & fields["amount"].isNotNull(), "bad_amount")
        .when(col("txn_at").isNull() & fields["txn_at"].isNotNull(), "bad_txn_at")
    )
    validated = typed.withColumn("problem", error_reason).drop("fields")
    return validated.withColumn("line", when(col("problem").isNotNull(), col("line")))


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(col("problem").isNull()).drop("line", "problem")


def bad_lines(records: DataFrame) -> DataFrame:
    return records.filter(col("problem").isNotNull()).select(
        "object_key", "landed_at", "problem", "line"
    )


FILE_RECORDS_SQL = r"""
WITH lines AS (
    SELECT object_key, file_format, landed_at,
           unnest(CASE file_format WHEN 'csv' THEN filled[2:] ELSE filled END) AS line
    FROM (SELECT *, [l FOR l IN regexp_split_to_array(body, '\r?\n|\r$') IF regexp_matches(l, '\S')] AS filled
          FROM transaction_files)
), fields AS (
    SELECT object_key, file_format, landed_at,
           len(cells) = 4 AND array_to_string(cells, '') = line || ',' AND NOT is_cut AS shaped,
           [nullif(CASE WHEN c[1] = '"' THEN replace(c[2:-3], '""', '"') ELSE c[:-2] END, '') FOR c IN cells] AS f
    FROM (SELECT *, regexp_extract_all(line || ',', '(?:"(?:[^"]|"")*"|[^,]*),') AS cells,
                 regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*)?,)*"([^"]|"")*') AS is_cut
          FROM lines)
    WHERE file_format = 'csv'
    UNION ALL
    SELECT object_key, file_format, landed_at, json_type(document, '$.txn_id') LIKE '%BIGINT',
           json_extract_string(document, ['txn_id', 'username', 'amount', 'txn_at'])
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS document FROM lines)
    WHERE file_format = 'json'
)
SELECT object_key, file_format, landed_at, try_cast(f[1] AS BIGINT) AS txn_id, f[2] AS username,
       try_cast(f[3] AS DECIMAL(18, 2)) AS amount, try_cast(f[4] AS TIMESTAMP) AS txn_at,
       coalesce(shaped AND regexp_full_match(f[1], '[+-]?\d+') AND (amount IS NULL) = (f[3] IS NULL)
                AND (txn_at IS NULL) = (f[4] IS NULL), false) AS good
FROM fields
"""
