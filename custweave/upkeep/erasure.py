"""Apply right-to-be-forgotten requests to stored tables, raw copies and quarantines.

A customer's key is the username with digits removed. A parseable record is erased if its username matches an erasure
key. An unparseable record, such as a truncated response, is erased if its text contains a key after decoding `\\u`
escapes and removing digits. Usernames are never logged and never appear in a query plan.

Each store is replaced in full, so an interrupted run loses no data and a rerun completes the erasure. The superseded
version still contains the erased records. The library does not delete files from earlier runs:
`find_stale_version_folders` lists the folders that the storage owner must delete to complete an erasure.
"""

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    split,
    transform,
    when,
    xxhash64,
)

from custweave.concurrency import run_concurrently
from custweave.functions.keys import strip_digits
from custweave.operators.joins import join_lookup
from custweave.plans.layout import (
    AMOUNT_TOTALS,
    CUSTOMERS,
    PROFILES,
    SITE_COUNTS,
    OutputFolders,
)
from custweave.plans.run import Sources, run_all
from custweave.sinks.folders import list_entry_names
from custweave.sinks.parquet import (
    resolve_current_version,
    replace_parquet,
    get_versions_folder,
)
from custweave.sinks.scratch import ScratchFolder, temporary_table
from custweave.sources.responses import parse_responses, with_result_count
from custweave.sources.tables import (
    read_profiles,
    read_responses,
    read_transaction_files,
    table_path,
)
from custweave.sources.transaction_files import (
    bad_lines,
    explode_body_lines,
    explode_numbered_lines,
    parse_lines,
)
from custweave.upkeep.profiles import build_address_history
from custweave.workers import register_pickle_by_value, use_small_batches

register_pickle_by_value(__name__)

# Every task builds an Aho-Corasick automaton to search raw text for keys. Larger key sets are split over several passes.
MAX_KEY_BYTES = 8 << 20
_UNICODE_ESCAPE_PATTERN = re.compile(r"(?:\\u[0-9a-fA-F]{4})+")
_JSON_SEPARATOR_PATTERN = re.compile(r"[\s,:]*")


def _build_automaton(keys: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for key in keys:
        automaton.add_word(key)
    automaton.make_automaton()
    return automaton


def _normalize_raw_text(raw_text: pa.StringScalar) -> str:
    return re.sub(
        "[0-9]+",
        "",
        _UNICODE_ESCAPE_PATTERN.sub(
            lambda match: json.loads(f'"{match[0]}"'), raw_text.as_py()
        ),
    )


class _ErasureKeys:
    """A subset of the erasure keys, held as `table` (column `_key`) for joins and broadcast for raw text search."""

    def __init__(self, table: DataFrame):
        self.table = table
        self._listed = table.sparkSession.sparkContext.broadcast(
            [key for (key,) in table.collect()]
        )

    def occur_in(self, text: Column) -> Column:
        broadcast_keys = self._listed

        def contains_any_key(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = None
            for texts in batches:
                if automaton is None and texts.null_count < len(texts):
                    automaton = _build_automaton(broadcast_keys.value)
                match_flags = (
                    raw_text.is_valid
                    and len(automaton) > 0
                    and any(automaton.iter(_normalize_raw_text(raw_text)))
                    for raw_text in texts
                )
                yield pa.array(match_flags, pa.bool_())

        return arrow_udf(contains_any_key, "boolean")(text)

    def select_erased(self, records: DataFrame, raw_text: Column) -> DataFrame:
        """Return the records whose `username` matches an erasure key or whose raw text contains one."""
        key_lookup = self.table.withColumn("_listed", lit(True))
        joined = join_lookup(
            records.withColumn("_key", strip_digits("username")), key_lookup, ["_key"]
        )
        return joined.filter(col("_listed").isNotNull() | self.occur_in(raw_text))


def _iter_json_values(body: str, start: int) -> Iterator[tuple[object, int, int]]:
    """Yield `(value, start, end)` for each element of the JSON array, or each key and value of the object, at `start`."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    end = start + 1
    while body[start := _JSON_SEPARATOR_PATTERN.match(body, end).end()] not in "]}":
        value, end = decoder.raw_decode(body, start)
        yield value, start, end


def _remove_result_elements(body: str, places: list[int]) -> str:
    """Remove the `results` elements at the given indices from a valid response, keeping all other values verbatim."""
    members = list(_iter_json_values(body, body.index("{")))
    erased_indices = set(places)
    start, end = {
        name: span for (name, *_), (_, *span) in zip(members[::2], members[1::2])
    }["results"]
    retained_elements = (
        body[value_start:value_end]
        for index, (_, value_start, value_end) in enumerate(
            _iter_json_values(body, start)
        )
        if index not in erased_indices
    )
    return f"{body[:start]}[{','.join(retained_elements)}]{body[end:]}"


def _cut_bodies(bodies: pa.Array, places: pa.Array) -> pa.Array:
    """Remove the `results` elements at the given indices from each response body.

    Bodies are decoded one at a time and only when they need editing, as a Python string can take four times the memory.
    """

    def redact_body(
        body: pa.StringScalar, erased_indices: list[int] | None
    ) -> bytes | pa.StringScalar:
        return (
            _remove_result_elements(body.as_py(), erased_indices).encode()
            if erased_indices
            else body
        )

    return pa.array(
        map(redact_body, bodies.cast(pa.string()), places.to_pylist()), pa.string()
    )


@dataclass(frozen=True)
class RowStore:
    """A Parquet folder in which each record is a row with a `username` column."""

    folder: str

    def count(self, stored_df: DataFrame) -> int:
        return stored_df.count()

    def erase(self, stored_df: DataFrame, keys: _ErasureKeys) -> None:
        retained_df = join_lookup(
            stored_df.withColumn("_key", strip_digits("username")),
            keys.table,
            ["_key"],
            "left_anti",
        )
        self._replace_if_fewer(stored_df, retained_df.drop("_key"))

    def _replace_if_fewer(self, stored_df: DataFrame, retained_df: DataFrame) -> None:
        if retained_df.count() < stored_df.count():
            replace_parquet(retained_df, self.folder)


class QuarantineStore(RowStore):
    """A folder of unparseable responses or lines, with their raw text in `body` or `line`."""

    def erase(self, stored_df: DataFrame, keys: _ErasureKeys) -> None:
        text = col("body" if "body" in stored_df.columns else "line")
        self._replace_if_fewer(stored_df, stored_df.filter(~keys.occur_in(text)))


class ResponseStore(RowStore):
    """A folder of raw API responses. Each element of `results` is one record, as is each invalid body."""

    def count(self, stored_df: DataFrame) -> int:
        return (
            with_result_count(stored_df)
            .agg(F.sum(coalesce("n_results", lit(1))))
            .first()[0]
            or 0
        )

    def erase(self, stored_df: DataFrame, keys: _ErasureKeys) -> None:
        parsed_df = parse_responses(stored_df, ["response_id"], ["username"])
        with temporary_table(
            parsed_df.select("response_id", "result_index", "username", "refused.body")
        ) as records:
            matches_by_response = keys.select_erased(records, col("body")).groupBy(
                "response_id"
            )
            with temporary_table(
                matches_by_response.agg(collect_list("result_index").alias("_places"))
            ) as erased_indices:
                if not erased_indices.isEmpty():
                    # A matching invalid body has an empty index list, so its whole row is dropped.
                    retained_df = join_lookup(
                        stored_df, erased_indices, ["response_id"]
                    ).filter(~array_size("_places").eqNullSafe(0))
                    redacted_df = retained_df.withColumn(
                        "body", arrow_udf(_cut_bodies, "string")("body", "_places")
                    )
                    replace_parquet(redacted_df.select(*stored_df.columns), self.folder)


class RawFileStore(RowStore):
    """A folder with one row per raw transaction file. Erased records become blank lines to preserve line numbers."""

    def count(self, stored_df: DataFrame) -> int:
        return explode_body_lines(stored_df).count()

    def erase(self, stored_df: DataFrame, keys: _ErasureKeys) -> None:
        def blank_if_erased(line: Column, index: Column) -> Column:
            return when(
                array_contains("_places", index + 1), regexp_extract(line, r"\r?\n", 0)
            ).otherwise(line)

        parsed_df = parse_lines(explode_numbered_lines(stored_df))
        with temporary_table(
            parsed_df.select("object_key", "line_number", "username", "line")
        ) as records:
            matches_by_file = keys.select_erased(records, col("line")).groupBy(
                "object_key"
            )
            with temporary_table(
                matches_by_file.agg(collect_list("line_number").alias("_places"))
            ) as erased_line_numbers:
                if not erased_line_numbers.isEmpty():
                    redacted_body = array_join(
                        transform(split("body", r"(?<=\n)"), blank_if_erased), ""
                    )
                    body = when(col("_places").isNull(), col("body")).otherwise(
                        redacted_body
                    )
                    redacted_df = join_lookup(
                        stored_df, erased_line_numbers, ["object_key"]
                    ).withColumn("body", body)
                    replace_parquet(redacted_df.select(*stored_df.columns), self.folder)


STORE_KINDS = {
    "rows": RowStore,
    "quarantine": QuarantineStore,
    "responses": ResponseStore,
    "files": RawFileStore,
}


def forget_customers(
    requests: DataFrame,
    stores: Mapping[str, RowStore],
    max_key_bytes: int = MAX_KEY_BYTES,
) -> DataFrame:
    """Erase the customers in the `username` column of `requests`; return `store_name`, `n_before` and `n_after` per store.

    Stores with no matching records are not rewritten.
    """
    spark = requests.sparkSession

    def for_each_store(action) -> list:
        def apply_to_current_version(store: RowStore):
            return action(
                store, spark.read.parquet(resolve_current_version(spark, store.folder))
            )

        return run_concurrently(
            spark,
            *(partial(apply_to_current_version, store) for store in stores.values()),
        )

    counts_before = for_each_store(lambda store, stored_df: store.count(stored_df))
    requested_keys = (
        requests.select(strip_digits("username").alias("_key"))
        .filter(col("_key") != "")
        .distinct()
    )
    with temporary_table(requested_keys) as all_keys, use_small_batches(spark):
        n_passes = -(
            -(all_keys.agg(F.sum(octet_length("_key"))).first()[0] or 0)
            // max_key_bytes
        )
        for pass_index in range(n_passes):
            keys = _ErasureKeys(
                all_keys.filter(pmod(xxhash64("_key"), lit(n_passes)) == pass_index)
            )
            for_each_store(
                lambda store, stored_df, keys=keys: store.erase(stored_df, keys)
            )
    counts_after = for_each_store(lambda store, stored_df: store.count(stored_df))
    return spark.createDataFrame(
        pa.table(
            {
                "store_name": list(stores),
                "n_before": counts_before,
                "n_after": counts_after,
            }
        )
    )


def find_stale_version_folders(
    spark: SparkSession, stores: Mapping[str, RowStore]
) -> list[str]:
    """Return the stores' superseded and incomplete version folders, which may still contain erased records."""
    folders = [get_versions_folder(spark, store.folder) for store in stores.values()]
    current_versions = {
        resolve_current_version(spark, store.folder) for store in stores.values()
    }
    return sorted(
        {
            f"{folder}/{name}"
            for folder in folders
            for name in list_entry_names(spark, folder)
        }
        - current_versions
    )


def write_all_stores(
    spark: SparkSession, tables: str, folders: OutputFolders
) -> dict[str, RowStore]:
    """Copy the source tables, run the jobs on them, and return every resulting store that holds customer data."""
    source_store_classes = {
        "site_visits": RowStore,
        "user_transactions": RowStore,
        "stored_profiles": RowStore,
        "api_responses": ResponseStore,
        "transaction_files": RawFileStore,
    }
    derived_store_classes = dict.fromkeys(
        [SITE_COUNTS, AMOUNT_TOTALS, PROFILES, CUSTOMERS, "profile_address_history"],
        RowStore,
    )
    stores = {
        name: store_class(f"{folders.root}/{name}")
        for name, store_class in (source_store_classes | derived_store_classes).items()
    }
    stores["bad_bodies"] = QuarantineStore(folders.quarantine("responses"))
    stores["bad_lines"] = QuarantineStore(folders.quarantine("transaction_lines"))

    dfs_by_store = {
        name: spark.read.parquet(table_path(tables, name))
        for name in source_store_classes
    }
    dfs_by_store["profile_address_history"] = build_address_history(
        read_profiles(spark, tables), read_responses(spark, tables)
    )
    dfs_by_store["bad_lines"] = bad_lines(
        parse_lines(explode_body_lines(read_transaction_files(spark, tables)))
    )
    write_tasks = (
        partial(replace_parquet, df, stores[name].folder)
        for name, df in dfs_by_store.items()
    )
    run_concurrently(
        spark,
        partial(run_all, spark, Sources.from_tables(spark, tables), folders),
        *write_tasks,
    )
    return stores


def query_forget_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Dry-run the erasure requests on copies of the sources and all job outputs, and return before and after counts."""
    scratch_folder = ScratchFolder(spark, "erasure")
    try:
        stores = write_all_stores(spark, tables, OutputFolders(scratch_folder.path))
        return forget_customers(
            spark.read.parquet(table_path(tables, "erasure_requests")), stores
        )
    finally:
        scratch_folder.remove()
