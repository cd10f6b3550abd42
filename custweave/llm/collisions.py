"""Find records with a duplicate 64-bit key among a very large number of small records.

Text fingerprints outnumber documents a hundred to one, and most are unique. Shuffling them as rows would cost more
than shuffling the text itself, so they are packed into one binary block per task and bucket, and only the duplicates
are unpacked into rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custweave.llm.arrays import (
    build_binary_array,
    run_start_mask,
    flatten_binary,
    parent_indices,
    stable_argsort,
    iter_text_chunks,
    iter_text_slices,
)
from custweave.llm.joins import join_salted
from custweave.llm.steps import TempTableScope
from custweave.operators.sizing import estimate_scan_bytes, get_shuffle_partitions

ColumnArrays = dict[str, np.ndarray]

_CHUNK_BYTES = 512 << 10
_RECORDS_PER_BATCH = 400_000
_INPUT_BYTES_PER_BUCKET = 5 << 20
_MIN_HOT_KEY_RECORDS = 16
_BLOCK_SCHEMA = "bucket int, records binary"
_REPEATED, _FIRST = "is_repeated", "is_first"


def _rebatch_records(
    chunks: Iterable[ColumnArrays], dtype: np.dtype
) -> Iterator[np.ndarray]:
    buffered = []
    for columns in chunks:
        records = np.zeros(len(columns["key"]), dtype)
        for name, values in columns.items():
            records[name] = values
        buffered.append(records)
        if sum(map(len, buffered)) >= _RECORDS_PER_BATCH:
            yield np.concatenate(buffered)
            buffered = []
    if buffered:
        yield np.concatenate(buffered)


def _find_duplicate_keys(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the records with a duplicate key and of the minimum record per key, compared field by field."""
    order = np.argsort(records["key"])
    same_as_prev = ~run_start_mask(records["key"][order])
    is_repeated = np.zeros(len(records), bool)
    is_min = np.ones(len(records), bool)
    tied = order[same_as_prev | np.roll(same_as_prev, -1)]
    is_repeated[tied], is_min[tied] = True, False
    for name in records.dtype.names[1:-2]:
        is_run_start = run_start_mask(records["key"][tied])
        values = records[name][tied]
        tied = tied[
            values
            == np.minimum.reduceat(values, np.flatnonzero(is_run_start))[
                np.cumsum(is_run_start) - 1
            ]
        ]
    is_min[tied[run_start_mask(records["key"][tied])]] = True
    return is_repeated, is_min


def _blocks(records: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    bucket = hashes.astype(np.uint64) % buckets
    order = stable_argsort(bucket, buckets.bit_length())
    starts = np.flatnonzero(run_start_mask(bucket[order]))
    blocks = build_binary_array(records.take(order), np.append(starts, len(order)))
    return pa.record_batch(
        {"bucket": bucket[order[starts]].astype(np.int32), "records": blocks}
    )


def _mark_first_per_key(records: np.ndarray) -> None:
    """Flag each key's minimum record for routing to the key's bucket. The others are already known duplicates."""
    records[_REPEATED], records[_FIRST] = _find_duplicate_keys(records)


def _mark_hot_keys(records: np.ndarray, buckets: int) -> None:
    """Flag hot keys: those with more than one bucket's share of the records.

    Only one record per hot key is routed to the key's bucket, to signal that the key is hot.
    """
    keys = np.sort(records["key"])
    threshold = max(_MIN_HOT_KEY_RECORDS, len(records) // buckets)
    hot_keys = np.unique(keys[threshold:][keys[threshold:] == keys[:-threshold]])
    is_hot = pc.is_in(pa.array(records["key"].copy()), pa.array(hot_keys)).to_numpy(
        zero_copy_only=False
    )
    records[_REPEATED], records[_FIRST] = is_hot, ~is_hot
    hot_indices = np.flatnonzero(is_hot)
    records[_FIRST][
        hot_indices[np.unique(records["key"][hot_indices], return_index=True)[1]]
    ] = True


def _filter_duplicate_keys(
    blocks: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield the records with a duplicate key, buffering only the minimum record seen so far for each key."""
    buffered = np.empty(0, dtype)
    for block in blocks:
        records = np.concatenate(
            [buffered, flatten_binary(block["records"])[0].view(dtype)]
        )
        yield records.compress(~records[_FIRST])
        records = records.compress(records[_FIRST])
        is_repeated, records[_FIRST] = _find_duplicate_keys(records)
        records[_REPEATED] |= is_repeated
        yield records.compress(~records[_FIRST])
        buffered = records.compress(records[_FIRST])
    yield buffered.compress(buffered[_REPEATED])


def _build_record_dtype(schema: str) -> np.dtype:
    fields = [
        (field.name, field.type.to_pandas_dtype())
        for field in to_arrow_schema(StructType.fromDDL(schema))
    ]
    return np.dtype([*fields, (_REPEATED, bool), (_FIRST, bool)])


def _compute_bucket_count(texts: DataFrame) -> int:
    partitions = get_shuffle_partitions(texts.sparkSession)
    return partitions * (
        estimate_scan_bytes(texts) // (partitions * _INPUT_BYTES_PER_BUCKET) + 1
    )


def _shuffle_into_buckets(
    texts: DataFrame,
    make_records: Callable[[pa.RecordBatch], ColumnArrays],
    dtype: np.dtype,
    mark_records: Callable[[np.ndarray], None],
) -> GroupedData:
    """Route records flagged `is_first` to their key's bucket, and salt the others to spread them over all buckets."""
    partitions = get_shuffle_partitions(texts.sparkSession)
    buckets = _compute_bucket_count(texts)

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _rebatch_records(
            map(make_records, iter_text_chunks(batches, _CHUNK_BYTES)), dtype
        ):
            mark_records(records)
            salt = np.arange(len(records), dtype=np.uint64) * ~records[_FIRST]
            yield _blocks(records, records["key"].astype(np.uint64) + salt, buckets)

    # A record's bucket depends on the rest of its batch, so a retried task must read its rows in the same order.
    sorted_texts = texts.sortWithinPartitions(*texts.drop("text").columns)
    blocks = sorted_texts.mapInArrow(pack_records, _BLOCK_SCHEMA).repartitionById(
        partitions, "bucket"
    )
    return blocks.groupBy("bucket")


def find_colliding_records(
    texts: DataFrame,
    make_records: Callable[[pa.RecordBatch], ColumnArrays],
    schema: str,
) -> DataFrame:
    """Return all records with a duplicate `key`, however frequent. `is_first` flags the minimum record of each key.

    `make_records` converts a batch of `texts`, which has a binary `text` column, into the integer columns of `schema`.
    The first field of `schema` must be the key.
    """
    dtype = _build_record_dtype(schema)

    def unpack_duplicates(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _filter_duplicate_keys(blocks, dtype):
            yield to_record_batch(records, [*dtype.names[:-2], _FIRST])

    buckets = _shuffle_into_buckets(texts, make_records, dtype, _mark_first_per_key)
    return buckets.applyInArrow(unpack_duplicates, f"{schema}, {_FIRST} boolean")


def _unpack_records(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    return flatten_binary(blocks["records"].combine_chunks())[0].view(dtype)


def to_record_batch(records: np.ndarray, names: Sequence[str]) -> pa.RecordBatch:
    return pa.record_batch({name: records[name].copy() for name in names})


def _annotate_collisions(
    records: np.ndarray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Annotate a bucket's colliding records with their key's source fields and record count.

    Hot-key records are returned separately and unannotated, because the bucket holds only some of them.
    """
    order = np.argsort(records["key"])
    same_as_prev = ~run_start_mask(records["key"][order])
    records = records.take(
        order[same_as_prev | np.roll(same_as_prev, -1) | records[_REPEATED][order]]
    )
    group_ids = np.cumsum(run_start_mask(records["key"])) - 1
    min_records = records.compress(_find_duplicate_keys(records)[1])
    annotated = np.empty(len(records), dtype)
    for name in dtype.names[:-1]:
        annotated[name] = (
            records[name]
            if name in records.dtype.names
            else min_records[name.removeprefix("source_")][group_ids]
        )
    annotated["holders"] = np.bincount(group_ids)[group_ids]
    is_hot = np.bincount(group_ids, records[_REPEATED])[group_ids] > 0
    return annotated.compress(~is_hot), records.compress(is_hot)


def _pack_hot_key_blocks(records: np.ndarray, bucket: pa.Scalar) -> pa.RecordBatch:
    """Return one row per key with its minimum record, record count and packed records. Input must be sorted by key."""
    offsets = np.append(np.flatnonzero(run_start_mask(records["key"])), len(records))
    min_records = to_record_batch(
        records.compress(_find_duplicate_keys(records)[1]), records.dtype.names[:-2]
    )
    return (
        min_records.append_column("holders", pa.array(np.diff(offsets)))
        .append_column("bucket", pa.repeat(bucket, len(min_records)))
        .append_column("records", build_binary_array(records, offsets))
    )


def _with_hot_key_totals(
    scope: TempTableScope,
    hot_blocks: DataFrame,
    fields: Sequence[str],
    place: Sequence[str],
) -> DataFrame:
    """Add each key's total `holders` and its minimum record's `place` fields, across all buckets, to hot-key blocks."""
    totals = hot_blocks.groupBy("key").agg(
        F.min(struct(fields)).alias("least"), F.sum("holders").alias("holders")
    )
    totals = totals.select(
        "key",
        *(col("least")[name].alias(f"source_{name}") for name in place),
        "holders",
    )
    block_totals = join_salted(
        hot_blocks.select("key", "bucket"), scope.store(totals), ["key"], "inner"
    )
    # Joining on key alone could put all of a key's blocks in one task: however large, they may be too few to be salted.
    return hot_blocks.select("key", "bucket", "records").join(
        block_totals.hint("merge"), ["key", "bucket"]
    )


def _unpack_hot_key_blocks(
    batches: Iterator[pa.RecordBatch], base_dtype: np.dtype, dtype: np.dtype
) -> Iterator[ColumnArrays]:
    """Unpack the blocks from `_with_hot_key_totals`, adding each block's totals to its records."""
    for hot_blocks in (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["records"], _CHUNK_BYTES)
    ):
        data, offsets = flatten_binary(hot_blocks["records"])
        records, block_indices = data.view(base_dtype), parent_indices(
            np.diff(offsets) // base_dtype.itemsize
        )
        yield {
            name: (
                records[name]
                if name in base_dtype.names
                else hot_blocks[name].to_numpy()[block_indices]
            )
            for name in dtype.names
        }


class CollisionStore:
    """Colliding records of distinct keyed texts, stored as packed blocks bucketed by document rather than as rows.

    Collisions are defined as in `find_colliding_records`. Each record carries its key's record count (`holders`) and
    the `place` fields of the key's minimum record, prefixed with `source_`. Only hot keys need a join to compute these,
    and each contributes one block per bucket to that join regardless of its record count.
    """

    def __init__(
        self,
        scope: TempTableScope,
        texts: DataFrame,
        make_records: Callable[[pa.RecordBatch], ColumnArrays],
        schema: str,
        place: Sequence[str],
    ):
        base_dtype = _build_record_dtype(schema)
        names = StructType.fromDDL(schema).names
        source_fields = [(f"source_{name}", base_dtype[name]) for name in place]
        self._dtype = dtype = np.dtype(
            [*base_dtype.descr[:-2], *source_fields, ("holders", np.int64)]
        )
        self._buckets = buckets = _compute_bucket_count(texts)

        def annotate_bucket(blocks: pa.Table) -> pa.Table:
            annotated, hot_records = _annotate_collisions(
                _unpack_records(blocks, base_dtype), dtype
            )
            parts = _pack_hot_key_blocks(hot_records, blocks["bucket"][0]), _blocks(
                annotated, annotated["variant"] % buckets, buckets
            )
            return pa.concat_tables(map(pa.table, parts), promote_options="default")

        def repack_by_document(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for annotated in _rebatch_records(
                _unpack_hot_key_blocks(batches, base_dtype, dtype), dtype
            ):
                yield _blocks(annotated, annotated["variant"] % buckets, buckets)

        by_key = _shuffle_into_buckets(
            texts, make_records, base_dtype, partial(_mark_hot_keys, buckets=buckets)
        )
        stored = scope.store(
            by_key.applyInArrow(
                annotate_bucket, f"{schema}, holders long, {_BLOCK_SCHEMA}"
            )
        )
        hot_blocks = _with_hot_key_totals(
            scope, stored.where("key IS NOT NULL"), names[1:], place
        )
        repacked = scope.store(hot_blocks.mapInArrow(repack_by_document, _BLOCK_SCHEMA))
        self._blocks = (
            stored.where("key IS NULL").select(repacked.columns).union(repacked)
        )

    def rows(self, schema: str, min_holders: int = 2) -> DataFrame:
        """Return the `schema` fields of the records whose key occurs at least `min_holders` times."""
        dtype = self._dtype
        names = StructType.fromDDL(schema).names

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for blocks in batches:
                records = _unpack_records(pa.table(blocks), dtype)
                yield to_record_batch(
                    records.compress(records["holders"] >= min_holders), names
                )

        return self._blocks.mapInArrow(unpack_blocks, schema)

    def by_document(
        self,
        func: Callable[[np.ndarray, pa.Table], Iterator[pa.RecordBatch]],
        other: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Cogroup the records with the rows of `other` by document bucket, and apply `func` to each bucket."""
        dtype = self._dtype
        partitions = get_shuffle_partitions(other.sparkSession)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        other = other.withColumn("bucket", pmod("variant", lit(self._buckets)))
        grouped_blocks, other = (
            df.repartition(partitions, "bucket").groupBy("bucket")
            for df in (self._blocks, other)
        )
        return grouped_blocks.cogroup(other).applyInArrow(
            lambda blocks, rows: pa.Table.from_batches(
                func(_unpack_records(blocks, dtype), rows), arrow_schema
            ),
            schema,
        )
