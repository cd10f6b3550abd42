"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder holds shards in ascending `doc_id` order. Each shard consists of three headerless little-endian files:

    NAME.ids      token ids of the shard's documents, as uint16, or uint32 for a larger vocabulary
    NAME.offsets  start offset of each document in NAME.ids, plus the end offset of the last, as uint64
    NAME.docs     each `doc_id` as int64, with the minimum value as the null sentinel

The Parquet table `manifest` lists the shards with their `doc_base` and `token_base`, the prefix sums over the preceding
shards. Each task attempt writes under a unique name, and the manifest is written last and lists only successful
attempts. Orphaned files from a lost executor are therefore never read.
"""

import math
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from custweave.llm.arrays import (
    iter_weighted_slices,
    build_binary_array,
    lengths_to_offsets,
    iter_text_chunks,
)
from custweave.llm.corpus import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    to_keyed_texts,
    read_documents,
)
from custweave.llm.files import qualify_uri, resolve_filesystem
from custweave.llm.tokenizing import (
    CHUNK_BYTES,
    Encoder,
    TokenizerSpec,
    default_tokenizer_file,
)
from custweave.operators.sizing import (
    estimate_size_bytes,
    get_shuffle_partitions,
    choose_task_count,
)
from custweave.sinks.folders import list_entry_names
from custweave.sinks.scratch import allocate_scratch_path
from custweave.sources.tables import read_staged

_INPUT_BYTES_PER_SHARD = 32 << 20
_IDS_PER_BATCH = 1 << 20
_MANIFEST_SCHEMA = "shard long, name string, id_bytes long, n_docs long, n_tokens long"


class Shard(NamedTuple):
    """The arrays of one shard. Document `i` has id `doc_ids[i]` and token ids `ids[offsets[i] : offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray


def _load_array(uri: str, dtype: str) -> np.ndarray:
    file_system, path = resolve_filesystem(uri)
    if isinstance(file_system, LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with file_system.open_input_file(path) as stream:
        return np.frombuffer(stream.read_buffer(), dtype)


def open_shard(folder_uri: str, name: str, id_bytes: int) -> Shard:
    """Memory-map a shard listed in the manifest, or read it into memory if the file system is not local."""
    stem = f"{folder_uri}/{name}"
    return Shard(
        _load_array(f"{stem}.ids", f"<u{id_bytes}"),
        _load_array(f"{stem}.offsets", "<u8"),
        _load_array(f"{stem}.docs", "<i8"),
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, spec: TokenizerSpec
) -> Iterator[pa.RecordBatch]:
    chunks = iter_text_chunks(batches, CHUNK_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"part-{shard_id:05d}-{uuid.uuid4().hex}"
    file_system, folder = resolve_filesystem(uri)
    file_system.create_dir(folder)
    encoder, n_docs, n_tokens = Encoder(spec), 0, 0
    with (
        file_system.open_output_stream(f"{folder}/{name}.ids") as ids_file,
        file_system.open_output_stream(f"{folder}/{name}.offsets") as offsets_file,
        file_system.open_output_stream(f"{folder}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.encode(chunk["text"])
            ids_file.write(ids)
            offsets_file.write((n_tokens + offsets[1:]).astype("<u8"))
            docs_file.write(chunk["doc"].to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(chunk), n_tokens + len(ids)
    sizes = {"id_bytes": spec.dtype.itemsize, "n_docs": n_docs, "n_tokens": n_tokens}
    yield pa.RecordBatch.from_pylist([{"shard": shard_id, "name": name, **sizes}])


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, write the token ids to a new folder and return its manifest.

    A null or empty text encodes to just `end_id`. Rows are not deduplicated, so duplicates are adjacent; null ids sort
    first, and different texts with the same id are ordered by hash. Empty input produces an empty manifest. Other
    columns are ignored. Raises `FileExistsError` if the folder is not empty.
    """
    spark = documents.sparkSession
    if list_entry_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = qualify_uri(spark, folder)
    spec = TokenizerSpec(tokenizer_file, end_id)
    shards_by_size = min(
        math.ceil(estimate_size_bytes(documents) / _INPUT_BYTES_PER_SHARD),
        get_shuffle_partitions(spark),
    )
    partitioned = to_keyed_texts(documents).repartitionByRange(
        max(shards_by_size, choose_task_count(documents)), *DOCUMENT_KEY
    )
    sorted_texts = partitioned.sortWithinPartitions(*DOCUMENT_KEY).select("doc", "text")
    shard_metadata = sorted_texts.mapInArrow(
        lambda batches: _write_shard(batches, uri, spec), _MANIFEST_SCHEMA
    )
    shards = shard_metadata.toArrow().sort_by("shard")
    for base_col, size_col in (("doc_base", "n_docs"), ("token_base", "n_tokens")):
        shards = shards.append_column(
            base_col, pa.array(lengths_to_offsets(shards[size_col].to_numpy())[:-1])
        )
    manifest = spark.createDataFrame(shards).coalesce(1)
    manifest.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard manifest of a fully written folder."""
    return read_staged(spark, f"{folder}/manifest")


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = open_shard(uri, entry["name"], entry["id_bytes"])
        if tuple(map(len, shard)) != (
            entry["n_tokens"],
            entry["n_docs"] + 1,
            entry["n_docs"],
        ):
            raise OSError(
                f"the files of {entry['name']} do not have the sizes that the manifest lists"
            )
        starts = shard.offsets.astype(np.int64)
        lengths = np.diff(starts)
        for rows in iter_weighted_slices(lengths, _IDS_PER_BATCH):
            ids = np.asarray(shard.ids[starts[rows.start] : starts[rows.stop]])
            offsets = lengths_to_offsets(lengths[rows])
            if as_bytes:
                ids = build_binary_array(ids.astype("<u4"), offsets)
            else:
                ids = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.astype(np.int64)
                )
            doc_ids = np.asarray(shard.doc_ids[rows])
            spans = {
                "start": entry["token_base"] + starts[rows],
                "n_tokens": lengths[rows],
            }
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_ID_SENTINEL),
                    **spans,
                    "ids": ids,
                }
            )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` is an array or, with `as_bytes`, a binary value of little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder)
    uri = qualify_uri(spark, folder)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    one_shard_per_task = manifest.repartition(max(1, manifest.count()))
    return one_shard_per_task.mapInArrow(
        lambda batches: _read_shards(batches, uri, as_bytes), schema
    )


def query_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset, token count and checksum."""
    folder = allocate_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, tables), folder, default_tokenizer_file(), end_id=1
    )
    stored = read_token_files(spark, folder, as_bytes=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
