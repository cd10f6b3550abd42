import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from custweave.llm.token_files import (
    open_shard,
    query_token_files,
    read_token_files,
    write_token_files,
)
from custweave.llm.tokenizing import Encoder, TokenizerSpec, default_tokenizer_file
from custweave.sources.tables import IncompleteFolderError
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_documents

CHARACTERS = "aJZΣİ1.,'!<é字🦊 \n\t\x00\x0b\x1c\x85\xa0́̌ "
FRAGMENTS = [*CHARACTERS, "'s", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@cache
def tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(file)


@cache
def encoder() -> Encoder:
    return Encoder(TokenizerSpec(default_tokenizer_file(), 1))


def encode_text(text: str | None, eos_id: int, file: str | None = None) -> list[int]:
    return [
        *tokenizer(file or default_tokenizer_file())
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_id,
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = encoder().encode(pa.array([text.encode() for text in texts]))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encode_text(text, 1) for text in texts
    ]


def test_query_matches_reference_tokenizer(spark, tables):
    columns = pq.read_table(f"{tables}/documents.parquet").sort_by("doc_id").to_pydict()
    ids = [encode_text(text, 1) for text in columns["text"]]
    expected = zip(
        columns["doc_id"],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(checksum, ids),
    )
    assert_same_rows(query_token_files(spark, tables), expected)


@pytest.mark.parametrize(
    ("name", "end_id", "id_bytes"),
    [("word_bpe_49k.json", 1, 2), ("byte_bpe_50k.json", 70_000, 4)],
)
def test_edge_cases_round_trip_in_doc_id_order(spark, tmp_path, name, end_id, id_bytes):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    output_dir = tmp_path / "token files"
    rows = make_edge_case_documents()
    manifest = write_token_files(
        documents(spark, rows), str(output_dir), tokenizer_file, end_id
    ).collect()
    # Simulate a partial file left behind by a lost executor.
    (output_dir / "part-00000-unfinished.ids").write_bytes(b"\x07")
    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    expected = [
        (doc_id, tuple(encode_text(text, end_id, tokenizer_file)))
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, tuple(row.ids)) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    shard = open_shard(output_dir.as_uri(), manifest[0].name, manifest[0].id_bytes)
    assert isinstance(shard.ids, np.memmap) and (
        shard.ids.itemsize,
        shard.offsets.dtype,
    ) == (id_bytes, np.uint64)


def test_rejects_existing_corrupt_and_incomplete_output(spark, tmp_path):
    input_df = documents(spark, [(1, "some words")])
    output_dir = str(tmp_path)
    write_token_files(input_df, output_dir, default_tokenizer_file(), 1)
    with pytest.raises(FileExistsError):
        write_token_files(input_df, output_dir, default_tokenizer_file(), 1)
    next(tmp_path.glob("*.ids")).write_bytes(b"\x01\x00")
    with pytest.raises(PythonException, match="sizes that the manifest lists"):
        read_token_files(spark, output_dir).collect()
    Path(output_dir, "manifest", "_SUCCESS").unlink()
    with pytest.raises(IncompleteFolderError):
        read_token_files(spark, output_dir)


def test_empty_table(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), default_tokenizer_file(), 1
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
