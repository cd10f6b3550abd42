"""Traverse JSON documents whose schema is not known in advance.

Spark's JSON functions require a schema or a fixed depth, and they reformat numbers. The traversal is therefore
implemented in Python and applied to Arrow batches with `mapInArrow`.
"""

import json
import re
from collections import Counter
from collections.abc import Collection, Iterator
from functools import partial
from itertools import islice, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, when
from pyspark.sql.pandas.types import from_arrow_schema

from custweave.sinks.scratch import materialize
from custweave.workers import register_pickle_by_value, use_small_batches

register_pickle_by_value(__name__)

_PATH_STATS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "kind": pa.string(),
        "n_values": pa.int64(),
        "seen": pa.timestamp("us"),
    }
)
_LEAF_SCHEMA = pa.schema(
    {"id": pa.int64(), "index": pa.int32(), "path": pa.string(), "value": pa.string()}
)
_LEAVES_PER_BATCH = 10_000
_JSON_TOKEN_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[^"\[\]{}]+|.', re.DOTALL)


class _IntegerLiteral(str):
    """The original text of a JSON number with no fraction or exponent."""


class _FloatLiteral(str):
    """The original text of a JSON number with a fraction or exponent."""


_SQL_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    _IntegerLiteral: "bigint",
    _FloatLiteral: "double",
}


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _load_json(text: str):
    return json.loads(
        text,
        parse_int=_IntegerLiteral,
        parse_float=_FloatLiteral,
        parse_constant=_reject_constant,
    )


def _load_json_iteratively(text: str):
    """Parse JSON like `_load_json`, but without recursion.

    Each array or object is parsed separately, with `[n]` as a placeholder for its nth nested container.
    """

    def parse_container(tokens: list[str], children: list):
        value = _load_json("".join(tokens))
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            if isinstance(child, list):
                value[key] = children[int(child[0])]
        return value

    stack = [(["["], [])]
    for token in _JSON_TOKEN_PATTERN.findall(text):
        if token in "[{":
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in "]}" and len(stack) > 1:
            value = parse_container(*stack.pop())
            tokens, children = stack[-1]
            tokens.append(f"[{len(children)}]")
            children.append(value)
    [(tokens, children)] = stack
    [document] = parse_container([*tokens, "]"], children)
    return document


def _parse_json_object(text: str | None) -> dict:
    """Parse a JSON object of any depth. Return an empty dict for null, malformed or non-object input."""
    try:
        try:
            document = _load_json(text or "")
        except RecursionError:
            document = _load_json_iteratively(text)
    except ValueError:
        return {}
    return document if isinstance(document, dict) else {}


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with `?`, as Spark does. JSON escapes allow them, but UTF-8 cannot encode them."""
    return text.encode(errors="replace").decode()


def _iter_leaves(
    root: dict | list, numbered: bool = True
) -> Iterator[tuple[tuple[str | int, ...], str | bool]]:
    """Yield each non-null scalar with its path of object keys and array indices. Indices are 0 unless `numbered`."""
    enumerate_elements = enumerate if numbered else partial(zip, repeat(0))
    stack = [((), root)]
    while stack:
        path, node = stack.pop()
        for key, child in (
            node.items() if isinstance(node, dict) else enumerate_elements(node)
        ):
            if isinstance(child, (dict, list)):
                stack.append(((*path, key), child))
            elif child is not None:
                yield (*path, key), child


def _path(path: tuple[str | int, ...], index_format: str) -> str:
    parts = (
        index_format.format(key) if isinstance(key, int) else f".{key}" for key in path
    )
    return _replace_lone_surrogates("".join(parts).removeprefix("."))


def _iter_rows(batch: pa.RecordBatch) -> Iterator[list]:
    """Convert rows lazily, since a whole batch of Python strings could take four times its Arrow size in memory."""
    return ([value.as_py() for value in row] for row in zip(*batch.columns))


def _count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, first_seen = Counter(), {}
        for text, seen_at in _iter_rows(batch):
            document_counts = Counter(
                (path, type(value))
                for path, value in _iter_leaves(
                    _parse_json_object(text), numbered=False
                )
            )
            if seen_at is not None:
                first_seen.update(
                    {
                        leaf: min(seen_at, first_seen.get(leaf, seen_at))
                        for leaf in document_counts
                    }
                )
            counts.update(document_counts)
        rows = [
            {
                "path": _path(path, "[]"),
                "kind": _SQL_TYPE_NAMES[value_type],
                "n_values": count,
                "seen": first_seen.get((path, value_type)),
            }
            for (path, value_type), count in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _PATH_STATS_SCHEMA)


def collect_path_stats(rows: DataFrame, text: str, time: str) -> DataFrame:
    """Return `path`, `inferred_type`, `n_values` and `first_seen` for each path that holds a scalar in any document.

    Documents are traversed eagerly in small batches, and the partial counts are materialized to shared scratch storage.
    """
    documents = rows.select(text, col(time).alias("seen"))
    partial_counts = documents.mapInArrow(
        _count_leaves, from_arrow_schema(_PATH_STATS_SCHEMA, prefer_timestamp_ntz=True)
    )
    with use_small_batches(rows.sparkSession):
        partial_counts = materialize(partial_counts)
    value_type = col("kind")
    inferred_type = (
        when(every(value_type == "bigint"), "bigint")
        .when(every(value_type.isin("bigint", "double")), "double")
        .when(every(value_type == "boolean"), "boolean")
        .otherwise("string")
    )
    return partial_counts.groupBy("path").agg(
        inferred_type.alias("inferred_type"),
        F.sum("n_values").alias("n_values"),
        F.min("seen").alias("first_seen"),
    )


def _iter_record_leaves(
    document: dict,
    array_field: str,
    record_field: str,
    excluded_paths: Collection[tuple[str, ...]],
) -> Iterator[dict]:
    elements = document.get(array_field)
    for index, element in enumerate(elements if isinstance(elements, list) else []):
        fields = element.get(record_field) if isinstance(element, dict) else None
        for path, value in _iter_leaves(
            fields if isinstance(fields, (dict, list)) else {}
        ):
            if path not in excluded_paths:
                text = (
                    json.dumps(value)
                    if isinstance(value, bool)
                    else _replace_lone_surrogates(value)
                )
                yield {"index": index, "path": _path(path, "[{}]"), "value": text}


def extract_record_leaves(
    rows: DataFrame,
    id_column: str,
    text: str,
    array_field: str,
    record_field: str,
    excluded_paths: Collection[tuple[str, ...]] = (),
) -> DataFrame:
    """Return `id`, `index`, `path` and `value` for each scalar under `<array_field>[index].<record_field>`.

    Paths in `excluded_paths` are skipped.
    """
    excluded_paths = frozenset(excluded_paths)

    def extract_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = (
            {"id": row_id, **leaf}
            for batch in batches
            for row_id, document in _iter_rows(batch)
            for leaf in _iter_record_leaves(
                _parse_json_object(document), array_field, record_field, excluded_paths
            )
        )
        while chunk := list(islice(leaves, _LEAVES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _LEAF_SCHEMA)

    return rows.select(id_column, text).mapInArrow(
        extract_leaves, from_arrow_schema(_LEAF_SCHEMA)
    )
