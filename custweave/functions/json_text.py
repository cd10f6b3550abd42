"""Strict parsing of JSON documents stored in a string column.

`from_json` alone is too lenient: it stops at the first closing brace and returns partial results after a syntax error.
This module wraps the text in an array followed by a sentinel, which the parser reaches only if the entire text is
well-formed. The sentinel is the hash of the text, so a document cannot spoof it.

A well-formed document whose fields match the schema is parsed once. Only the rest use a slower, permissive fallback.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it only once however often `func` references it."""
    return transform(array(value), func)[0]


def _wrap_with_sentinel(text: Column) -> tuple[list[Column], Column]:
    sentinel = xxhash64(text).cast("string")
    return [lit("["), text, lit(',{"_end":"'), sentinel, lit('"}]')], sentinel


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object. Returns false for null."""
    wrapped_parts, sentinel = _wrap_with_sentinel(text)
    items = from_json(
        concat(*wrapped_parts), "array<struct<_end: string>>", STRICT_JSON_OPTIONS
    )
    checks = transform(
        items,
        lambda item, index: item.isNotNull()
        & ((index == 0) | (item["_end"] == sentinel)),
    )
    return checks.eqNullSafe(array(lit(True), lit(True)))


def _parse_strict(text: Column, schema: StructType) -> Column:
    """Parse the text into a struct, or return null unless it is one complete object with no type mismatches."""
    wrapped_parts, sentinel = _wrap_with_sentinel(text)
    outer_schema = (
        StructType()
        .add("items", ArrayType(StructType([*schema]).add("_end", "string")))
        .add("flaw", "string")
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"}

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = parsed["flaw"].isNull() & (get(items, 1)["_end"] == sentinel)
        return when(is_valid, get(items, 0).dropFields("_end"))

    return _evaluate_once(
        from_json(
            concat(lit('{"items":'), *wrapped_parts, lit("}")), outer_schema, options
        ),
        unwrap,
    )


def parse_json_object(text: Column, schema: StructType | str) -> Column:
    """Parse the text into a struct with the given schema, or return null unless it is exactly one complete JSON object.

    A missing or mistyped field becomes null without affecting the other fields. The same applies to each element of a
    field declared as an array of structs. A string is never parsed as an object, even if it contains valid JSON.
    """
    schema = _as_struct(schema)
    element_schemas = {
        field.name: field.dataType.elementType
        for field in schema
        if isinstance(field.dataType, ArrayType)
        and isinstance(field.dataType.elementType, StructType)
    }
    raw_schema = StructType(
        [
            (
                StructField(f.name, ArrayType(StringType()))
                if f.name in element_schemas
                else f
            )
            for f in schema
        ]
    )

    def parse_array(document: Column, name: str) -> Column:
        # An object and a JSON-encoded string look identical when read as strings. Masking escaped quotes tells them
        # apart, because only objects still contain quotes afterwards.
        masked_doc = from_json(
            regexp_replace(text, r'\\(["\\]|u0022)', "_"),
            StructType([raw_schema[name]]),
        )
        return zip_with(
            document[name],
            masked_doc[name],
            lambda element, masked: when(
                masked.contains('"'), from_json(element, element_schemas[name])
            ),
        )

    def parse_array_fields(document: Column) -> Column:
        columns = (
            parse_array(document, name) if name in element_schemas else document[name]
            for name in schema.names
        )
        return struct(
            *(column.alias(name) for column, name in zip(columns, schema.names))
        )

    fallback = when(
        is_json_object(text),
        _evaluate_once(from_json(text, raw_schema), parse_array_fields),
    )
    can_use_sentinel = schema.names and "_end" not in schema.names
    return (
        coalesce(_parse_strict(text, schema), fallback)
        if can_use_sentinel
        else fallback
    )


def variant_to_string(variant: Column) -> Column:
    """Cast a `variant` value to a string, or return null if it is not a JSON string."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def variant_to_long(variant: Column) -> Column:
    """Cast a `variant` value to a long, or return null if it is not a 64-bit integer."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))
