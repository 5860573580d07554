"""Strict, typed extraction of fields from JSON objects.

`from_json` and `get_json_object` coerce numbers to strings and accept some malformed documents, so
they cannot validate a message's schema. Spark's variant parser can, but it also rejects valid
documents with duplicate keys, very deep nesting or very long elements. The few documents that it
rejects therefore fall back to a Python parser.
"""

import json
from collections.abc import Mapping
from typing import Any, Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    rtrim,
    schema_of_variant,
    struct,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from codelore.functions.values import evaluate_once

_MAX_INTEGER_CHARS = len(str(-(2**63)))


class JsonField(NamedTuple):
    """A string, 64-bit integer or array length at a JSON path; null if missing or of another type.

    Each path segment is an object key or an array index. Negative indices count from the end.
    """

    kind: Literal["string", "integer", "length"]
    path: tuple[str | int, ...]

    def of_variant(self, value: Column) -> Column:
        for segment in self.path:
            if isinstance(segment, str):
                value = try_variant_get(value, f"$.{segment}", "variant")
            else:
                index = lit(segment if segment < 0 else segment + 1)
                value = try_element_at(value.try_cast("array<variant>"), index)
        if self.kind == "length":
            return array_size(value.try_cast("array<variant>")).cast("long")
        sql_type = "STRING" if self.kind == "string" else "BIGINT"
        return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))

    def of_object(self, value: Any) -> str | int | None:
        for segment in self.path:
            if isinstance(segment, str):
                value = value.get(segment) if isinstance(value, dict) else None
            else:
                in_bounds = isinstance(value, list) and -len(value) <= segment < len(
                    value
                )
                value = value[segment] if in_bounds else None
        if self.kind == "length":
            return len(value) if isinstance(value, list) else None
        if self.kind == "string":
            return (
                value.encode(errors="replace").decode()
                if isinstance(value, str)
                else None
            )
        return value if type(value) is int and -(2**63) <= value < 2**63 else None


def with_json_fields(
    df: DataFrame, json_col: str, output_col: str, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Extract `fields` into the struct `output_col`; null unless the input is a single JSON object.

    For duplicate keys, the last value is used. Nesting beyond Python's recursion limit (a few
    thousand levels) is treated as malformed.
    """
    types = {
        key: pa.string() if f.kind == "string" else pa.int64()
        for key, f in fields.items()
    }
    struct_type = pa.struct(types)

    @arrow_udf(from_arrow_type(struct_type))
    def parse_fallback(texts: pa.Array) -> pa.Array:
        objects = (_parse_object(text) for text in texts.drop_null().to_pylist())
        rows = [
            (
                None
                if obj is None
                else {key: field.of_object(obj) for key, field in fields.items()}
            )
            for obj in objects
        ]
        not_null = texts.is_valid().to_numpy(zero_copy_only=False)
        return pa.array(rows, struct_type).take(
            pa.array(not_null.cumsum() - 1, mask=~not_null)
        )

    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in
    # an array with its hash as a sentinel: it is a single value only if the sentinel comes second.
    sentinel = xxhash64(json_col).cast("string")
    wrapped = try_parse_json(concat(lit("["), json_col, lit(',"'), sentinel, lit('"]')))
    braced = col(json_col).rlike(r"\A\s*\{") & rtrim(json_col, lit(" \t\r\n")).endswith(
        "}"
    )
    is_object = braced & (try_variant_get(output_col, "$[1]", "string") == sentinel)
    value = try_variant_get(output_col, "$[0]", "variant")
    extracted = struct(
        *(field.of_variant(value).alias(key) for key, field in fields.items())
    )
    rejected = when(isnull(output_col) & braced, col(json_col))
    return (
        df.withColumn(output_col, evaluate_once(wrapped))
        .withColumn(output_col, evaluate_once(when(is_object, extracted)))
        .withColumn(
            output_col, evaluate_once(coalesce(output_col, parse_fallback(rejected)))
        )
    )


def _parse_object(text: str) -> dict | None:
    def parse_int(digits: str) -> int | None:
        return int(digits) if len(digits) <= _MAX_INTEGER_CHARS else None

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(text, parse_int=parse_int, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
