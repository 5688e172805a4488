"""Encode and decode the JSON envelope of CDC messages.

A message's value is `{"payload": {"before", "after", "source": {"lsn", "ts_ms"}, "op"}}`, where
`before` and `after` are row images and `op` is c (create), r (snapshot read), u (update) or
d (delete). Its key is `{"payload": {key columns}}`.
"""

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    contains,
    explode_outer,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_like,
    regexp_replace,
    struct,
    to_json,
    try_validate_utf8,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructType,
)

from tidemart.schemas import RAW_SESSION_SCHEMA, build_schema

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# An unguessable field name, so that a message cannot close or reopen its JSON wrapper.
_SENTINEL = f"seal{secrets.token_hex(8)}"


def encode_changes(
    df: DataFrame,
    row_schema: StructType,
    *,
    table: str,
    key: Sequence[str],
    op: str,
    lsn: Column,
    time: Column,
) -> DataFrame:
    """Encode each row as the after-image of a message (`msg_key`, `msg_value`, `msg_time`).

    Timestamps (UTC, with microseconds) and decimals are written as strings to preserve precision.
    """
    columns = {
        field.name: (
            col(field.name).cast("string").alias(field.name)
            if isinstance(field.dataType, DecimalType)
            else field.name
        )
        for field in row_schema.fields
    }
    ts_ms = unix_millis(time).alias("ts_ms")
    payload = struct(
        lit(None).cast("string").alias("before"),
        struct(*columns.values()).alias("after"),
        struct(lit(table).alias("table"), ts_ms, lsn.alias("lsn")).alias("source"),
        lit(op).alias("op"),
        ts_ms,
    )
    return df.select(
        _serialize_payload(struct(*[columns[name] for name in key])).alias("msg_key"),
        _serialize_payload(payload).alias("msg_value"),
        time.alias("msg_time"),
    )


def _serialize_payload(payload: Column) -> Column:
    return to_json(struct(payload.alias("payload")), _WRITE_OPTIONS).cast("binary")


def decode_utf8(binary_col: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col(binary_col).cast("string"))


def build_payload_schema(row_schema: StructType = RAW_SESSION_SCHEMA) -> StructType:
    """Build the schema of all payload fields that jobs read, using `row_schema` for the images."""
    source_schema = build_schema(lsn=LongType(), ts_ms=LongType())
    return build_schema(
        before=row_schema, after=row_schema, source=source_schema, op=StringType()
    )


def decode(messages: DataFrame, payload_schema: StructType) -> DataFrame:
    """Add an `envelope` struct column with the payload fields declared in `payload_schema`.

    It is null unless the value is a single well-formed UTF-8 JSON object, nested less than about
    1,000 levels deep. Missing or mistyped fields are null, and a number in a string field is
    preserved verbatim. Invalid values never fail the job.

    Nearly all messages are parsed once. Spark's parser returns partial results for malformed JSON
    and normalises numbers (1200.50 to 1200.5), so a message that it flags as corrupt, or that has
    a number in a string field, is validated and parsed again.
    """
    string_fields = _get_string_fields(payload_schema)
    text = col("_text")
    strict_parse = when(
        _is_well_formed(text),
        _parse(_quote_numbers(text, string_fields), payload_schema),
    )
    needs_reparse = isnotnull("_quick.complaint") | _may_have_lost_precision(
        string_fields
    )
    elements = col("_parsed")[_SENTINEL]
    is_single_value = col("_parsed.closed") & get(elements, 1)[_SENTINEL]
    envelope = when(is_single_value, get(elements, 0))
    return (
        messages.withColumn("_text", decode_utf8("msg_value"))
        .withColumn("_quick", _parse(text, payload_schema))
        .withColumn(
            "_parsed", when(needs_reparse, strict_parse).otherwise(col("_quick"))
        )
        # The generator blocks predicate pushdown, which would repeat the parse for each filter.
        .withColumn("envelope", explode_outer(array(envelope)))
        .withColumn("envelope", col("envelope").dropFields(_SENTINEL))
        .drop("_text", "_quick", "_parsed")
    )


def extract_after_images(
    messages: DataFrame,
    row_schema: StructType = RAW_SESSION_SCHEMA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per message with the `keep` columns and the after-image fields.

    The after-image fields are all null for deletes, tombstones and malformed messages.
    """
    return decode(messages, build_schema(after=row_schema)).select(
        *keep, "envelope.payload.after.*"
    )


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap `text` in an array with a sentinel that is second only if `text` is one JSON value."""
    return concat(
        lit(f'{{"{_SENTINEL}":['),
        text,
        lit(f',{{"{_SENTINEL}":true}}],"closed":true}}'),
    )


def _read_options(allow_nan: bool = False) -> dict[str, str]:
    return {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
        "columnNameOfCorruptRecord": "complaint",
        "timeZone": "UTC",
    }


def _parse(text: Column, payload_schema: StructType) -> Column:
    array_type = ArrayType(
        build_schema(payload=payload_schema, **{_SENTINEL: BooleanType()})
    )
    wrapper_schema = build_schema(
        **{_SENTINEL: array_type}, closed=BooleanType(), complaint=StringType()
    )
    has_floats = (
        re.search(r"[:<,](double|float)[,>]", payload_schema.simpleString()) is not None
    )
    return from_json(
        _wrap_with_sentinel(text), wrapper_schema, _read_options(allow_nan=has_floats)
    )


def _is_well_formed(text: Column) -> Column:
    return from_json(_wrap_with_sentinel(text), "closed boolean", _read_options())[
        "closed"
    ]


def _get_string_fields(payload_schema: StructType) -> dict[str, list[str]]:
    """Map each string field name to the row images that declare it."""
    string_fields: dict[str, list[str]] = {}
    for payload_field in payload_schema.fields:
        if payload_field.name in ("before", "after") and isinstance(
            payload_field.dataType, StructType
        ):
            for row_field in payload_field.dataType.fields:
                if row_field.dataType == StringType():
                    string_fields.setdefault(row_field.name, []).append(
                        payload_field.name
                    )
    return string_fields


def _may_have_lost_precision(string_fields: dict[str, list[str]]) -> Column:
    """Check whether a string field may have held a number, allowing for Unicode-escaped names.

    Running a regex over a whole message is slow, so it is done only for fields whose parsed value
    looks like a normalised number.
    """
    needs_reparse = contains("_text", lit("\\u00")) if string_fields else lit(False)
    for name, images in string_fields.items():
        values = [
            f"get(_quick.{_SENTINEL}, 0).payload.{image}.`{name}`" for image in images
        ]
        looks_normalised = " OR ".join(
            f"contains({value}, '.') AND NOT contains({value}, ':')"
            f""" OR {value} IN ('0', '"Infinity"', '"-Infinity"')"""
            for value in values
        )
        has_number = regexp_like("_text", lit(rf'"{re.escape(name)}"\s*+:\s*+[-\d]'))
        needs_reparse |= when(expr(looks_normalised), has_number)
    return needs_reparse


def _quote_numbers(text: Column, string_fields: dict[str, list[str]]) -> Column:
    """Quote the numeric literals that appear in a message's string fields."""
    if not string_fields:
        return text
    name_pattern = "|".join(
        "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in string_fields
    )
    return regexp_replace(
        text, rf'("(?:{name_pattern})"\s*+:\s*+)({_JSON_NUMBER})', '$1"$2"'
    )
