"""The wire format of the ride topic: the ride id as key and one JSON object as value."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from curbflow.functions.columns import with_columns_computed_once
from curbflow.schemas import RIDE_SCHEMA
from curbflow.sources.lines import TYPE_PATTERNS, values_if_ok

POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_time", *POSITION_COLUMNS)
RIDE_KEY_EXPR = "binary(string(ride_id)) AS msg_key"

# Sorted names of the non-null fields in a well-formed payload that are not in the ride schema.
EXTRA_FIELD_NAMES_EXPR = f"""sort_array(array_except(
    filter(
        map_entries(from_json(string(msg_value), 'map<string, string>')), it -> it.value IS NOT NULL
    ).key,
    array({", ".join(map(repr, RIDE_SCHEMA.names))})))"""

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_DOUBLE_FIELDS = [field.name for field in RIDE_SCHEMA if field.dataType == DoubleType()]

# Each payload is parsed inside a JSON wrapper. The field name and end sentinel are random, so a
# crafted payload cannot close the wrapper early and be accepted as a single object.
_WRAPPER_FIELD = f"items{secrets.token_hex(8)}"
_END_SENTINEL = secrets.randbits(62)


def encode_rides(rides: DataFrame, *extra_cols: str) -> DataFrame:
    """Serialize each event to binary `msg_key` and `msg_value`, passing through `extra_cols`.

    The payload contains the entire row, including columns that are not in the ride schema.
    """
    payload = F.to_json(
        F.struct("*"), {"timestampFormat": _TIME_FORMAT, "timeZone": "UTC"}
    )
    return rides.select(
        *extra_cols, F.expr(RIDE_KEY_EXPR), payload.cast("binary").alias("msg_value")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the binary `msg_value` of a batch or stream, adding `status` and the ride columns.

    The status is 'empty', 'ok' or 'malformed'. A payload is 'ok' if it is exactly one UTF-8 JSON
    object with a non-null `seq` and correctly typed ride fields; other fields are ignored. The ride
    columns are null for any other status.
    """
    field_types = {field.name: field.dataType.simpleString() for field in RIDE_SCHEMA}
    parsed_df = with_columns_computed_once(
        messages, _json=_parse_object_expr(field_types | {"event_time": "string"})
    )
    parsed_df = parsed_df.withColumn(
        "_member", F.expr(f"get(_json.{_WRAPPER_FIELD}, 0)")
    )

    event_time_expr = rf"""IF(_member.event_time RLIKE r'\A{TYPE_PATTERNS["timestamp"]}\z',
                   try_cast(_member.event_time AS timestamp), NULL)"""
    field_exprs = {name: f"_member.{name}" for name in field_types} | {
        "event_time": event_time_expr
    }
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    typed_df = with_columns_computed_once(parsed_df, _event=f"struct({struct_fields})")

    status_expr = f"""CASE
        WHEN coalesce(length(msg_value), 0) = 0 THEN 'empty'
        WHEN _json.fault IS NULL AND size(_json.{_WRAPPER_FIELD}) = 2
            AND get(_json.{_WRAPPER_FIELD}, 1).seq = {_END_SENTINEL}L AND _event.seq IS NOT NULL
            AND (_event.event_time IS NOT NULL OR _member.event_time IS NULL)
            AND is_valid_utf8(string(msg_value)) AND {_has_standard_numbers()} THEN 'ok'
        ELSE 'malformed' END"""
    return with_columns_computed_once(typed_df, status=status_expr).selectExpr(
        *messages.columns, "status", *values_if_ok("_event", RIDE_SCHEMA)
    )


def _parse_object_expr(field_types: dict[str, str]) -> str:
    """Build SQL that parses the payload as the first of two array items to detect trailing text."""
    fields_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in field_types.items())
    return f"""from_json(
        concat('{{"{_WRAPPER_FIELD}":[', string(msg_value), ',{{"seq":{_END_SENTINEL}}}]}}'),
        '{_WRAPPER_FIELD} array<struct<{fields_ddl}>>, fault string',
        map('columnNameOfCorruptRecord', 'fault', 'allowSingleQuotes', 'false'))"""


def _has_standard_numbers() -> str:
    """Build a predicate rejecting the extra NaN and infinity literals Spark's JSON reader allows.

    Only the rare payloads that may contain one are parsed a second time.
    """
    fields_ddl = ", ".join(f"{name} string" for name in _DOUBLE_FIELDS)
    strict_parse_expr = f"""to_json(from_json(string(msg_value), '{fields_ddl}, fault string',
        map('columnNameOfCorruptRecord', 'fault', 'allowNonNumericNumbers', 'false')))"""
    max_abs_expr = (
        f"greatest({', '.join(f'abs(_event.{name})' for name in _DOUBLE_FIELDS)})"
    )
    has_non_finite_token = " OR ".join(
        f"contains(msg_value, binary('{token}'))" for token in ("NaN", "INF", "Inf")
    )
    return rf"""IF({max_abs_expr} >= double('Infinity') OR {has_non_finite_token},
        NOT {strict_parse_expr} RLIKE r'fault|INF|\+Inf', true)"""
