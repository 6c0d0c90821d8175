"""Input schemas and DataFrame schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A ride normally emits one START and one END event. `seq` numbers events in order of first arrival;
# rows with the same `seq` are duplicates. Distances are in kilometres and apply only to END events.
RIDE_SCHEMA = _build_schema(
    ride_id=LongType(),
    event_time=TimestampType(),
    is_start=BooleanType(),
    start_lon=DoubleType(),
    start_lat=DoubleType(),
    end_lon=DoubleType(),
    end_lat=DoubleType(),
    travel_distance=DoubleType(),
    seq=LongType(),
)

# An accident normally emits one onset event and one clearance event.
ACCIDENT_SCHEMA = _build_schema(
    accident_id=LongType(),
    event_time=TimestampType(),
    is_cleared=BooleanType(),
    lon=DoubleType(),
    lat=DoubleType(),
    seq=LongType(),
)

# One row per line of a raw text file.
LINE_SCHEMA = _build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

# One row per topic message.
MESSAGE_SCHEMA = _build_schema(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    msg_time=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Validate `df` against `schema` and return it unchanged. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{label}: " + "; ".join(errors))
    return df
