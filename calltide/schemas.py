"""Schema definitions. All fields are nullable, and all timestamps are ``timestamp_ntz`` in UTC."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(*base_fields: StructField, **new_fields: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable fields."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, dtype) for name, dtype in new_fields.items()),
        ]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


CRIME_TYPE = "original_crime_type_name"
CALL_TIME = "call_date_time"
LOCATION_KEY = ["city", "address"]
MESSAGE_ID = ["msg_partition", "msg_offset"]

# A call-for-service record, using the producers' field names.
CALL_SCHEMA = build_schema(
    crime_id=StringType(),
    original_crime_type_name=StringType(),
    report_date=DateType(),
    call_date=DateType(),
    offense_date=DateType(),
    call_time=StringType(),
    call_date_time=TimestampNTZType(),
    disposition=StringType(),
    address=StringType(),
    city=StringType(),
    state=StringType(),
    agency_id=StringType(),
    address_type=StringType(),
    common_location=StringType(),
)
CALL_FIELDS = tuple(CALL_SCHEMA.names)

ENVELOPE_SCHEMA = build_schema(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    topic=StringType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_timestamp=TimestampNTZType(),
    timestamp_type=IntegerType(),
)

CODE_SCHEMA = build_schema(disposition_code=StringType(), description=StringType())

CALL_FILE_SCHEMA = build_schema(
    file_name=StringType(), modified_at=TimestampNTZType(), file_text=StringType()
)

CODE_FILE_SCHEMA = build_schema(
    file_name=StringType(), issued_at=TimestampNTZType(), file_text=StringType()
)

STREAM_RUN_SCHEMA = build_schema(
    run_id=LongType(),
    query_name=StringType(),
    started_at=TimestampNTZType(),
    output_mode=StringType(),
    trigger_interval_ms=LongType(),
    max_offsets_per_trigger=LongType(),
    shuffle_partitions=IntegerType(),
    cores=IntegerType(),
)

LOG_LINE_SCHEMA = build_schema(
    run_id=LongType(), line_no=LongType(), log_line=StringType()
)

# The subset of Spark's StreamingQueryProgress fields used by the reports.
PROGRESS_SCHEMA = build_schema(
    batchId=LongType(),
    timestamp=TimestampNTZType(),
    numInputRows=LongType(),
    inputRowsPerSecond=DoubleType(),
    processedRowsPerSecond=DoubleType(),
    durationMs=build_schema(triggerExecution=LongType()),
    stateOperators=ArrayType(build_schema(numRowsTotal=LongType())),
)

# The grouping key for window counts, followed by the same key plus the count.
TYPE_WINDOW_SCHEMA = build_schema(
    CALL_SCHEMA[CRIME_TYPE],
    window_start=TimestampNTZType(),
    window_end=TimestampNTZType(),
)
WINDOW_COUNT_SCHEMA = build_schema(*TYPE_WINDOW_SCHEMA, call_count=LongType())
