"""The event schema, and the schemas of all layers derived from it."""

from collections.abc import Iterable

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

BINARY = BinaryType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()

# The quantities a sensor measures, and the statuses it may report.
MEASURES = ("temperature", "humidity", "pressure", "ph")
STATUSES = ("active", "degraded", "offline")

READING_KEY = ["sensor_id", "timestamp"]
GOLD_KEY = ["window_start", "sensor_id", "location"]
GOLD_COUNTS = ["event_count", *(f"{status}_count" for status in STATUSES)]
PROVENANCE_COLUMNS = ["_kafka_topic", "_kafka_partition", "_kafka_offset"]
MESSAGE_KEY = ["msg_topic", "msg_partition", "msg_offset"]


def schema_of(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by the given nullable columns."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


def with_measures(layer_schema: StructType, names: Iterable[str]) -> StructType:
    """Extend a layer's schema with additional measure columns, e.g. for a new sensor type."""
    return schema_of(layer_schema, **dict.fromkeys(names, DOUBLE))


def event_fields(*names: str) -> StructType:
    """Return the named fields of the event schema, for readers that need only a subset."""
    return StructType([EVENT[name] for name in names])


def event_schema_of(layer_schema: StructType) -> StructType:
    """Return a layer's event fields, excluding the underscore-prefixed metadata columns added by jobs."""
    return StructType(
        [field for field in layer_schema if not field.name.startswith("_")]
    )


EVENT = schema_of(
    sensor_id=STRING,
    timestamp=TIMESTAMP,
    **dict.fromkeys(MEASURES, DOUBLE),
    location=STRING,
    status=STRING,
)
EVENT_COLUMNS = EVENT.fieldNames()
VALUE_COLUMNS = [name for name in EVENT_COLUMNS if name not in READING_KEY]

MESSAGE = schema_of(
    msg_offset=LONG,
    msg_partition=INT,
    msg_topic=STRING,
    msg_time=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)
DEAD_LETTER = schema_of(
    msg_offset=LONG, msg_partition=INT, msg_time=TIMESTAMP, msg_value=STRING
)

BRONZE = schema_of(
    EVENT,
    _ingested_at=TIMESTAMP,
    _kafka_offset=LONG,
    _kafka_partition=INT,
    _kafka_topic=STRING,
)
SILVER = schema_of(EVENT, _processed_at=TIMESTAMP, _dedup_key=STRING)
GOLD = schema_of(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    sensor_id=STRING,
    location=STRING,
    avg_temperature=DOUBLE,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
    avg_humidity=DOUBLE,
    avg_pressure=DOUBLE,
    avg_ph=DOUBLE,
    **dict.fromkeys(GOLD_COUNTS, LONG),
    _processed_at=TIMESTAMP,
)

REGISTRY = schema_of(
    sensor_id=STRING,
    model=STRING,
    firmware=STRING,
    home_location=STRING,
    installed_at=TIMESTAMP,
    retired_at=TIMESTAMP,
    notes=STRING,
)
LOCATIONS = schema_of(
    location=STRING,
    parent_location=STRING,
    kind=STRING,
    low_limit=DOUBLE,
    high_limit=DOUBLE,
)
CALIBRATIONS = schema_of(
    calibration_id=LONG,
    sensor_id=STRING,
    metric=STRING,
    valid_from=TIMESTAMP,
    gain=DOUBLE,
    shift=DOUBLE,
)
