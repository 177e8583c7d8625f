"""The reading event schema, shared by parsing, auditing, publishing and the Silver table."""

from dataclasses import dataclass

# Constants and allowed values for version 2.0 of the event schema.
SCHEMA_VERSION = "2.0"
EVENT_TYPE = "INTERVAL_READING"
INTERVAL_MINUTES = 15
SERVICE_POINT_TYPES = ("ELECTRIC",)
QUALITY_CODES = ("ACTUAL", "ESTIMATED", "SUBSTITUTED", "SUSPECT")
TARIFF_CODES = ("OFF_PEAK", "SHOULDER", "PEAK")
METER_STATUSES = ("ACTIVE", "INACTIVE", "FAULT")
CUSTOMER_SEGMENTS = ("RESIDENTIAL", "SMALL_BUSINESS", "INDUSTRIAL")

INTERVALS_PER_HOUR = 60 // INTERVAL_MINUTES
INTERVALS_PER_DAY = 24 * INTERVALS_PER_HOUR


@dataclass(frozen=True)
class Field:
    """An event field with its SQL type and validation constraints."""

    name: str
    sql_type: str
    required: bool = False
    allowed: tuple[str | int, ...] = ()
    minimum: float | None = None
    maximum: float | None = None


# Event fields, in serialization order.
FIELDS = (
    Field("schema_version", "string", required=True, allowed=(SCHEMA_VERSION,)),
    Field("event_id", "string", required=True),
    Field("event_type", "string", required=True, allowed=(EVENT_TYPE,)),
    Field("event_ts_utc", "timestamp", required=True),
    Field("meter_id", "string", required=True),
    Field("device_id", "string", required=True),
    Field("service_point_id", "string", required=True),
    Field("service_point_type", "string", allowed=SERVICE_POINT_TYPES),
    Field("interval_start_utc", "timestamp", required=True),
    Field("interval_end_utc", "timestamp", required=True),
    Field("interval_minutes", "int", required=True, allowed=(INTERVAL_MINUTES,)),
    Field("consumption_kwh", "double", required=True, minimum=0),
    Field("demand_kw", "double", required=True, minimum=0),
    Field("voltage_v", "double"),
    Field("current_a", "double", minimum=0),
    Field("power_factor", "double", minimum=-1, maximum=1),
    Field("frequency_hz", "double"),
    Field("temperature_c", "double"),
    Field("humidity_pct", "double", minimum=0, maximum=100),
    Field("quality_code", "string", required=True, allowed=QUALITY_CODES),
    Field("tariff_code", "string", required=True, allowed=TARIFF_CODES),
    Field("meter_status", "string", required=True, allowed=METER_STATUSES),
    Field("firmware_version", "string"),
    Field("region_code", "string", required=True),
    Field("feeder_id", "string", required=True),
    Field("transformer_id", "string", required=True),
    Field("customer_segment", "string", required=True, allowed=CUSTOMER_SEGMENTS),
    Field("outage_minutes", "int", minimum=0),
    Field("tamper_flag", "boolean"),
    Field("measurement_events", "array<string>"),
    Field("device_events", "array<string>"),
)

EVENT_COLUMNS = {field.name: field.sql_type for field in FIELDS}

# Columns that uniquely identify a message in the log.
POSITION_COLUMNS = ("stream_partition", "stream_offset")


def ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
