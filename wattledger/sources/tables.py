"""Lakehouse table definitions: schemas, merge keys and partitioning."""

from dataclasses import dataclass, field

from wattledger.event import EVENT_COLUMNS, POSITION_COLUMNS

LAYERS = ("bronze", "silver", "gold", "ml")


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Merges match rows on `keys`; the catalog does not enforce uniqueness."""

    layer: str
    name: str
    columns: dict[str, str] = field(compare=False)
    keys: tuple[str, ...] = ()
    partition_column: str | None = None


def typed_columns(sql_type: str, *names: str) -> dict[str, str]:
    """Map each column name to `sql_type`. Combine the results with `|` to build a schema."""
    return dict.fromkeys(names, sql_type)


_PUBLISH_TIME_COLUMNS = (
    "schema_version",
    "event_id",
    "event_type",
    "event_ts_utc",
    "interval_start_utc",
    "interval_end_utc",
    "interval_minutes",
    "tariff_code",
)
READ_COLUMNS = {"read_id": "bigint", "read_at": "timestamp"} | {
    name: sql_type
    for name, sql_type in EVENT_COLUMNS.items()
    if name not in _PUBLISH_TIME_COLUMNS
}
TOPIC_EVENT_COLUMNS = (
    typed_columns("string", "event_uid", "topic", "payload")
    | typed_columns("map<string,string>", "metadata")
    | typed_columns("timestamp", "created_at")
)
SUBSCRIPTION_COLUMNS = typed_columns("string", "subscriber", "topic_pattern") | {
    "is_active": "boolean"
}

_RAW_MESSAGE_COLUMNS = typed_columns(
    "string", *POSITION_COLUMNS, "stream_key", "raw_value"
)
_NETWORK_COLUMNS = typed_columns("string", "region_code", "feeder_id", "transformer_id")
_SEEN_AT_COLUMNS = typed_columns("timestamp", "first_seen_at", "last_seen_at")
_REJECTION_COLUMNS = typed_columns("string", "refusal_reason") | typed_columns(
    "timestamp", "refused_at"
)
_READING_DATE_COLUMN = typed_columns("date", "reading_date")
_INTERVAL_START_COLUMN = typed_columns("timestamp", "interval_start_utc")
_FORECAST_COLUMNS = (
    typed_columns("string", "model_version", "meter_id")
    | _INTERVAL_START_COLUMN
    | typed_columns("double", "prediction_kwh")
)

BRONZE = TableSpec(
    "bronze",
    "meter_reading",
    _RAW_MESSAGE_COLUMNS
    | typed_columns("timestamp", "ingested_at")
    | typed_columns("string", "payload_json"),
    keys=POSITION_COLUMNS,
    partition_column="stream_partition",
)
QUARANTINE = TableSpec(
    "bronze",
    "meter_reading_quarantine",
    _RAW_MESSAGE_COLUMNS
    | typed_columns("string", "validation_reason")
    | typed_columns("timestamp", "quarantined_at"),
    keys=POSITION_COLUMNS,
)
CHECKPOINTS = TableSpec(
    "bronze",
    "stream_consumer_checkpoint",
    typed_columns("string", "consumer_group", "stream_partition", "last_offset")
    | typed_columns("timestamp", "committed_at"),
)
SILVER = TableSpec(
    "silver",
    "interval_reading",
    EVENT_COLUMNS
    | typed_columns("string", *POSITION_COLUMNS, "stream_key")
    | typed_columns("timestamp", "ingested_at")
    | _READING_DATE_COLUMN
    | typed_columns("boolean", "is_actual"),
    keys=("event_id",),
    partition_column="reading_date",
)
DEVICES = TableSpec(
    "silver",
    "device",
    typed_columns(
        "string", "device_id", "meter_id", "service_point_id", "service_point_type"
    )
    | typed_columns("string", "firmware_version", "meter_status")
    | _SEEN_AT_COLUMNS
    | typed_columns("string", "last_event_id")
    | typed_columns("timestamp", "updated_at"),
    keys=("device_id",),
)
SERVICE_POINTS = TableSpec(
    "silver",
    "service_point",
    typed_columns("string", "service_point_id", "service_point_type", "latest_meter_id")
    | _NETWORK_COLUMNS
    | typed_columns("string", "customer_segment")
    | _SEEN_AT_COLUMNS
    | typed_columns("timestamp", "updated_at"),
    keys=("service_point_id",),
)
DEVICE_EVENTS = TableSpec(
    "silver",
    "device_event",
    typed_columns("string", "event_id", "meter_id", "device_id", "service_point_id")
    | _INTERVAL_START_COLUMN
    | typed_columns("string", "device_event_type")
    | typed_columns("timestamp", "ingested_at")
    | _READING_DATE_COLUMN,
    keys=("event_id", "device_event_type"),
    partition_column="reading_date",
)
_INTERVAL_GRAIN_COLUMNS = (
    _READING_DATE_COLUMN
    | _INTERVAL_START_COLUMN
    | typed_columns("string", "meter_id", "service_point_id")
    | _NETWORK_COLUMNS
    | typed_columns("string", "customer_segment", "tariff_code")
)
INTERVAL_USAGE = TableSpec(
    "gold",
    "meter_interval_usage",
    _INTERVAL_GRAIN_COLUMNS
    | typed_columns(
        "double", "consumption_kwh", "demand_kw", "avg_voltage_v", "avg_power_factor"
    )
    | typed_columns(
        "bigint", "reading_count", "actual_reading_count", "suspect_reading_count"
    )
    | typed_columns("bigint", "tamper_reading_count", "outage_reading_count")
    | typed_columns("timestamp", "refreshed_at"),
    keys=tuple(_INTERVAL_GRAIN_COLUMNS),
    partition_column="reading_date",
)
DAILY_USAGE = TableSpec(
    "gold",
    "service_point_daily_usage",
    _READING_DATE_COLUMN
    | typed_columns("string", "service_point_id")
    | _NETWORK_COLUMNS
    | typed_columns("double", "total_kwh", "peak_kwh", "off_peak_kwh", "max_demand_kw")
    | typed_columns(
        "bigint", "interval_count", "actual_interval_count", "tamper_interval_count"
    )
    | typed_columns("bigint", "outage_minutes")
    | typed_columns("timestamp", "refreshed_at"),
    partition_column="reading_date",
)
FEATURES = TableSpec(
    "ml",
    "meter_features",
    typed_columns("string", "meter_id")
    | _INTERVAL_START_COLUMN
    | _READING_DATE_COLUMN
    | typed_columns(
        "double",
        "target_next_kwh",
        "lag_1_kwh",
        "lag_4_kwh",
        "lag_96_kwh",
        "rolling_4_kwh",
    )
    | typed_columns("int", "hour", "day_of_week", "is_weekend")
    | typed_columns("double", "temperature_c", "humidity_pct", "voltage_v", "demand_kw")
    | typed_columns("string", "tariff_code", "customer_segment"),
    partition_column="reading_date",
)
PREDICTIONS = TableSpec(
    "ml",
    "meter_predictions",
    _FORECAST_COLUMNS | typed_columns("timestamp", "scored_at"),
    keys=("model_version", "meter_id", "interval_start_utc"),
    partition_column="model_version",
)

# Tables created when a lakehouse is initialized.
CORE_TABLES = (
    BRONZE,
    QUARANTINE,
    CHECKPOINTS,
    SILVER,
    DEVICES,
    SERVICE_POINTS,
    DEVICE_EVENTS,
    INTERVAL_USAGE,
    DAILY_USAGE,
    FEATURES,
    PREDICTIONS,
)

LAYER_KPIS = TableSpec(
    "gold", "layer_kpis", typed_columns("string", "layer", "kpi", "value")
)
DASHBOARD_METRICS = TableSpec(
    "gold",
    "dashboard_metrics",
    typed_columns("bigint", "bronze_events", "bronze_active_meters")
    | typed_columns("timestamp", "latest_ingested")
    | typed_columns("bigint", "silver_readings", "active_meters", "intervals")
    | typed_columns("double", "peak_kw")
    | typed_columns("string", "model_version")
    | typed_columns("bigint", "prediction_count")
    | typed_columns("double", "avg_prediction_kwh"),
)
DASHBOARD_CATEGORIES = TableSpec(
    "gold",
    "dashboard_bronze_categories",
    typed_columns("string", "meter_type", "customer_segment")
    | typed_columns("bigint", "events", "active_meters"),
)
DASHBOARD_SEGMENTS = TableSpec(
    "gold",
    "dashboard_segments",
    typed_columns("string", "customer_segment")
    | typed_columns("bigint", "meters")
    | typed_columns("double", "kwh", "peak_kw"),
)
DASHBOARD_PREDICTIONS = TableSpec(
    "gold",
    "dashboard_predictions",
    typed_columns("int", "forecast_rank") | _FORECAST_COLUMNS,
)
MODEL_RUNS = TableSpec(
    "ml",
    "model_run",
    typed_columns("string", "model_path")
    | typed_columns("timestamp", "trained_at")
    | typed_columns("double", "mae", "rmse"),
)
MODEL_REGISTRY = TableSpec(
    "ml",
    "model_registry",
    typed_columns("string", "model_version")
    | MODEL_RUNS.columns
    | typed_columns("bigint", "train_rows")
    | typed_columns("boolean", "is_approved", "is_pinned"),
    keys=("model_version",),
)
JOB_RUNS = TableSpec(
    "gold",
    "job_run",
    typed_columns("string", "job")
    | typed_columns("timestamp", "run_at")
    | typed_columns("string", "outcome"),
)
REJECTED_READS = TableSpec(
    "bronze", "refused_read", READ_COLUMNS | _REJECTION_COLUMNS, keys=("read_id",)
)
REJECTED_EVENTS = TableSpec(
    "bronze",
    "refused_event",
    TOPIC_EVENT_COLUMNS | _REJECTION_COLUMNS,
    keys=("event_uid",),
)
PAYLOADS = TableSpec(
    "bronze",
    "classified_payload",
    typed_columns("string", "stream_partition")
    | typed_columns("bigint", "stream_offset")
    | typed_columns("string", "stream_key", "payload_kind")
    | typed_columns("int", "member_count")
    | typed_columns("variant", "json_value")
    | typed_columns("string", "plain_text"),
    partition_column="payload_kind",
)
HANDLED_MESSAGES = TableSpec(
    "bronze",
    "handled_message",
    typed_columns("string", "stream_partition", "stream_key")
    | typed_columns("bigint", "stream_offset", "body_bytes", "batch_id")
    | typed_columns("timestamp", "appended_at")
    | typed_columns("date", "appended_date"),
    keys=("appended_date", *POSITION_COLUMNS),
    partition_column="appended_date",
)
KEY_TRAFFIC = TableSpec(
    "gold",
    "key_traffic",
    typed_columns("string", "stream_key")
    | typed_columns("bigint", "messages", "undecodable", "body_bytes")
    | typed_columns("timestamp", "last_appended_at")
    | typed_columns("bigint", "batch_id"),
    keys=("stream_key",),
)
DEVICE_STATE = TableSpec(
    "silver",
    "device_state",
    typed_columns(
        "string",
        "device_id",
        "meter_id",
        "service_point_id",
        "firmware_version",
        "meter_status",
    )
    | _SEEN_AT_COLUMNS
    | typed_columns("string", "last_event_id")
    | typed_columns("bigint", "tamper_alerts", "outages_restored"),
    keys=("device_id",),
)
FEEDER_LOAD = TableSpec(
    "gold",
    "feeder_load",
    _READING_DATE_COLUMN
    | typed_columns("string", "feeder_id")
    | typed_columns("timestamp", "slot_start")
    | typed_columns("bigint", "readings")
    | typed_columns("double", "total_kwh", "total_demand_kw")
    | typed_columns("bigint", "tamper_readings", "outage_readings", "batch_id"),
    keys=("reading_date", "feeder_id", "slot_start"),
    partition_column="reading_date",
)
DELIVERIES = TableSpec(
    "silver",
    "topic_delivery",
    typed_columns(
        "string", "event_uid", "subscriber", "topic_pattern", "topic", "payload"
    )
    | typed_columns("map<string,string>", "metadata")
    | typed_columns("timestamp", "created_at")
    | typed_columns("date", "created_date"),
    keys=("created_date", "event_uid", "subscriber", "topic_pattern"),
    partition_column="created_date",
)
RECENT_READINGS = TableSpec(
    "ml",
    "recent_reading",
    typed_columns("string", "event_id", "meter_id")
    | _INTERVAL_START_COLUMN
    | typed_columns(
        "double",
        "consumption_kwh",
        "temperature_c",
        "humidity_pct",
        "voltage_v",
        "demand_kw",
    )
    | typed_columns("string", "tariff_code", "customer_segment"),
    keys=("meter_id",),
)
# Batch scoring equivalent of RECENT_READINGS, populated from Silver rather than from a stream.
SCORING_HISTORY = TableSpec("ml", "scoring_history", RECENT_READINGS.columns)
FORECAST_SIDES = TableSpec(
    "ml",
    "forecast_side",
    _READING_DATE_COLUMN
    | typed_columns("string", "meter_id", "side", "source_id")
    | _INTERVAL_START_COLUMN
    | typed_columns("double", "kwh"),
    keys=("reading_date", "interval_start_utc", "meter_id", "side", "source_id"),
    partition_column="reading_date",
)
FORECAST_PAIRS = TableSpec(
    "ml",
    "forecast_pair",
    typed_columns("string", "model_version", "event_id", "meter_id")
    | _INTERVAL_START_COLUMN
    | typed_columns("double", "prediction_kwh", "consumption_kwh", "error_kwh")
    | _READING_DATE_COLUMN,
    keys=("reading_date", "interval_start_utc", "model_version", "event_id"),
    partition_column="reading_date",
)

# Tables created on the first run of the job or stream that owns them.
OPTIONAL_TABLES = (
    LAYER_KPIS,
    DASHBOARD_METRICS,
    DASHBOARD_CATEGORIES,
    DASHBOARD_SEGMENTS,
    DASHBOARD_PREDICTIONS,
    MODEL_RUNS,
    MODEL_REGISTRY,
    JOB_RUNS,
    REJECTED_READS,
    REJECTED_EVENTS,
    PAYLOADS,
    HANDLED_MESSAGES,
    KEY_TRAFFIC,
    DEVICE_STATE,
    FEEDER_LOAD,
    DELIVERIES,
    RECENT_READINGS,
    SCORING_HISTORY,
    FORECAST_SIDES,
    FORECAST_PAIRS,
)
