"""DuckDB reference queries for the Bronze-to-Gold refinement plans."""

from wattledger.plans import common_sql as sql

PARSE_PAYLOADS = f"""
SELECT stream_partition, stream_offset, {sql.EVENT_FIELDS} FROM ({sql.VALIDATED_BRONZE})
"""

VALIDATE_READINGS = f"""
SELECT stream_partition, stream_offset, reason AS validation_reason FROM ({sql.VALIDATED_BRONZE})
"""

DEDUP_READINGS = sql.LANDED_READINGS

MERGE_QUARANTINE = f"""
SELECT * FROM quarantined_readings
UNION ALL
SELECT stream_partition, stream_offset, stream_key, raw_value, reason, {sql.RUN_TIME}
FROM ({sql.VALIDATED_BRONZE}) ANTI JOIN quarantined_readings USING (stream_partition, stream_offset)
WHERE reason <> ''
"""


def _merged_readings(incoming_query: str) -> str:
    return f"""
WITH landed AS MATERIALIZED ({incoming_query})
SELECT * FROM landed
UNION ALL BY NAME
SELECT *, {sql.date("interval_start_utc")} AS reading_date, quality_code = 'ACTUAL' AS is_actual
FROM interval_readings ANTI JOIN landed USING (event_id)
"""


MERGED_READINGS = _merged_readings(sql.LANDED_READINGS)

SILVER_SUMMARY = """
event_id, meter_id, service_point_id, interval_start_utc, consumption_kwh, demand_kw, voltage_v,
quality_code, tariff_code, stream_partition, stream_offset, ingested_at, reading_date, is_actual
"""

MERGE_SILVER = f"SELECT {SILVER_SUMMARY} FROM ({MERGED_READINGS})"


def _merged_dimension(target_table: str, key: str, columns: str) -> str:
    return f"""
WITH latest AS (
    SELECT *, min(interval_start_utc) OVER history AS first_seen_at,
        interval_start_utc AS last_seen_at, {sql.RUN_TIME} AS updated_at
    FROM interval_readings
    WHERE {key} IS NOT NULL
    WINDOW history AS (PARTITION BY {key})
    QUALIFY row_number() OVER (history ORDER BY interval_start_utc DESC, event_id DESC) = 1
)
SELECT * FROM {target_table} ANTI JOIN latest USING ({key})
UNION ALL
SELECT {key}, {columns}, updated_at FROM latest
"""


MERGE_DEVICES = _merged_dimension(
    "meter_devices",
    "device_id",
    """meter_id, service_point_id, service_point_type, firmware_version, meter_status,
    first_seen_at, last_seen_at, event_id""",
)

MERGE_SERVICE_POINTS = _merged_dimension(
    "service_points",
    "service_point_id",
    """service_point_type, meter_id, region_code, feeder_id, transformer_id, customer_segment,
    first_seen_at, last_seen_at""",
)


def device_events(source: str) -> str:
    """Build a query that selects distinct device events from the readings in `source`."""
    return f"""
SELECT DISTINCT event_id, meter_id, device_id, service_point_id, interval_start_utc,
    device_event_type, ingested_at, {sql.date("interval_start_utc")} AS reading_date
FROM (SELECT *, unnest(device_events) AS device_event_type FROM {source})
WHERE device_event_type IS NOT NULL
"""


MERGE_DEVICE_EVENTS = f"""
WITH stored AS ({device_events("interval_readings")}), landed AS ({sql.LANDED_READINGS})
SELECT * FROM stored
UNION ALL
SELECT * FROM ({device_events("landed")}) ANTI JOIN stored USING (event_id, device_event_type)
"""

INTERVAL_USAGE = sql.interval_usage("interval_readings")

DAILY_USAGE = sql.daily_usage("interval_readings")

REFINE_SILVER_GOLD = f"""
SELECT *, {sql.RUN_TIME} AS refreshed_at FROM ({sql.daily_usage(f"({MERGED_READINGS})")})
"""


def _daily_usage_after(run_no: int, bronze_source: str) -> str:
    return f"""
WITH silver AS MATERIALIZED ({_merged_readings(sql.deduplicated_readings(bronze_source))})
SELECT {run_no} AS run_no, daily.*, first_seen_at, last_seen_at
FROM ({sql.daily_usage("silver")}) daily
LEFT JOIN (
    SELECT service_point_id, min(interval_start_utc) AS first_seen_at,
        max(interval_start_utc) AS last_seen_at
    FROM silver GROUP BY service_point_id
) sites USING (service_point_id)
"""


_EARLY_BRONZE = (
    "(FROM bronze_readings WHERE ingested_at <= TIMESTAMPTZ '2025-03-10 00:05:00+00')"
)

REFINE_INCREMENT = f"""
FROM ({_daily_usage_after(1, _EARLY_BRONZE)})
UNION ALL
FROM ({_daily_usage_after(2, "bronze_readings")})
"""

_SITE_KEYS = "service_point_id, region_code, feeder_id, transformer_id"

REFRESH_TOUCHED_DATES = f"""
WITH incoming AS MATERIALIZED ({sql.LANDED_READINGS}),
touched AS (
    SELECT reading_date, {_SITE_KEYS} FROM incoming
    UNION
    SELECT {sql.date("interval_start_utc")}, {_SITE_KEYS}
    FROM interval_readings SEMI JOIN incoming USING (event_id)
),
sides AS (
    SELECT *, 'touched' AS side FROM touched
    UNION ALL BY NAME SELECT *, 'old' AS side FROM ({DAILY_USAGE})
    UNION ALL BY NAME SELECT *, 'new' AS side FROM ({REFINE_SILVER_GOLD})
)
SELECT reading_date, {_SITE_KEYS},
    CASE WHEN NOT bool_or(side = 'old') THEN 'ADDED' WHEN NOT bool_or(side = 'new') THEN 'REMOVED'
        ELSE 'RESTATED' END AS change_kind,
    max(total_kwh) FILTER (side = 'old') AS old_total_kwh,
    max(total_kwh) FILTER (side = 'new') AS new_total_kwh,
    max(interval_count) FILTER (side = 'old') AS old_interval_count,
    max(interval_count) FILTER (side = 'new') AS new_interval_count
FROM sides
GROUP BY reading_date, {_SITE_KEYS}
HAVING bool_or(side = 'touched')
"""

QUARANTINE_LATE = f"""
SELECT stream_partition, stream_offset, event_id,
    if(reason = '' AND epoch_us(ingested_at) - epoch_us(interval_start_utc) > 48 * 3600e6,
        'LATE_ARRIVAL', reason) AS validation_reason,
    if(validation_reason = '', 'SILVER', 'QUARANTINE') AS destination
FROM ({sql.VALIDATED_BRONZE})
"""

REPLAY_QUARANTINE = f"""
WITH replayed AS MATERIALIZED (
    SELECT * FROM ({sql.validated_readings("quarantined_readings")}) WHERE validation_reason = 'LATE_ARRIVAL'
),
contenders AS (
    SELECT event_id, stream_partition, stream_offset, ingested_at, true AS is_stored
    FROM interval_readings
    UNION ALL
    SELECT event_id, stream_partition, stream_offset, quarantined_at, false
    FROM replayed WHERE reason = ''
),
ranked AS (
    SELECT stream_partition, stream_offset, is_stored, bool_or(is_stored) OVER event AS has_stored,
        row_number() OVER (
            event ORDER BY ingested_at DESC, CAST(stream_offset AS BIGINT) DESC,
                stream_partition DESC, is_stored DESC
        ) AS place
    FROM contenders
    WINDOW event AS (PARTITION BY event_id)
)
SELECT stream_partition, stream_offset, event_id, reason AS new_reason,
    CASE WHEN reason <> '' THEN 'STILL_INVALID' WHEN place > 1 THEN 'SUPERSEDED'
        WHEN has_stored THEN 'REPLACED' ELSE 'INSERTED' END AS outcome
FROM replayed
LEFT JOIN (FROM ranked WHERE NOT is_stored) USING (stream_partition, stream_offset)
"""
