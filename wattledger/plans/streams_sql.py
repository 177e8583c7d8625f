"""DuckDB batch queries that compute the final output tables of the streaming plans."""

from wattledger.plans import common_sql as sql
from wattledger.plans.messaging_sql import ROUTE_TOPICS
from wattledger.plans.refining_sql import SILVER_SUMMARY

STREAM_APPLY_HANDLER = f"""
SELECT stream_key, count(*) AS messages, count(*) - count(raw_value) AS undecodable,
    CAST(sum(coalesce(strlen(raw_value), 0)) AS BIGINT) AS body_bytes,
    max(appended_at) AS last_appended_at
FROM (SELECT DISTINCT * FROM ({sql.DECODED_MESSAGES}))
GROUP BY stream_key
"""

STREAM_ROUTE_TOPICS = f"""
SELECT subscriber, topic_pattern, topic, count(*) AS deliveries,
    CAST(sum(coalesce(payload_bytes, 0)) AS BIGINT) AS payload_bytes,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM ({ROUTE_TOPICS})
GROUP BY ALL
"""

STREAM_REFINE = f"SELECT {SILVER_SUMMARY} FROM ({sql.LANDED_READINGS})"

STREAM_USAGE = sql.daily_usage(f"({sql.LANDED_READINGS})")

STREAM_DEVICE_STATE = """
SELECT device_id, meter_id, service_point_id, firmware_version, meter_status,
    min(interval_start_utc) OVER device AS first_seen_at, interval_start_utc AS last_seen_at,
    event_id AS last_event_id,
    count(*) FILTER (list_contains(device_events, 'TAMPER_ALERT')) OVER device AS tamper_alerts,
    count(*) FILTER (list_contains(device_events, 'OUTAGE_RESTORED')) OVER device
        AS outages_restored
FROM interval_readings
WHERE device_id IS NOT NULL
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (device ORDER BY interval_start_utc DESC, event_id DESC) = 1
"""

STREAM_FEEDER_LOAD = f"""
SELECT feeder_id, to_timestamp({sql.slot("interval_start_utc")} * 900) AS slot_start,
    count(*) AS readings, sum(consumption_kwh) AS total_kwh, sum(demand_kw) AS total_demand_kw,
    count(*) FILTER (tamper_flag) AS tamper_readings,
    count(*) FILTER (outage_minutes > 0) AS outage_readings
FROM interval_readings
GROUP BY ALL
"""

STREAM_FORECAST_ERROR = """
SELECT model_version, event_id, meter_id, interval_start_utc, prediction_kwh, consumption_kwh,
    prediction_kwh - consumption_kwh AS error_kwh
FROM meter_predictions JOIN interval_readings USING (meter_id, interval_start_utc)
WHERE quality_code = 'ACTUAL'
"""
