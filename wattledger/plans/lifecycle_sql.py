"""DuckDB reference queries for the lifecycle plans that do not use a model."""

from wattledger.functions.metering import EVENT_ID_NAMESPACE
from wattledger.plans import common_sql as sql
from wattledger.plans.refining_sql import device_events

CREATE_LAKEHOUSE = """
SELECT layer, table_name, partition_column, CAST(row_count AS BIGINT) AS row_count
FROM (VALUES
    ('bronze', 'meter_reading', 'stream_partition', (SELECT count(*) FROM bronze_readings)),
    ('bronze', 'meter_reading_quarantine', NULL, (SELECT count(*) FROM quarantined_readings)),
    ('bronze', 'stream_consumer_checkpoint', NULL, (SELECT count(*) FROM consumer_checkpoints)),
    ('silver', 'interval_reading', 'reading_date', (SELECT count(*) FROM interval_readings)),
    ('silver', 'device', NULL, (SELECT count(*) FROM meter_devices)),
    ('silver', 'service_point', NULL, (SELECT count(*) FROM service_points)),
    ('silver', 'device_event', 'reading_date', 0),
    ('gold', 'meter_interval_usage', 'reading_date', 0),
    ('gold', 'service_point_daily_usage', 'reading_date', 0),
    ('ml', 'meter_features', 'reading_date', 0),
    ('ml', 'meter_predictions', 'model_version', (SELECT count(*) FROM meter_predictions))
) inventory (layer, table_name, partition_column, row_count)
"""

_ALL_MESSAGES_LANDED = f"""
SELECT DISTINCT stream_partition, stream_offset, stream_key, raw_value,
    {sql.RUN_TIME} AS ingested_at
FROM ({sql.DECODED_MESSAGES})
"""

RESET_AND_REBUILD = f"""
WITH landed AS MATERIALIZED ({_ALL_MESSAGES_LANDED}),
readings AS MATERIALIZED ({sql.deduplicated_readings("landed")}),
commits AS (SELECT ceil(count(*) / 10000) AS batches FROM landed GROUP BY stream_partition)
SELECT layer, table_name, CAST(row_count AS BIGINT) AS row_count
FROM (VALUES
    ('bronze', 'meter_reading', (SELECT count(*) FROM landed)),
    ('bronze', 'meter_reading_quarantine',
        (SELECT count(*) FROM ({sql.validated_readings("landed")}) WHERE reason <> '')),
    ('bronze', 'stream_consumer_checkpoint', (SELECT coalesce(sum(batches), 0) FROM commits)),
    ('silver', 'interval_reading', (SELECT count(*) FROM readings)),
    ('silver', 'device', (SELECT count(DISTINCT device_id) FROM readings)),
    ('silver', 'service_point', (SELECT count(DISTINCT service_point_id) FROM readings)),
    ('silver', 'device_event', (SELECT count(*) FROM ({device_events("readings")}))),
    ('gold', 'meter_interval_usage', (SELECT count(*) FROM ({sql.interval_usage("readings")}))),
    ('gold', 'service_point_daily_usage', (SELECT count(*) FROM ({sql.daily_usage("readings")}))),
    ('ml', 'meter_features', 0),
    ('ml', 'meter_predictions', 0)
) inventory (layer, table_name, row_count)
"""

MESSAGES_TO_DAILY_USAGE = f"""
WITH landed AS ({_ALL_MESSAGES_LANDED}), readings AS ({sql.deduplicated_readings("landed")})
{sql.daily_usage("readings")}
"""

OUTBOUND_EVENTS = f"""
WITH reads AS (
    SELECT DISTINCT *, to_timestamp(({sql.slot("read_at")} - 1) * 900) AS interval_start_utc
    FROM outbound_readings
    WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
),
hashed AS (
    SELECT *, sha1(unhex('{EVENT_ID_NAMESPACE.hex}') || encode(meter_id || '|'
        || strftime({sql.utc_timestamp("interval_start_utc")}, '%Y-%m-%dT%H:%M:%S+00:00'))) AS digest
    FROM reads
)
SELECT * EXCLUDE (digest), {sql.tariff_band("interval_start_utc")} AS tariff_code,
    printf('%s-%s-5%s-%x%s-%s', digest[1:8], digest[9:12], digest[14:16],
        8 + CAST('0x' || digest[17] AS INTEGER) % 4, digest[18:20], digest[21:32]) AS event_id
FROM hashed
"""

BACKFILL_READINGS = f"""
SELECT event_id, meter_id, interval_start_utc, {sql.date("interval_start_utc")} AS reading_date,
    read_at AS event_ts_utc, tariff_code, consumption_kwh, demand_kw, voltage_v, quality_code,
    firmware_version
FROM ({OUTBOUND_EVENTS})
WHERE consumption_kwh BETWEEN 0 AND 1000 AND demand_kw >= 0
    AND coalesce(power_factor BETWEEN -1 AND 1, true)
    AND coalesce(quality_code IN ('ACTUAL', 'ESTIMATED', 'SUBSTITUTED', 'SUSPECT'), true)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY read_at DESC, read_id DESC) = 1
"""
