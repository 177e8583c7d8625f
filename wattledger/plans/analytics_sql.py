"""DuckDB reference queries for the analytics plans that produce exact results."""

from wattledger.plans import common_sql as sql

_USAGE = sql.interval_usage("interval_readings")
_LOAD = f"sum({sql.decimal('demand_kw')})"
_START = sql.utc_timestamp("interval_start_utc")

NETWORK_PEAKS = f"""
WITH usage AS MATERIALIZED ({_USAGE}),
loads AS (
    SELECT level, asset_id, interval_start_utc, {_LOAD} AS load, count(DISTINCT meter_id) AS meters
    FROM (
        SELECT 'FEEDER' AS level, feeder_id AS asset_id, * FROM usage
        UNION ALL SELECT 'TRANSFORMER', transformer_id, * FROM usage
    )
    WHERE asset_id IS NOT NULL
    GROUP BY ALL
)
SELECT level, asset_id, interval_start_utc AS peak_interval, {sql.as_double("load")} AS peak_kw,
    meters, avg(load) OVER asset AS mean_kw
FROM loads
WINDOW asset AS (PARTITION BY level, asset_id)
QUALIFY row_number() OVER (asset ORDER BY load DESC, interval_start_utc) = 1
"""

PEAK_CONTRIBUTORS = f"""
WITH demands AS (
    SELECT feeder_id, peak_interval, peak_kw, meter_id, {_LOAD} AS demand
    FROM ({_USAGE}) JOIN ({NETWORK_PEAKS})
        ON level = 'FEEDER' AND asset_id = feeder_id AND peak_interval = interval_start_utc
    GROUP BY ALL
)
SELECT feeder_id,
    CAST(row_number() OVER (PARTITION BY feeder_id ORDER BY demand DESC, meter_id) AS INTEGER)
        AS contributor_rank,
    peak_interval, meter_id, {sql.as_double("demand")} AS demand_kw,
    demand_kw / nullif(peak_kw, 0) AS share
FROM demands
QUALIFY contributor_rank <= 5
"""

FEEDER_FORECAST = """
WITH wirings AS (
    SELECT meter_id, interval_start_utc AS since, arg_max(feeder_id, event_id) AS feeder_id
    FROM interval_readings
    WHERE feeder_id IS NOT NULL
    GROUP BY ALL
)
SELECT model_version, feeder_id, interval_start_utc, count(*) AS meters,
    sum(prediction_kwh) AS forecast_kwh, 4 * sum(prediction_kwh) AS forecast_kw
FROM meter_predictions p
ASOF LEFT JOIN wirings w ON p.meter_id = w.meter_id AND p.interval_start_utc > w.since
GROUP BY ALL
"""

OUTAGE_EPISODES = f"""
WITH outages AS (
    SELECT *, {sql.slot("interval_start_utc")} AS slot,
        slot - dense_rank() OVER (PARTITION BY transformer_id ORDER BY slot) AS episode
    FROM interval_readings
    WHERE outage_minutes > 0 AND transformer_id IS NOT NULL
)
SELECT transformer_id, to_timestamp(min(slot) * 900) AS started_at,
    to_timestamp(max(slot) * 900 + 900) AS ended_at, count(DISTINCT meter_id) AS meters,
    count(DISTINCT meter_id) FILTER (meter_status = 'FAULT') AS fault_meters,
    CAST(sum(outage_minutes) AS BIGINT) AS reported_minutes,
    max(slot) = {sql.LATEST_SLOT} AS is_ongoing
FROM outages
GROUP BY transformer_id, episode
"""

RELIABILITY_INDICES = f"""
WITH slots AS MATERIALIZED (
    SELECT feeder_id, {sql.date("interval_start_utc")} AS reading_date, meter_id,
        {sql.slot("interval_start_utc")} AS slot, greatest(max(outage_minutes), 0) AS minutes
    FROM interval_readings
    WHERE feeder_id IS NOT NULL
    GROUP BY ALL
),
continued AS (
    SELECT feeder_id, meter_id, slot + 1 AS slot, true AS was_out FROM slots WHERE minutes > 0
)
SELECT feeder_id, reading_date, count(DISTINCT meter_id) AS meters,
    count(*) FILTER (minutes > 0 AND was_out IS NULL) AS interruptions,
    CAST(sum(minutes) AS BIGINT) AS lost_minutes, lost_minutes / meters AS saidi,
    interruptions / meters AS saifi, lost_minutes / nullif(interruptions, 0) AS caidi
FROM slots LEFT JOIN continued USING (feeder_id, meter_id, slot)
GROUP BY feeder_id, reading_date
"""

VOLTAGE_QUALITY = f"""
SELECT transformer_id, {sql.date("interval_start_utc")} AS reading_date, count(*) AS readings,
    min(voltage_v) AS min_voltage_v, avg(voltage_v) AS mean_voltage_v,
    max(voltage_v) AS max_voltage_v, count(*) FILTER (voltage_v < 218.5) AS sags,
    count(*) FILTER (voltage_v > 241.5) AS swells,
    count(*) FILTER (voltage_v BETWEEN 218.5 AND 241.5) / count(*) AS share_in_band
FROM interval_readings
WHERE transformer_id IS NOT NULL AND NOT isnan(voltage_v) AND coalesce(outage_minutes, 0) <= 0
GROUP BY ALL
"""

DEVICE_HISTORY = """
WITH changes AS (
    SELECT *, [meter_id, service_point_id, firmware_version] AS state
    FROM interval_readings
    WHERE device_id || service_point_id || firmware_version IS NOT NULL
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY device_id ORDER BY interval_start_utc, event_id)
)
SELECT device_id, meter_id, service_point_id, firmware_version, interval_start_utc AS valid_from,
    lead(interval_start_utc) OVER (PARTITION BY device_id ORDER BY interval_start_utc, event_id)
        AS valid_to,
    event_id AS first_event_id
FROM changes
"""

EVENT_CODES_BY_FIRMWARE = """
WITH described AS (
    SELECT *, count(*) OVER (PARTITION BY firmware_version) AS exposure
    FROM interval_readings WHERE firmware_version IS NOT NULL
)
SELECT firmware_version, kind, code, count(DISTINCT event_id) AS readings,
    count(DISTINCT meter_id) AS meters, 1000 * readings / max(exposure) AS per_thousand
FROM (
    SELECT *, 'DEVICE' AS kind, unnest(device_events) AS code FROM described
    UNION ALL SELECT *, 'MEASUREMENT', unnest(measurement_events) FROM described
)
WHERE code IS NOT NULL
GROUP BY firmware_version, kind, code
"""

SEGMENT_LOAD_PROFILES = f"""
SELECT customer_segment, CAST(isodow({_START}) > 5 AS INTEGER) AS is_weekend,
    CAST(hour({_START}) * 4 + minute({_START}) // 15 AS INTEGER) AS slot_of_day,
    count(*) AS readings, count(DISTINCT meter_id) AS meters, avg(consumption_kwh) AS mean_kwh,
    median(consumption_kwh) AS median_kwh, max(demand_kw) AS max_demand_kw
FROM ({sql.ELIGIBLE_READINGS})
GROUP BY ALL
"""

TARIFF_USAGE = f"""
SELECT service_point_id, count(*) AS readings,
    sum(if(band = 'PEAK', consumption_kwh, 0)) AS peak_kwh,
    sum(if(band = 'SHOULDER', consumption_kwh, 0)) AS shoulder_kwh,
    sum(if(band = 'OFF_PEAK', consumption_kwh, 0)) AS off_peak_kwh,
    peak_kwh / nullif(peak_kwh + shoulder_kwh + off_peak_kwh, 0) AS peak_share,
    count(*) FILTER (tariff_code IS DISTINCT FROM band) AS mislabelled_readings
FROM (SELECT *, {sql.tariff_band("interval_start_utc")} AS band FROM interval_readings)
WHERE service_point_id IS NOT NULL
GROUP BY service_point_id
"""

REVENUE_ASSURANCE_SIGNALS = f"""
SELECT meter_id, count(*) AS readings, count(*) FILTER (is_tamper) AS tamper_readings,
    count(*) FILTER (quality_code = 'SUSPECT') AS suspect_readings,
    count(DISTINCT {sql.date("interval_start_utc")}) FILTER (is_tamper) AS tamper_days,
    min(interval_start_utc) FILTER (is_tamper) AS first_tamper_at,
    max(interval_start_utc) FILTER (is_tamper) AS last_tamper_at,
    avg(consumption_kwh) FILTER (is_tamper) AS tamper_mean_kwh,
    avg(consumption_kwh) FILTER (NOT is_tamper) AS other_mean_kwh
FROM (
    SELECT *, (tamper_flag OR list_contains(device_events, 'TAMPER_ALERT')) IS TRUE AS is_tamper
    FROM interval_readings
)
GROUP BY meter_id
HAVING tamper_readings + suspect_readings > 0
"""

UNUSUAL_INTERVALS = f"""
SELECT event_id, meter_id, interval_start_utc, consumption_kwh,
    list_avg(history) AS mean_kwh, list_stddev_samp(history) AS stddev_kwh,
    (consumption_kwh - mean_kwh) / stddev_kwh AS z_score
FROM (
    SELECT *, list(consumption_kwh) OVER (
        PARTITION BY meter_id ORDER BY interval_start_utc, event_id
        ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING
    ) AS history
    FROM ({sql.ELIGIBLE_READINGS})
)
WHERE len(history) = 96 AND list_min(history) < list_max(history) AND abs(z_score) > 4
"""
