"""DuckDB reference queries for the reporting plans."""

from wattledger.operators.kpis import KPI_CATALOG
from wattledger.plans import common_sql as sql

_LATEST_INTERVAL_READINGS = """
(SELECT * FROM interval_readings QUALIFY rank() OVER (ORDER BY interval_start_utc DESC) = 1)
"""
_ENERGY = sql.rounded_sum("consumption_kwh", 2)
_DEMAND = sql.rounded("max(demand_kw)", 2)

BRONZE_KPIS = """
SELECT count(*) AS events, count(DISTINCT stream_key) AS active_meters,
    count(DISTINCT stream_partition) AS partitions, max(ingested_at) AS latest_ingested
FROM bronze_readings
"""

SILVER_KPIS = f"""
SELECT count(*) AS readings, count(DISTINCT meter_id) AS meters,
    count(DISTINCT interval_start_utc) AS intervals,
    {sql.rounded_mean("consumption_kwh", 4)} AS avg_kwh,
    {sql.rounded("max(consumption_kwh)", 4)} AS max_kwh,
    {sql.rounded_mean("voltage_v", 2)} AS avg_voltage,
    {sql.rounded_mean("power_factor", 4)} AS avg_power_factor,
    count(*) FILTER (quality_code = 'ACTUAL') AS actual_readings,
    count(*) FILTER (quality_code = 'SUSPECT') AS suspect_readings,
    count(*) FILTER (tamper_flag) AS tamper_signals,
    count(*) FILTER (outage_minutes > 0) AS outage_signals
FROM interval_readings
"""

GOLD_KPIS = f"""
SELECT {_ENERGY} AS energy_kwh, {_DEMAND} AS peak_demand_kw,
    count(DISTINCT feeder_id) AS feeders, count(DISTINCT transformer_id) AS transformers,
    count(*) FILTER (tamper_flag) AS tamper_signals,
    count(*) FILTER (outage_minutes > 0) AS outage_signals
FROM {_LATEST_INTERVAL_READINGS}
"""

FORECAST_KPIS = f"""
SELECT count(*) AS predictions, count(DISTINCT meter_id) AS meters,
    {sql.rounded_mean("prediction_kwh", 4)} AS avg_kwh,
    {sql.rounded("min(prediction_kwh)", 4)} AS min_kwh,
    {sql.rounded("max(prediction_kwh)", 4)} AS max_kwh,
    max(model_version) AS model_version,
    min(interval_start_utc) AS first_interval, max(interval_start_utc) AS last_interval
FROM meter_predictions
"""

_SUMMARIES = f"""
WITH bronze AS MATERIALIZED ({BRONZE_KPIS}), silver AS MATERIALIZED ({SILVER_KPIS}),
gold AS MATERIALIZED ({GOLD_KPIS}), ml AS MATERIALIZED ({FORECAST_KPIS})
"""
_TIMESTAMP_COLUMNS = ("latest_ingested", "first_interval", "last_interval")


def _kpi_query(layer: str, label: str, column: str, decimals: int | None) -> str:
    expr = sql.utc_timestamp(column) if column in _TIMESTAMP_COLUMNS else column
    text_expr = (
        f"CAST({expr} AS VARCHAR)"
        if decimals is None
        else f"printf('%.{decimals}f', {expr})"
    )
    return f"SELECT '{layer}' AS layer, '{label}' AS kpi, {text_expr} AS value FROM {layer}"


REFRESH_LAYER_KPIS = _SUMMARIES + "\nUNION ALL ".join(
    _kpi_query(layer, *entry)
    for layer, entries in KPI_CATALOG.items()
    for entry in entries
)

REFRESH_DASHBOARD_TABLES = f"""
{_SUMMARIES}
SELECT events AS bronze_events, bronze.active_meters AS bronze_active_meters, latest_ingested,
    readings AS silver_readings, silver.meters AS active_meters, intervals,
    peak_demand_kw AS peak_kw, model_version, predictions AS prediction_count,
    ml.avg_kwh AS avg_prediction_kwh
FROM bronze POSITIONAL JOIN silver POSITIONAL JOIN gold POSITIONAL JOIN ml
"""

LATEST_SNAPSHOT = f"""
SELECT (SELECT count(*) FROM bronze_readings) AS bronze_events,
    (SELECT count(*) FROM interval_readings) AS silver_readings,
    (SELECT count(*) FROM meter_predictions) AS predictions,
    max(interval_start_utc) AS latest_interval, count(DISTINCT meter_id) AS active_meters,
    count(*) AS interval_rows, {_ENERGY} AS interval_kwh, {_DEMAND} AS max_demand_kw,
    count(*) FILTER (tamper_flag) AS tamper_alerts,
    count(*) FILTER (outage_minutes > 0) AS outage_readings
FROM {_LATEST_INTERVAL_READINGS}
"""

USAGE_TREND = f"""
SELECT interval_start_utc, {_ENERGY} AS total_kwh, {_DEMAND} AS max_demand_kw
FROM interval_readings
WHERE epoch_us({sql.RUN_TIME}) - epoch_us(interval_start_utc) <= 24 * 3600e6
GROUP BY interval_start_utc
ORDER BY interval_start_utc
"""

SEGMENT_BREAKDOWN = f"""
SELECT customer_segment, count(*) AS meters, {_ENERGY} AS kwh, {_DEMAND} AS max_demand_kw
FROM {_LATEST_INTERVAL_READINGS}
GROUP BY customer_segment
ORDER BY customer_segment NULLS FIRST
"""

BRONZE_CATEGORIES = f"""
SELECT service_point_type AS meter_type, customer_segment, count(*) AS events,
    count(DISTINCT meter_id) AS active_meters
FROM ({sql.VALIDATED_BRONZE})
GROUP BY ALL
ORDER BY events DESC, meter_type NULLS FIRST, customer_segment NULLS FIRST
"""

DASHBOARD_SEGMENTS = f"""
SELECT customer_segment, count(DISTINCT meter_id) AS meters, {_ENERGY} AS kwh, {_DEMAND} AS peak_kw
FROM {_LATEST_INTERVAL_READINGS}
GROUP BY customer_segment
ORDER BY kwh DESC, customer_segment NULLS FIRST
"""

TOP_FORECASTS = """
SELECT CAST(row_number() OVER (
        ORDER BY prediction_kwh DESC, meter_id, interval_start_utc, model_version
    ) AS INTEGER) AS forecast_rank,
    model_version, meter_id, interval_start_utc, prediction_kwh
FROM meter_predictions
ORDER BY forecast_rank
LIMIT 100
"""

RECENT_PREDICTIONS = f"""
SELECT * REPLACE ({sql.rounded("prediction_kwh", 4)} AS prediction_kwh)
FROM meter_predictions
ORDER BY scored_at DESC, meter_id, interval_start_utc, model_version
LIMIT 25
"""

FORECAST_PREVIEW = """
SELECT * EXCLUDE (scored_at)
FROM meter_predictions
ORDER BY meter_id, interval_start_utc, model_version
LIMIT 100
"""
